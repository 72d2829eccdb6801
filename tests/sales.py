"""Small hand-written test inputs. All shops, people, numbers and addresses are fictional."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import DATE, INTEGER, MONEY, SHEET, SHEET_COLUMNS, SILVER, Field

HEADER = ",".join(SHEET_COLUMNS)
LINES = [
    "Africa,Kenya,Nairobi,Shop A,7,Acme,M1,SSD,1TB,16GB,950.00,Ari,One,0001,c1@example.com,"
    "Rep 1,Retail,40,700.00,1000.00,Cash,0.00,2024-02-20 00:00:00.,2024-03-06 00:00:00.,"
    "0.00,700,Online,High,0.00",
    "Africa,Kenya,Nairobi,Shop A,5,Acme,M1,HDD,1TB,16GB,800.00,Bo,Two,0002,\\N,"
    "Rep 1,Retail,30,600.00,900.00,Card,50.00,2024-02-29 00:00:00.,N/A,"
    "0.00,\\N,Offline,Low,0.00",
    "Europe,France,Paris,Shop B,\\N,Bolt,Z9,SSD,2TB,32GB,2100.00,Cy,Three,0003,c3@example.com,"
    "Rep 2,Business,90,1500.00,2000.00,Finance,0.00,2024-02-29 00:00:00.,2024-03-16 00:00:00.,"
    "2000.00,650,Online,High,25.50",
    "Africa,Kenya,Nairobi,Shop A,3,Acme,M1,SSD,1TB,16GB,940.00,Ari,One,0001,c1@example.com,"
    "Rep 1,Business,10,700.00,1000.00,Cash,0.00,2024-03-16 00:00:00.,2024-04-01 00:00:00.,"
    "0.00,710,Online,Low,0.00",
    "Europe,France,Lyon,Shop B,2,Bolt,Z9,SSD,2TB,32GB,2050.00,Di,Four,0004,c4@example.com,"
    'Rep 2,Business,80,1500.00,2200.00,Card,0.00,2024-03-20 00:00:00.," N/A ",'
    "0.00,600,Offline,High,0.00",
    "Asia,Japan,Osaka,Shop C,9,Acme,M2,SSD,512GB,8GB,500.00,Em,Five,0005,c5@example.com,"
    'Rep 3,Retail,20,300.00,450.50,Cash,0.00,2024-03-21 00:00:00.,"",'
    "0.00,580,Online,Low,10.00",
]
FIRST_LOAD = datetime(2024, 4, 3, 2, 0, tzinfo=UTC)
SECOND_LOAD = datetime(2024, 5, 3, 2, 0, tzinfo=UTC)


def _parse_value(field: Field, text: str):
    if text.strip() in ("\\N", "N/A", ""):
        return None
    parsers = {
        INTEGER: int,
        MONEY: Decimal,
        DATE: lambda value: date.fromisoformat(value[:10]),
    }
    return parsers.get(field.type, str)(text)


SALES = [
    {field.name: _parse_value(field, text) for field, text in zip(SHEET, row)}
    | {"load_date_time": FIRST_LOAD}
    for row in csv.reader(LINES)
]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_silver_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return make_df(spark, SILVER.ddl, sales)


def write_sheet(folder, name: str, lines: Iterable[str]) -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(folder)
