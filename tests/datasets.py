"""Test datasets: directories containing all nine tables, exposed as DuckDB views."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schema import (
    BRONZE,
    CALENDAR,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT,
    INTEGER,
    LAYER_TABLES,
    LOCATION,
    MONEY,
    SHEET_COLUMNS,
    SHEET_LINES,
    SILVER,
    TEXT,
    sheet_columns,
)

ALL_TABLES = (SHEET_LINES, *LAYER_TABLES)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Malformed and boundary values, all synthetic.
EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "+7",
        "-0",
        " 12 ",
        "\t12",
        "12\n",
        "1e3",
        "1,299.00",
        ".5",
        "5.",
        ".",
        "-0.005",
    ],
    *[
        "99999999.994",
        "99999999.995",
        "2147483647",
        "2147483648",
        "٣",
        "0x10",
        "1_0",
        "1 2",
        "1d",
    ],
]
EDGE_CASE_DATES = [
    *[
        "",
        "  ",
        "n/a",
        " N/A ",
        "N/A.",
        "2024",
        "2024-07",
        "2024-7-9",
        "2024-02-30",
        "0000-01-01",
    ],
    *[
        "2024-07-09.",
        "2024-07-09T10:00:00",
        "2024-07-09 24:00:00",
        "2024-07-09 23:59:60",
    ],
    *[
        "2024-07-09 10:00",
        " 2024-07-09 ",
        "2024-07-09 23:59:59 and more",
        "2024-07-09\n",
    ],
]
EDGE_CASE_TEXT = [
    "",
    " ",
    "N/A",
    "\t",
    "é" * 20 + "   ",
    "💻" * 20,
    "💻" * 21,
    "x" * 300,
    "aXb",
]
EDGE_CASE_FIELDS = [
    *[
        '"',
        '""',
        '"""',
        '""""',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ',
        '"a,b"',
        '"a""b"',
        ",",
        " ",
    ],
    *[
        "\\N",
        '"\\N"',
        "\\",
        '"a\\"',
        "#x",
        "\N{BYTE ORDER MARK}x",
        "\N{LINE SEPARATOR}",
    ],
]


class Dataset:
    """A directory of Parquet tables and the Spark settings used to query them."""

    def __init__(self, folder: Path, settings: dict[str, str] | None = None):
        self.folder = str(folder)
        self.settings = settings or {}
        self._connection = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self._connection.read_parquet(str(path)).create_view(path.stem)

    def sql(self, query: str) -> list[dict]:
        return self._connection.sql(query).to_arrow_table().to_pylist()


def write_empty_tables(source: Path, target: Path) -> Dataset:
    _write(source, target, {table: [] for table in ALL_TABLES})
    return Dataset(target)


def write_edge_case_tables(source: Path, target: Path, seed: int = 7) -> Dataset:
    """Copy the tables, adding key skew, nulls, duplicates, spelling variants and 64-bit IDs.

    The dataset is queried with automatic broadcast joins disabled, in a time zone far from UTC.
    """
    rng = random.Random(seed)
    rows_by_table = {
        table: pq.read_table(source / f"{table.name}.parquet").to_pylist()
        for table in ALL_TABLES
    }
    _corrupt_sheets(rows_by_table[SHEET_LINES], rng)
    _corrupt_bronze(rows_by_table[BRONZE], rng)
    _corrupt_silver(rows_by_table[SILVER], rng)
    _corrupt_star(rows_by_table, rng)
    _write(source, target, rows_by_table)
    return Dataset(
        target, {**NO_BROADCAST, "spark.sql.session.timeZone": "Pacific/Apia"}
    )


def _write(source: Path, target: Path, rows_by_table: dict) -> None:
    for table, rows in rows_by_table.items():
        name = f"{table.name}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(source / name)), target / name
        )


def _vary_case_or_whitespace(text: str | None, rng: random.Random) -> str | None:
    return text and rng.choice([text.upper(), text.lower(), text + " ", " " + text])


def _corrupt_sheets(lines: list[dict], rng: random.Random) -> None:
    valid_line = next(
        line["raw_line"] for line in lines[1:] if '"' not in line["raw_line"]
    )
    edge_case_lines = ["", "," * 28, "," * 27, valid_line, valid_line]
    for field in EDGE_CASE_FIELDS:
        for position in (0, rng.randrange(1, 28), 28):
            fields = valid_line.split(",")
            fields[position] = field
            edge_case_lines.append(",".join(fields))
    sheets = {
        "a b+c%20=d:é.csv": ["", *edge_case_lines],
        "_SAME.csv": [valid_line] * 3,
        "_same.csv": [valid_line],
    }
    for file_name, raw_lines in sheets.items():
        lines += [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for line_no, line in enumerate(raw_lines, start=1)
        ]
    lines.append(
        {"file_name": "headless.csv", "line_no": 2**33, "raw_line": valid_line}
    )


def _corrupt_bronze(sales: list[dict], rng: random.Random) -> None:
    values_by_type = {
        INTEGER: EDGE_CASE_NUMBERS,
        MONEY: EDGE_CASE_NUMBERS,
        DATE: EDGE_CASE_DATES * 2,
        TEXT: EDGE_CASE_TEXT * 3,
    }
    for column_type, values in values_by_type.items():
        for value in [*values, *[None] * 10]:
            rng.choice(sales)[rng.choice(sheet_columns(column_type))] = value
    sales += [dict(sales[0])] * (len(sales) // 2)


def _corrupt_silver(sales: list[dict], rng: random.Random) -> None:
    load_times = [
        datetime(2024, 2, 1, 23, 59, 59, 999_999, UTC),
        datetime(2024, 4, 3, tzinfo=UTC),
    ]
    duplicate = next(dict(sale) for sale in sales if None not in sale.values())
    for i, sale in enumerate(sales):
        sale["load_date_time"] = load_times[1]
        for column in rng.sample(sheet_columns(TEXT), 1):
            sale[column] = _vary_case_or_whitespace(sale[column], rng)
        if rng.random() < 0.15:
            sale[rng.choice(SHEET_COLUMNS)] = None
        if rng.random() < 0.15:
            sale |= {"customer_contact_number": "000", "customer_name": f"Walk-in {i}"}
        elif rng.random() < 0.25:
            sale["customer_email_address"] = f"shared{rng.randrange(25)}@example.com"
    sales += [{**duplicate, "load_date_time": load_times[0]}] * (len(sales) // 2)
    sales.append(
        {**duplicate, "load_date_time": load_times[1], "ship_date": date(2011, 12, 29)}
    )


def _corrupt_star(rows_by_table: dict, rng: random.Random) -> None:
    facts = rows_by_table[FACT]
    for dimension in DIMENSIONS:
        members = rows_by_table[dimension]
        for i, member in enumerate(rng.sample(members, 20)):
            key_variant = {
                column: member[column].upper() + "  " for column in dimension.key
            }
            members.append(
                {**member, **key_variant, dimension.id: (-1) ** i * (2**40 + i)}
            )
            rng.choice(facts)[dimension.id] = members[-1][dimension.id]
            rng.choice(facts)[dimension.id] = 2**50 + i % 3
    rows_by_table[CALENDAR] = [
        day for day in rows_by_table[CALENDAR] if rng.random() > 0.05
    ]
    for fact in rng.sample(facts, len(facts) // 3):
        fact |= {key: facts[0][key] for key in (LOCATION.id, CUSTOMER.id)}
        fact["channel"] = _vary_case_or_whitespace(fact["channel"], rng)
    for price in ["99999999.99", "-99999999.99", "0.00", "-0.01"] * 3:
        rng.choice(facts)["sale_price"] = Decimal(price)
    for score in [-1, -50, 0, 2**31 - 1, -(2**31)]:
        rng.choice(facts)["credit_score"] = score
    duplicate = {**facts[1], "ship_date_id": None, "credit_score": None}
    facts += [{**duplicate, FACT.id: 2**35 + i} for i in range(len(facts) // 2)]
