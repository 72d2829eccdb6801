"""Readers for tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import Table


class Tables(Protocol):
    """A mapping from table definitions to DataFrames, such as a warehouse, Parquet directory or dict."""

    def __getitem__(self, table: Table, /) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """A read-only table source backed by a directory with one ``<name>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table, f"{self.folder}/{table.name}.parquet")


@dataclass(frozen=True)
class EmptyTables:
    """A table source that returns empty DataFrames. Catalyst optimizes away joins against them."""

    spark: SparkSession

    def __getitem__(self, table: Table) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")


def read_parquet(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read Parquet with the declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(path)


def read_parquet_stream(spark: SparkSession, table: Table, input_dir: str) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the declared schema."""
    return spark.readStream.schema(table.ddl).parquet(
        input_dir, recursiveFileLookup=True
    )
