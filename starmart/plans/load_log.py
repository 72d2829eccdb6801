"""Persistent log of the Silver loads applied to the star schema.

A load is the set of rows that share a ``load_date_time``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from starmart.operators.reshape import union_all
from starmart.plans.facts import REJECTED_SALES
from starmart.schema import BIGINT, CALENDAR, DIMENSIONS, FACT, TIMESTAMP, Table
from starmart.sources.warehouse import Warehouse

# Maps each count column in the log to the table whose inserted rows it counts.
_COUNTED_TABLES = {
    "set_aside_rows": REJECTED_SALES,
    "new_days": CALENDAR,
    **{f"new_{dimension.label}s": dimension for dimension in DIMENSIONS},
    "new_facts": FACT,
}
LOAD_LOG = Table.of(
    "load_log",
    "Gold",
    load_date_time=TIMESTAMP,
    **dict.fromkeys(_COUNTED_TABLES, BIGINT),
)

# Loads started by a Silver stream. That stream is responsible for completing them across micro-batches.
STREAMED_LOADS = Table.of("streamed_loads", "Gold", load_date_time=TIMESTAMP)


@dataclass(frozen=True, order=True)
class LoadBatch:
    """A load's timestamp (in epoch microseconds, to avoid time zone shifts) and row count."""

    micros: int
    total_rows: int

    @property
    def time(self) -> Column:
        return timestamp_micros(lit(self.micros))

    @property
    def batch(self) -> str:
        return f"load-{self.micros}"

    def rows_in(self, df: DataFrame) -> DataFrame:
        return df.filter(col("load_date_time") == self.time)


def list_loads(
    rows: DataFrame, finished: DataFrame | None = None, size: Column | None = None
) -> list[LoadBatch]:
    """List the loads in ``rows``, oldest first, excluding any in the ``finished`` log.

    ``size`` is the aggregate expression for a load's size and defaults to its row count.
    """
    size = count("*") if size is None else size
    load_sizes = rows.groupBy("load_date_time").agg(size.alias("count"))
    if finished is not None:
        load_sizes = load_sizes.join(finished, "load_date_time", "left_anti")
    collected_rows = load_sizes.select(unix_micros("load_date_time"), "count").collect()
    return sorted(LoadBatch(*row) for row in collected_rows)


def log_appended_load(warehouse: Warehouse, load: LoadBatch) -> None:
    """Log a load's inserted row counts, read from the tables so they stay accurate after a restart."""
    inserted_df = union_all(
        warehouse.batch_rows(table, load.batch).select(lit(name).alias("counted_as"))
        for name, table in _COUNTED_TABLES.items()
    )
    counts = [
        count_if(col("counted_as") == name).alias(name) for name in _COUNTED_TABLES
    ]
    warehouse.append(
        {LOAD_LOG: inserted_df.agg(load.time.alias("load_date_time"), *counts)},
        load.batch,
    )


def build_refresh_log(sales: DataFrame) -> DataFrame:
    """Build the load log for a full refresh, marking every load as finished with null counts."""
    loads = sales.select("load_date_time").dropna().distinct()
    return loads.withColumns(dict.fromkeys(_COUNTED_TABLES, lit(None)))
