"""Streaming loads for Bronze, Silver and Gold that apply the same rules as the batch loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.bronze import append_bronze
from starmart.plans.end_to_end import carry_lines
from starmart.plans.gold import append_gold
from starmart.plans.load_log import LOAD_LOG, STREAMED_LOADS, list_loads
from starmart.plans.silver import append_silver, clean_load
from starmart.schema import BRONZE
from starmart.sources.sheets import read_lines, reject_hidden_sheets
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import start_foreach_batch


def stream_to_warehouse(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream new sheets into the star schema, skipping those already loaded by a batch job."""
    return _start_file_stream(warehouse, "sheets", folder, carry_lines, every)


def feed_bronze(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each new sheet to Bronze once, with its file name, and quarantine malformed lines."""
    return _start_file_stream(warehouse, "bronze", folder, append_bronze, every)


def feed_silver(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean a Bronze stream, appending valid rows to Silver and quarantining the rest.

    Loads from this warehouse's Bronze table are cleaned in full under their original batch names,
    as in the batch jobs, so processing the same load in both modes creates no duplicates.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if "load_date_time" in batch_df.columns:
            bronze_batches = warehouse.batches(BRONZE)
            timestamped_df = batch_df.filter(isnotnull("load_date_time"))
            known_loads = [
                load
                for load in list_loads(timestamped_df)
                if load.batch in bronze_batches
            ]
            for load in known_loads:
                clean_load(warehouse, load)
            is_known = unix_micros("load_date_time").isin(
                [load.micros for load in known_loads]
            )
            batch_df = batch_df.filter(~is_known.eqNullSafe(True))
            if batch_df.isEmpty():
                return
        append_silver(warehouse, batch_df, batch)

    return start_foreach_batch(warehouse, "silver", bronze, process_batch, every)


def feed_gold(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a Silver stream to the star schema, skipping loads completed by a batch job.

    Two versions of a customer may or may not share a micro-batch, and batch boundaries must not
    affect which sales are stored. Conflicting customers are therefore accepted and reported.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if warehouse.batches(LOAD_LOG):
            batch_df = batch_df.join(warehouse[LOAD_LOG], "load_date_time", "left_anti")
        warehouse.append(
            {STREAMED_LOADS: batch_df.select("load_date_time").distinct()}, batch
        )
        append_gold(warehouse, batch_df, batch, admit_conflicts=True)

    return start_foreach_batch(warehouse, "gold", silver, process_batch, every)


def _start_file_stream(
    warehouse: Warehouse,
    name: str,
    folder: str,
    load_fn: Callable[[Warehouse, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    def process_batch(lines: DataFrame, _batch: str) -> None:
        reject_hidden_sheets(warehouse.spark, folder)
        load_fn(warehouse, lines)

    reject_hidden_sheets(warehouse.spark, folder)
    # By default, Spark skips files over a week older than the newest one, such as restored files.
    lines = read_lines(
        warehouse.spark.readStream.option("maxFileAge", "36500d"), folder
    )
    return start_foreach_batch(warehouse, name, lines, process_batch, every)
