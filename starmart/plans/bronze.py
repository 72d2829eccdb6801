"""Bronze layer: ingest source sheets as raw text, with no other transformation.

A sheet is identified by its path and checksum. Sheets first seen together form one load, whose
timestamp is persisted in ``INGESTED_SHEETS``. That timestamp identifies the load in every layer, so
batch and streaming jobs can alternate on the same folder without ingesting a sheet twice.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from starmart.errors import raise_on_violations
from starmart.plans.load_log import LOAD_LOG, LoadBatch, list_loads
from starmart.schema import BIGINT, BRONZE, TEXT, TIMESTAMP, Table
from starmart.session import run_concurrently
from starmart.sources.scratch import ScratchSpace
from starmart.sources.sheets import (
    data_lines,
    fixed_splits,
    is_data_line,
    is_well_formed,
    read_lines,
    reject_hidden_sheets,
    summarize_sheets,
    with_parsed_fields,
)
from starmart.sources.tables import EmptyTables
from starmart.sources.warehouse import Draft, Warehouse

MALFORMED_LINES = Table.of("malformed_lines", "Bronze", file_name=TEXT, raw_line=TEXT)
INGESTED_SHEETS = Table.of(
    "landed_sheets",
    "Bronze",
    path=TEXT,
    checksum=BIGINT,
    data_lines=BIGINT,
    load_date_time=TIMESTAMP,
)

LOST_LINES = "lines delivered but not written"


def load_bronze(warehouse: Warehouse, folder: str, *, start_over: bool = False) -> None:
    """Overwrite Bronze with the sheets in a folder, routing malformed lines to ``MALFORMED_LINES``.

    A sheet already loaded into Gold keeps its load timestamp unless ``start_over`` is set.
    Nothing is published unless the written row count matches the sheets' data line count.
    """
    spark = warehouse.spark
    reject_hidden_sheets(spark, folder)
    lines = read_lines(spark.read, folder)
    known_sheets = EmptyTables(spark)[INGESTED_SHEETS]
    if warehouse.batches(LOAD_LOG) and not start_over:
        known_sheets = warehouse[INGESTED_SHEETS].join(
            warehouse[LOAD_LOG], "load_date_time", "left_semi"
        )
    with warehouse.draft() as draft, ScratchSpace(spark) as scratch, fixed_splits(
        spark
    ):
        sheets = scratch.materialize(
            _with_load_timestamp(summarize_sheets(lines), known_sheets)
        )
        ingested_sheets = known_sheets.unionByName(
            sheets.filter("is_new").select(*known_sheets.columns)
        )
        loads, written_count, _ = run_concurrently(
            spark,
            partial(list_loads, sheets, size=F.sum("data_lines")),
            partial(_stage_lines, draft, data_lines(lines, sheets)),
            partial(draft.write, INGESTED_SHEETS, ingested_sheets),
        )
        raise_on_violations(
            {LOST_LINES: sum(load.total_rows for load in loads) - written_count}
        )
        draft.replace(INGESTED_SHEETS, MALFORMED_LINES)
        draft.replace(BRONZE, batches=[load.batch for load in loads])


def append_bronze(warehouse: Warehouse, lines: DataFrame) -> list[LoadBatch]:
    """Append the sheets in ``lines`` that are not yet ingested. On failure, retry with the same sheets.

    Returns the input sheets' loads that have not reached Gold, oldest first.
    """
    with ScratchSpace(warehouse.spark) as scratch, fixed_splits(lines.sparkSession):
        sheets = scratch.materialize(
            _with_load_timestamp(summarize_sheets(lines), warehouse[INGESTED_SHEETS])
        )
        if not sheets.filter("is_new").isEmpty():
            warehouse.append({INGESTED_SHEETS: sheets.filter("is_new")})
        sheets_in_loads = warehouse[INGESTED_SHEETS].join(
            sheets, "load_date_time", "left_semi"
        )
        pending_loads = list_loads(
            sheets_in_loads, finished=warehouse[LOAD_LOG], size=F.sum("data_lines")
        )
        ingested_batches = warehouse.batches(BRONZE)
        for load in (
            load for load in pending_loads if load.batch not in ingested_batches
        ):
            with warehouse.draft() as draft:
                written_count = _stage_lines(
                    draft, data_lines(lines, load.rows_in(sheets))
                )
                raise_on_violations({LOST_LINES: load.total_rows - written_count})
                draft.append(MALFORMED_LINES, BRONZE, batch=load.batch)
    return pending_loads


def audit_sheets(archived_lines: DataFrame) -> DataFrame:
    """Return each sheet's data, loadable and malformed line counts and first malformed line number."""
    malformed_line_no = when(is_data_line() & ~is_well_formed(), col("line_no"))
    data_line_count = count_if("is_data")
    malformed_count = count("malformed_at")
    return (
        archived_lines.withColumns(
            {"is_data": is_data_line(), "malformed_at": malformed_line_no}
        )
        .groupBy("file_name")
        .agg(
            data_line_count.alias("data_lines"),
            (data_line_count - malformed_count).alias("loaded_rows"),
            malformed_count.alias("malformed_lines"),
            F.min("malformed_at").alias("first_malformed_line"),
        )
    )


def _with_load_timestamp(sheets: DataFrame, known_sheets: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``load_date_time``: the recorded timestamp, or the current time if new."""
    recorded_time = col("load_date_time")
    load_time = coalesce(recorded_time, lit(datetime.now(UTC)))
    joined_df = sheets.join(
        known_sheets.drop("data_lines"), ["path", "checksum"], "left"
    )
    return joined_df.withColumns(
        {"is_new": recorded_time.isNull(), "load_date_time": load_time}
    )


def _stage_lines(draft: Draft, lines: DataFrame) -> int:
    """Stage each line as a Bronze row or a malformed line, and return the total rows written."""
    malformed_record = when(~is_well_formed(), struct(*MALFORMED_LINES.columns))
    well_formed_line = when(isnull("rejected"), col("raw_line"))
    parsed_df = with_parsed_fields(
        lines.withColumn("rejected", malformed_record), well_formed_line
    )
    draft.write_judged(BRONZE, parsed_df, MALFORMED_LINES)
    return draft[BRONZE].select().union(draft[MALFORMED_LINES].select()).count()
