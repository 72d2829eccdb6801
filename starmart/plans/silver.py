"""Silver layer: cast and validate Bronze rows. Cleaning is row-level and needs no shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
    split,
    struct,
    trim,
    when,
)

from starmart.errors import raise_on_violations
from starmart.functions.conversion import invalid_columns, row_is_valid, typed_columns
from starmart.functions.measures import or_zero
from starmart.operators.lookup import Lookup, join_lookups
from starmart.plans.load_log import LoadBatch
from starmart.schema import (
    BRONZE,
    SHEET_COLUMNS,
    SILVER,
    TEXT,
    Field,
    Table,
    sheet_columns,
)
from starmart.sources.scratch import materialize
from starmart.sources.sheets import is_data_line, parse_lines
from starmart.sources.warehouse import Warehouse

QUARANTINE = Table(
    "quarantined_sales",
    "Bronze",
    (*BRONZE.fields, Field("bad_columns", TEXT)),
    BRONZE.lineage,
)


def cast_and_validate(
    bronze: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Cast and timestamp Bronze rows, preserving invalid rows in the ``rejected`` struct column.

    Text values and duplicate rows are left unchanged.
    """
    rejected_row = struct(*bronze.columns, invalid_columns().alias("bad_columns"))
    validated = bronze.withColumn("rejected", when(~row_is_valid(), rejected_row))
    typed = {
        name: when(isnull("rejected"), value) for name, value in typed_columns().items()
    }
    return validated.withColumns(
        {**typed, "load_date_time": _load_time(bronze, loaded_at)}
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return invalid Bronze rows unchanged, listing the failing columns in ``bad_columns``."""
    return bronze.filter(~row_is_valid()).withColumn("bad_columns", invalid_columns())


def load_silver(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    *,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite Silver and its quarantine table. A failed load leaves both unchanged.

    ``bronze`` defaults to the warehouse's Bronze table, whose rows keep their load timestamps, so
    reprocessing them does not create a new load. With ``strict``, an invalid value raises
    ``ConstraintViolation`` instead of being quarantined.
    """
    batches = warehouse.batches(BRONZE) if bronze is None else ()
    bronze = warehouse.with_lineage(BRONZE) if bronze is None else bronze
    with warehouse.draft() as draft:
        draft.write_judged(SILVER, cast_and_validate(bronze, loaded_at), QUARANTINE)
        if strict:
            violations = draft[QUARANTINE].select(
                explode(split("bad_columns", ",")).alias("name")
            )
            counts = violations.groupBy("name").count().collect()
            raise_on_violations({f"invalid {name}": count for name, count in counts})
        draft.replace(QUARANTINE, SILVER, batches=batches)


def append_silver(
    warehouse: Warehouse, bronze: DataFrame, batch: str | None = None
) -> None:
    """Append Bronze rows to Silver and its quarantine table; idempotent for a named ``batch``."""
    with warehouse.draft() as draft:
        draft.write_judged(SILVER, cast_and_validate(bronze), QUARANTINE)
        draft.append(QUARANTINE, SILVER, batch=batch)


def clean_load(warehouse: Warehouse, load: LoadBatch) -> None:
    """Append a whole load from the warehouse's Bronze table to Silver, unless already loaded."""
    if load.batch not in warehouse.batches(SILVER):
        bronze = load.rows_in(warehouse.with_lineage(BRONZE, load.batch))
        append_silver(warehouse, bronze, load.batch)


def append_valid_sheets(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Append the fully valid sheets in a line archive to Silver, skipping all other sheets.

    Returns each sheet's validation result and its row counts in Silver after the append.
    """
    validation_results = materialize(validate_sheets(archive))
    accepted = Lookup(
        validation_results.filter("accepted").select("file_name"),
        ["file_name"],
        "inner",
    )
    lines = join_lookups(archive.filter(is_data_line()), accepted)
    typed = {**typed_columns(), "load_date_time": current_timestamp()}
    warehouse.append({SILVER: parse_lines(lines).withColumns(typed)})
    silver_by_file = warehouse.with_lineage(SILVER).groupBy("file_name")
    counts = silver_by_file.agg(
        F.count("*").alias("silver_rows"),
        count_if(isnull("ship_date")).alias("null_ship_dates"),
    )
    return validation_results.join(counts, "file_name", "left").fillna(0)


def validate_sheets(archive: DataFrame) -> DataFrame:
    """Count total and malformed or invalid data lines per sheet, accepting error-free sheets."""
    line_counts = archive.groupBy("file_name").agg(
        count_if(is_data_line()).alias("data_lines")
    )
    valid_rows = parse_lines(archive.filter(is_data_line())).filter(row_is_valid())
    bad_lines = col("data_lines") - or_zero("count")
    return line_counts.join(
        valid_rows.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        "data_lines",
        bad_lines.alias("bad_lines"),
        (bad_lines == 0).alias("accepted"),
    )


def trim_and_dedupe(silver: DataFrame) -> DataFrame:
    """Trim text and deduplicate sales, returning each sale's earliest load time and row count."""
    return (
        silver.withColumns({name: trim(name) for name in sheet_columns(TEXT)})
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.min("load_date_time").alias("load_date_time"),
            F.count("*").alias("copies"),
        )
    )


def _load_time(bronze: DataFrame, loaded_at: datetime | None) -> Column:
    load_time_columns = ["load_date_time"] if "load_date_time" in bronze.columns else []
    return coalesce(lit(loaded_at), *load_time_columns, current_timestamp())
