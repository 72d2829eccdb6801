"""Sandboxed entry points that run each load against the tables in ``data_dir``.

These functions write to a sandbox warehouse, never to ``data_dir``, and return the stored result.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, element_at, isnotnull, lit

from starmart.operators.numbering import add_row_numbers
from starmart.plans import (
    bronze,
    calendar,
    facts,
    gold,
    history,
    repairs,
    resends,
    silver,
    successive,
    summaries,
)
from starmart.plans.compaction import compact
from starmart.plans.dimensions import load_dimension, merge_dimension
from starmart.plans.drills import stop_after
from starmart.plans.end_to_end import refresh_warehouse
from starmart.plans.load_log import LOAD_LOG, list_loads
from starmart.plans.losses import summarize_load_outcomes
from starmart.quality import validation
from starmart.quality.comparison import compare_stars
from starmart.reports.trends import continent_month_activity
from starmart.schema import (
    BRONZE,
    CALENDAR,
    CUSTOMER,
    EMPLOYEE,
    FACT,
    LAYER_TABLES,
    LOCATION,
    SURROGATE_KEY_TABLES,
    PRODUCT,
    SHEET_LINES,
    SILVER,
    STAR,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import ScratchSpace
from starmart.sources.sheets import restore_sheets
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse, open_tables, sandbox

log = logging.getLogger(__name__)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the eight tables, rerun the setup, and describe the resulting tables."""
    source, warehouse = sandbox(spark, data_dir)
    warehouse.create()
    warehouse.append({table: source[table] for table in LAYER_TABLES})
    reopened = Warehouse(spark, warehouse.root.path)
    reopened.create()
    return validation.describe_tables(reopened, LAYER_TABLES)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived sheets as CSV files and ingest them into Bronze."""
    source, warehouse = sandbox(spark, data_dir)
    bronze.load_bronze(warehouse, _restore_sheet_folder(source, warehouse))
    return warehouse[BRONZE]


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcomes for the lines of each archived sheet."""
    return bronze.audit_sheets(open_tables(spark, data_dir)[SHEET_LINES])


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver from Bronze."""
    source, warehouse = sandbox(spark, data_dir)
    silver.load_silver(warehouse, source[BRONZE])
    return warehouse[SILVER]


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined Bronze rows with the names of their invalid columns."""
    source, warehouse = sandbox(spark, data_dir)
    warehouse.replace({silver.QUARANTINE: silver.get_rejected_rows(source[BRONZE])})
    return warehouse[silver.QUARANTINE]


def silver_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid sheets and return each sheet's validation result."""
    source, warehouse = sandbox(spark, data_dir)
    return silver.append_valid_sheets(warehouse, source[SHEET_LINES])


def silver_trim_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a trimmed, deduplicated copy of Silver."""
    source, warehouse = sandbox(spark, data_dir)
    return warehouse.save(
        "distinct_sales", "Silver", silver.trim_and_dedupe(source[SILVER])
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and Gold from Bronze and reconcile row counts across the layers."""
    source, warehouse = _refresh_from_bronze(spark, data_dir)
    layers = {BRONZE: source[BRONZE], SILVER: warehouse[SILVER], FACT: warehouse[FACT]}
    return validation.reconcile(layers)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and Gold from Bronze and summarize the rows loaded or dropped, by reason."""
    _, warehouse = _refresh_from_bronze(spark, data_dir)
    return summarize_load_outcomes(warehouse)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer from the sheets and report activity by continent and month."""
    source, warehouse = sandbox(spark, data_dir)
    refresh_warehouse(warehouse, _restore_sheet_folder(source, warehouse))
    return continent_month_activity(warehouse)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range that the date dimension must cover for Silver."""
    return calendar.date_bounds(open_tables(spark, data_dir)[SILVER])


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from Silver."""
    source, warehouse = sandbox(spark, data_dir)
    calendar.load_calendar(warehouse, source[SILVER])
    return warehouse[CALENDAR]


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover Silver, flagging added dates with ``is_new``."""
    source, warehouse = sandbox(spark, data_dir, [CALENDAR])
    calendar.extend_calendar(warehouse, source[SILVER])
    existing_dates = source[CALENDAR].select("full_date", lit(False).alias("is_new"))
    dates = (
        warehouse[CALENDAR]
        .join(existing_dates, "full_date", "left")
        .fillna({"is_new": True})
    )
    return dates.select(*CALENDAR.columns, "is_new")


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one member per shop and location, with the minimum recorded shop age."""
    return _load_dimension(spark, data_dir, LOCATION)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one member per contact number whose details are consistent across its sales."""
    return _load_dimension(spark, data_dir, CUSTOMER)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one member per product configuration, with the minimum recorded market price."""
    return _load_dimension(spark, data_dir, PRODUCT)


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one member per name and department, with the minimum recorded sales total."""
    return _load_dimension(spark, data_dir, EMPLOYEE)


def merge_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver locations into the dimension, flagging inserts with ``is_new``."""
    return _merge_dimension(spark, data_dir, LOCATION)


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge conflict-free Silver customers into the dimension, flagging inserts with ``is_new``."""
    return _merge_dimension(spark, data_dir, CUSTOMER)


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver products into the dimension, flagging inserts with ``is_new``."""
    return _merge_dimension(spark, data_dir, PRODUCT)


def merge_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver employees into the dimension, flagging inserts with ``is_new``."""
    return _merge_dimension(spark, data_dir, EMPLOYEE)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from Silver, resolving keys against the existing dimensions."""
    source, warehouse = sandbox(spark, data_dir)
    facts.load_facts(warehouse, source[SILVER], dimensions=source)
    return warehouse[FACT]


def repeatable_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to Silver sales, starting after the highest fact id."""
    source = open_tables(spark, data_dir)
    sort_keys = [
        "purchase_date",
        "customer_contact_number",
        "pc_make",
        "pc_model",
        "sale_price",
    ]
    sales = source[SILVER].select(*sort_keys)
    max_id = source[FACT].agg(F.max(FACT.id)).first()[0] or 0
    numbered = add_row_numbers(
        sales, FACT.id, ScratchSpace(spark), after=max_id, order_by=sort_keys
    )
    return numbered.select(FACT.id, *sort_keys)


def clear_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of Gold and report each table's before/after row counts and next id."""
    source, warehouse = sandbox(spark, data_dir, STAR)
    gold.clear_gold(warehouse)
    last_ids = {table: warehouse.last_id(table) for table in SURROGATE_KEY_TABLES}
    next_ids = create_map(
        *(lit(v) for table in last_ids for v in (table.name, last_ids[table] + 1))
    )
    counts_before = validation.count_rows(source, STAR).withColumnRenamed(
        "total_rows", "rows_before"
    )
    return counts_before.join(
        validation.describe_tables(warehouse, STAR), "table_name"
    ).select(
        "table_name",
        "rows_before",
        col("total_rows").alias("rows_after"),
        "column_names",
        element_at(next_ids, col("table_name")).cast("bigint").alias("next_id"),
    )


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from all of Silver and return the denormalized sales."""
    source, warehouse = sandbox(spark, data_dir)
    gold.refresh_gold(warehouse, source[SILVER])
    return facts.flatten(warehouse)


def gold_refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict full refresh from each Silver load and return the outcomes."""
    source, warehouse = sandbox(spark, data_dir)
    return successive.refresh_from_each_load(warehouse, source[SILVER])


def gold_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a Gold refresh after the dimension step, rerun it, and inspect the tables."""
    source, warehouse = sandbox(spark, data_dir, STAR)
    with stop_after(gold.LoadStep.DIMENSIONS) as interrupt:
        gold.refresh_gold(warehouse, source[SILVER], on_step=interrupt)
    gold.refresh_gold(warehouse, source[SILVER])
    return validation.inspect_star(warehouse)


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all of Silver to the existing star schema and return the new facts, denormalized."""
    source, warehouse = sandbox(spark, data_dir, STAR)
    last_sale_id = gold.append_gold(warehouse, source[SILVER])
    log.info(
        "the star now holds %s", dict(validation.count_rows(warehouse, STAR).collect())
    )
    return facts.flatten(warehouse, after_id=last_sale_id)


def gold_incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each Silver load, interrupt and resume the middle one, and return the load log."""
    source, warehouse = sandbox(spark, data_dir, STAR)
    loads_before_failure = len(list_loads(source[SILVER])) // 2
    with stop_after(
        gold.LoadStep.DIMENSIONS, spared_loads=loads_before_failure
    ) as interrupt:
        successive.apply_pending_loads(warehouse, source[SILVER], on_step=interrupt)
    successive.apply_pending_loads(warehouse, source[SILVER])
    return warehouse[LOAD_LOG]


def filter_replayed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that are not yet in the fact table."""
    source, warehouse = sandbox(spark, data_dir)
    return resends.quarantine_replays(warehouse, source[SILVER], star=source)


def merge_late_ship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving ship dates and return each fact's ship date id and ``updated`` flag."""
    source, warehouse = sandbox(spark, data_dir, [FACT, CUSTOMER, PRODUCT, CALENDAR])
    parts_before = set(warehouse.parts(FACT))
    updates = resends.merge_ship_dates(warehouse, source[SILVER])
    parts_after = set(warehouse.parts(FACT))
    rewritten = warehouse.read_parts(FACT, parts_after - parts_before).join(
        updates, FACT.id, "left"
    )
    unchanged = warehouse.read_parts(FACT, parts_after & parts_before)
    merged = rewritten.unionByName(unchanged, allowMissingColumns=True)
    return merged.select(
        FACT.id, "ship_date_id", isnotnull("ship_date").alias("updated")
    )


def monthly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from the existing star schema and upsert Silver into it."""
    source, warehouse = sandbox(spark, data_dir)
    summaries.build_monthly_summary(warehouse, source)
    summaries.upsert_monthly_summary(warehouse, source[SILVER])
    return warehouse[summaries.MONTHLY_SUMMARY]


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the existing star schema as a single denormalized table."""
    source, warehouse = sandbox(spark, data_dir)
    facts.export_flat_sales(warehouse, source)
    return warehouse[facts.FLAT_SALES]


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load, compact, and replay; return Silver with before/after file counts."""
    source, warehouse = sandbox(spark, data_dir)
    loads = list_loads(source[SILVER])

    def append_and_count_files() -> Column:
        for load in loads:
            warehouse.append({SILVER: load.rows_in(source[SILVER])}, load.batch)
        return lit(warehouse.stored_files(SILVER)).cast("bigint")

    files_before = append_and_count_files()
    compact(warehouse, LAYER_TABLES)
    warehouse.expire(SILVER)
    files_after = append_and_count_files()
    return warehouse[SILVER].withColumns(
        {"files_before": files_before, "files_after": files_after}
    )


def merge_repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member that is left once repeated natural keys are merged, with what it took over."""
    source, warehouse = sandbox(spark, data_dir, SURROGATE_KEY_TABLES)
    return repairs.summarize_merge(
        source, warehouse, repairs.merge_repeated_members(warehouse)
    )


def repair_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair foreign keys and label each fact as intact, repaired (date added) or quarantined."""
    _, warehouse = sandbox(spark, data_dir, STAR)
    orphan_ids = repairs.repair_foreign_keys(warehouse).withColumn(
        "outcome", lit("repaired")
    )
    valid_facts = (
        warehouse[FACT].join(orphan_ids, FACT.id, "left").fillna({"outcome": "intact"})
    )
    quarantined = warehouse[repairs.QUARANTINED_FACTS].withColumn(
        "outcome", lit("quarantined")
    )
    all_facts = valid_facts.unionByName(quarantined, allowMissingColumns=True)
    return all_facts.select(FACT.id, "sale_price", "outcome", "broken_keys")


def compare_gold_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the star schemas built from Silver by a full refresh and by incremental loads."""
    (source, report), (_, full), (_, incremental) = (
        sandbox(spark, data_dir) for _ in range(3)
    )
    run_concurrently(
        spark,
        partial(gold.refresh_gold, full, source[SILVER]),
        partial(successive.apply_pending_loads, incremental, source[SILVER]),
    )
    return compare_stars(full, incremental, report)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from the existing dimension and all Silver loads."""
    source, warehouse = sandbox(spark, data_dir)
    history.update_customer_history(warehouse, source[CUSTOMER], source[SILVER])
    return warehouse[history.CUSTOMER_HISTORY]


def _restore_sheet_folder(source: Tables, warehouse: Warehouse) -> str:
    folder = f"{warehouse.root.path}/sheets"
    restore_sheets(source[SHEET_LINES], folder)
    return folder


def _refresh_from_bronze(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Warehouse]:
    source, warehouse = sandbox(spark, data_dir)
    silver.load_silver(warehouse, source[BRONZE])
    gold.refresh_gold(warehouse, warehouse[SILVER])
    return source, warehouse


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    source, warehouse = sandbox(spark, data_dir)
    load_dimension(warehouse, source[SILVER], dimension)
    return warehouse[dimension]


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    source, warehouse = sandbox(spark, data_dir, [dimension])
    last_stored_id = merge_dimension(warehouse, source[SILVER], dimension)
    return warehouse[dimension].withColumn("is_new", col(dimension.id) > last_stored_id)
