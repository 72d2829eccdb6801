"""Revenue summary by continent and month, maintained incrementally without rescanning Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit, some, when

from starmart.functions.measures import sum_columns
from starmart.plans.load_log import list_loads
from starmart.reports.trends import continent_month_totals, sales_with_location
from starmart.schema import BIGINT, DATE, MONEY_TOTAL, TEXT, Table
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse

MONTHLY_SUMMARY = Table.of(
    "monthly_summary",
    "Gold",
    continent=TEXT,
    month_start=DATE,
    order_count=BIGINT,
    total_revenue=MONEY_TOTAL,
    merge_action=TEXT,
)


def build_monthly_summary(warehouse: Warehouse, star: Tables) -> None:
    totals = continent_month_totals(sales_with_location(star, "continent"))
    warehouse.replace(
        {MONTHLY_SUMMARY: totals.withColumn("merge_action", lit("inserted"))}
    )


def upsert_monthly_summary(warehouse: Warehouse, silver: DataFrame) -> None:
    """Upsert new and late-arriving sales into the summary, recording each row's ``merge_action``.

    The upsert is idempotent: loads already applied to the summary are skipped.
    A failed call leaves the summary unchanged.
    """
    applied_batches = warehouse.batches(MONTHLY_SUMMARY)
    loads = [load for load in list_loads(silver) if load.batch not in applied_batches]
    if not loads and not silver.isEmpty():
        return
    pending_sales = silver.filter(
        col("load_date_time").isin([load.time for load in loads])
    )
    valid_sales = pending_sales.dropna(
        subset=["continent", "purchase_date", "sale_price"]
    )
    incoming_totals = continent_month_totals(valid_sales).withColumn(
        "is_new", lit(True)
    )
    action = (
        when(every("is_new"), "inserted")
        .when(some("is_new"), "updated")
        .otherwise("unchanged")
    )

    def merge_totals(existing_totals: DataFrame) -> DataFrame:
        return (
            existing_totals.withColumn("is_new", lit(False))
            .unionByName(incoming_totals, allowMissingColumns=True)
            .groupBy("continent", "month_start")
            .agg(
                *sum_columns("order_count", "total_revenue"),
                action.alias("merge_action"),
            )
        )

    parts = warehouse.parts(MONTHLY_SUMMARY)
    warehouse.rewrite(
        MONTHLY_SUMMARY, parts, merge_totals, batches=[load.batch for load in loads]
    )
