"""Run each streaming query by replaying tables from ``data_dir``, restarting after each delivery.

Each function writes to a sandbox warehouse and returns the stream's output table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import normalized_columns
from starmart.plans.facts import flatten
from starmart.schema import (
    BRONZE,
    CUSTOMER,
    DATE_ROLES,
    EMPLOYEE,
    FACT,
    LOCATION,
    PRODUCT,
    SHEET_LINES,
    SILVER,
    STAR,
)
from starmart.sources.warehouse import sandbox
from starmart.streaming import daily_close, layers, totals
from starmart.streaming.go_live import simulate_go_live
from starmart.streaming.replay import (
    assign_deliveries_by_load,
    replay_sheets,
    replay_table,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sheets as a stream and return the Bronze table with source file names."""
    source, warehouse = sandbox(spark, data_dir)
    replay_sheets(source[SHEET_LINES], partial(layers.feed_bronze, warehouse))
    return warehouse.with_lineage(BRONZE).drop("load_date_time")


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze stream and return the resulting Silver table."""
    source, warehouse = sandbox(spark, data_dir)
    replay_table(source[BRONZE], BRONZE, partial(layers.feed_silver, warehouse))
    return warehouse[SILVER]


def stream_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into the existing star schema; return new facts with normalized natural keys."""
    source, warehouse = sandbox(spark, data_dir, STAR)
    last_stored_id = warehouse.last_id(FACT)
    replay_table(source[SILVER], SILVER, partial(layers.feed_gold, warehouse))
    natural_keys = normalized_columns(
        *LOCATION.key, *PRODUCT.key, *CUSTOMER.key, *EMPLOYEE.key
    )
    new_facts = flatten(warehouse, after_id=last_stored_id)
    return new_facts.select(FACT.id, *natural_keys, *DATE_ROLES, "sale_price")


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales trend computed from the Silver stream."""
    source, warehouse = sandbox(spark, data_dir)
    replay_table(source[SILVER], SILVER, partial(totals.track_monthly_trend, warehouse))
    return warehouse[totals.MONTHLY_TREND]


def stream_revenue_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, unshipped count and revenue per shop from the fact stream."""
    source, warehouse = sandbox(spark, data_dir)
    start_query = partial(
        totals.track_shop_totals, warehouse, locations=source[LOCATION]
    )
    replay_table(source[FACT], FACT, start_query)
    return warehouse[totals.SHOP_TOTALS]


def stream_sale_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each sale in the Silver stream, with its latest ship date."""
    source, warehouse = sandbox(spark, data_dir)
    replay_table(source[SILVER], SILVER, partial(totals.track_sales, warehouse))
    return warehouse[totals.SALE_STATE]


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each load in the Silver stream."""
    source, warehouse = sandbox(spark, data_dir)
    replay_table(source[SILVER], SILVER, partial(totals.monitor_loads, warehouse))
    return warehouse[totals.LOAD_CHECKS]


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final or running revenue per purchase date, with late-arriving corrections."""
    source, warehouse = sandbox(spark, data_dir)
    start_query = partial(daily_close.close_days, warehouse)
    replay_table(
        source[SILVER],
        SILVER,
        start_query,
        delivery=assign_deliveries_by_load(source[SILVER]),
    )
    return daily_close.daily_ledger(warehouse)


def warehouse_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per layer after the backfill, streaming and batch rerun stages."""
    source, warehouse = sandbox(spark, data_dir)
    return simulate_go_live(warehouse, source[SHEET_LINES])
