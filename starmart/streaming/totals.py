"""Tables maintained by streaming aggregations.

No watermarks are used because sales and corrections can arrive arbitrarily late and must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, isnull, month, year
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_name, utc_date
from starmart.functions.measures import order_count, total_revenue, unshipped_count
from starmart.functions.nulls import any_null
from starmart.functions.text import fold
from starmart.plans.resends import latest_ship_date
from starmart.schema import (
    BIGINT,
    DATE,
    LOCATION,
    MONEY_TOTAL,
    REQUIRED_COLUMNS,
    SALE_KEY_COLUMNS,
    SALE_KEY_TEXT_COLUMNS,
    SHEET_FIELDS,
    TEXT,
    TIMESTAMP,
    Table,
)
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import start_upsert_sink, start_overwrite_sink

LATE_AFTER_DAYS = 45

MONTHLY_TREND = Table.of(
    "monthly_trend",
    "Gold",
    year_number="smallint",
    month_number="tinyint",
    month_name=TEXT,
    order_count=BIGINT,
    total_revenue=MONEY_TOTAL,
)
SHOP_TOTALS = Table.of(
    "shop_totals",
    "Gold",
    location_id=BIGINT,
    continent=TEXT,
    shop_name=TEXT,
    order_count=BIGINT,
    unshipped=BIGINT,
    total_revenue=MONEY_TOTAL,
).upserted_by(LOCATION.id)
SALE_STATE = Table.of(
    "sale_state",
    "Silver",
    **{name: SHEET_FIELDS[name].type for name in SALE_KEY_COLUMNS},
    sightings=BIGINT,
    first_load=TIMESTAMP,
    last_load=TIMESTAMP,
    ship_date=DATE,
).upserted_by(*SALE_KEY_COLUMNS)
LOAD_CHECKS = Table.of(
    "load_checks",
    "Silver",
    load_date_time=TIMESTAMP,
    total_rows=BIGINT,
    null_ship_dates=BIGINT,
    null_purchase_dates=BIGINT,
    incomplete_rows=BIGINT,
    late_rows=BIGINT,
    first_purchase=DATE,
    last_purchase=DATE,
)


def track_monthly_trend(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_TREND`` from a Silver stream. Late-arriving rows update past months."""
    date_col = "purchase_date"
    totals = (
        silver.dropna(subset=[date_col, "sale_price"])
        .groupBy(
            year(date_col).alias("year_number"), month(date_col).alias("month_number")
        )
        .agg(
            month_name(F.min(date_col)).alias("month_name"),
            order_count(),
            total_revenue(),
        )
    )
    return start_overwrite_sink(warehouse, MONTHLY_TREND, totals, every)


def track_shop_totals(
    warehouse: Warehouse,
    facts: DataFrame,
    locations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SHOP_TOTALS`` from a fact stream for the shops in ``locations``.

    Shop names are joined after aggregation to keep them out of the facts and the state store.
    """
    totals = facts.groupBy(LOCATION.id).agg(
        order_count(), unshipped_count(), total_revenue()
    )
    return start_upsert_sink(
        warehouse,
        SHOP_TOTALS,
        totals,
        every,
        enrich=lambda df: df.join(locations, LOCATION.id),
    )


def track_sales(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate repeated and resent Silver records into one ``SALE_STATE`` row per sale."""
    sales = (
        silver.dropna(subset=list(SALE_KEY_COLUMNS))
        .withColumns({name: fold(name) for name in SALE_KEY_TEXT_COLUMNS})
        .groupBy(*SALE_KEY_COLUMNS)
        .agg(
            count("*").alias("sightings"),
            F.min("load_date_time").alias("first_load"),
            F.max("load_date_time").alias("last_load"),
            latest_ship_date(),
        )
    )
    return start_upsert_sink(warehouse, SALE_STATE, sales, every)


def monitor_loads(
    warehouse: Warehouse,
    silver: DataFrame,
    every: str | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Maintain per-load counts of unshipped, incomplete and late rows in ``LOAD_CHECKS``."""
    load_date = utc_date("load_date_time")
    metrics = silver.groupBy("load_date_time").agg(
        count("*").alias("total_rows"),
        count_if(isnull("ship_date")).alias("null_ship_dates"),
        count_if(isnull("purchase_date")).alias("null_purchase_dates"),
        count_if(any_null(REQUIRED_COLUMNS)).alias("incomplete_rows"),
        count_if(datediff(load_date, "purchase_date") > late_after_days).alias(
            "late_rows"
        ),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return start_overwrite_sink(warehouse, LOAD_CHECKS, metrics, every)
