"""Shipping time and order backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from starmart.functions.dates import days_to_ship, month_start
from starmart.functions.measures import (
    or_zero,
    order_count,
    ratio,
    sum_columns,
    total_revenue,
    unshipped_count,
    truncated_quotient,
)
from starmart.functions.text import fold
from starmart.operators.lookup import join_lookups
from starmart.operators.reshape import labelled_rows
from starmart.operators.star import date_lookup
from starmart.schema import DATE_ROLES, FACT
from starmart.sources.tables import Tables


def daily_sales_and_backlog(star: Tables) -> DataFrame:
    """Return daily purchased, closed and open orders and rolling 7-day revenue, with no date gaps.

    An order closes on the later of its purchase and ship dates. The windows are unpartitioned
    because they process one row per day, regardless of the size of the fact table.
    """
    close_date = when(isnotnull("ship_date"), greatest(*DATE_ROLES))
    events = {"purchase": {"day": col("purchase_date")}, "closing": {"day": close_date}}
    metrics = {
        "purchased": ("purchase", "order_count"),
        "closed": ("closing", "order_count"),
        "revenue": ("purchase", "total_revenue"),
        "closed_revenue": ("closing", "total_revenue"),
    }
    daily_totals = (
        _totals_by_dates(star)
        .select("order_count", "total_revenue", labelled_rows("event", events))
        .filter(isnotnull("day"))
        .groupBy("day")
        .agg(
            *(
                F.sum(when(col("event") == event, col(measure))).alias(name)
                for name, (event, measure) in metrics.items()
            )
        )
    )
    date_window = Window.orderBy("full_date")
    return _fill_missing_days(daily_totals, list(metrics)).select(
        "full_date",
        "purchased",
        "closed",
        "revenue",
        F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum(col("purchased") - col("closed")).over(date_window).alias("open_orders"),
        F.sum(col("revenue") - col("closed_revenue"))
        .over(date_window)
        .alias("open_revenue"),
    )


def purchase_to_ship_months(star: Tables) -> DataFrame:
    """Aggregate orders by purchase and ship month; ``ship_month`` is null for unshipped orders."""
    monthly_order_count = F.sum("order_count").over(
        Window.partitionBy("purchase_month")
    )
    return (
        _totals_by_dates(star)
        .groupBy(
            month_start("purchase_date").alias("purchase_month"),
            month_start("ship_date").alias("ship_month"),
        )
        .agg(*sum_columns("order_count", "total_revenue"))
        .withColumn("order_share", ratio(col("order_count"), monthly_order_count))
    )


def days_to_ship_by_priority(star: Tables) -> DataFrame:
    """Return shipping time statistics by priority and channel, including exact median and p90.

    Lags are whole days, so percentiles are computed from a histogram to avoid sorting fact rows.
    """
    group_columns = ["priority", "channel"]
    lag = col("lag")
    orders_with_lag = col("timed")
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        join_lookups(
            star[FACT], *(date_lookup(star, role, "left") for role in DATE_ROLES)
        )
        .groupBy(*group_columns, days_to_ship().alias("lag"))
        .agg(order_count(), unshipped_count())
        .withColumns({column: fold(column) for column in group_columns})
        .withColumn("timed", when(lag.isNotNull(), col("order_count")).otherwise(0))
        .withColumn(
            "up_to_here", F.sum(orders_with_lag).over(group_window.orderBy(lag))
        )
        .withColumn("in_all", F.sum(orders_with_lag).over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to_here") * 100 >= col("in_all") * percent, lag))

    return histogram.groupBy(*group_columns).agg(
        *sum_columns("order_count", "unshipped"),
        F.sum(orders_with_lag).alias("timed_orders"),
        or_zero(F.sum(when(lag < 0, orders_with_lag))).alias("negative_lags"),
        truncated_quotient(F.sum(lag * orders_with_lag), F.sum(orders_with_lag))
        .cast("int")
        .alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(lag).alias("max_days"),
    )


def _totals_by_dates(star: Tables) -> DataFrame:
    """Aggregate facts by purchase and ship date, excluding rows with unmatched date keys."""
    return (
        join_lookups(
            star[FACT],
            date_lookup(star, "purchase_date"),
            date_lookup(star, "ship_date", "left"),
        )
        .filter(isnull("ship_date_id") | isnotnull("ship_date"))
        .groupBy(*DATE_ROLES)
        .agg(order_count(), total_revenue())
    )


def _fill_missing_days(daily_totals: DataFrame, measures: list[str]) -> DataFrame:
    """Fill gaps between ``day`` values with rows whose measures are zero."""
    days_to_next = datediff(lead("day").over(Window.orderBy("day")), "day")
    return (
        daily_totals.withColumn("quiet_days", or_zero(days_to_next - 1))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            date_add("day", "offset").alias("full_date"),
            *(
                or_zero(when(col("offset") == 0, col(name))).alias(name)
                for name in measures
            ),
        )
    )
