"""Sales trend reports."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    sequence,
    weekday,
    year,
)

from starmart.functions.dates import month_from_index, month_index, month_start
from starmart.functions.measures import (
    money_mean,
    money_sum,
    order_count,
    ratio,
    sum_columns,
    total_revenue,
    unshipped_count,
)
from starmart.functions.text import fold, normalized_columns
from starmart.operators.lookup import join_lookups
from starmart.operators.star import date_lookup, aggregate_by_member, dimension_lookup
from starmart.schema import CUSTOMER, FACT, LOCATION
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_CUBE_COLUMNS = ("channel", "payment_method", "priority")


def sales_with_location(star: Tables, *location_columns: Column | str) -> DataFrame:
    """Return each sale's price, purchase date and location columns, dropping unmatched facts."""
    facts = star[FACT].select(LOCATION.id, "purchase_date_id", "sale_price")
    return join_lookups(
        facts,
        date_lookup(star, "purchase_date"),
        dimension_lookup(star, LOCATION.id, *location_columns),
    )


def continent_month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate denormalized sales into totals by case-folded continent and ``month_start``."""
    return (
        sales.groupBy("continent", "purchase_date")
        .agg(order_count(), total_revenue())
        .groupBy(
            *normalized_columns("continent"),
            month_start("purchase_date").alias("month_start"),
        )
        .agg(*sum_columns("order_count", "total_revenue"))
    )


def continent_month_activity(star: Tables) -> DataFrame:
    """Return orders, backlog, distinct customers and revenue by case-folded continent and purchase month."""
    month_columns = ["year_number", "month_number"]
    facts = star[FACT].select(
        LOCATION.id, CUSTOMER.id, "purchase_date_id", "ship_date_id", "sale_price"
    )
    sales = join_lookups(
        facts,
        dimension_lookup(star, "purchase_date_id", *month_columns),
        dimension_lookup(star, LOCATION.id, *normalized_columns("continent")),
    )
    customer_count = count_distinct(CUSTOMER.id).alias("customers")
    return sales.groupBy("continent", *month_columns).agg(
        order_count(), unshipped_count(), customer_count, total_revenue()
    )


def monthly_revenue_growth(star: Tables) -> DataFrame:
    """Return monthly and YTD revenue by continent, with month-over-month and year-over-year growth."""
    totals = materialize(continent_month_totals(sales_with_location(star, "continent")))
    month = month_index("month_start")
    month_range = totals.agg(sequence(F.min(month), F.max(month))).scalar()
    month_spine = (
        totals.select("continent")
        .distinct()
        .withColumn("months", month_range)
        .select("continent", explode("months").alias("month"))
        .select("continent", month_from_index(col("month")).alias("month_start"))
    )
    revenue = col("total_revenue")
    continent_window = Window.partitionBy("continent").orderBy("month_start")
    ytd_window = Window.partitionBy("continent", year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        previous_revenue = lag(revenue, lag_months).over(continent_window)
        return ratio(revenue - previous_revenue, previous_revenue)

    return (
        month_spine.join(totals, ["continent", "month_start"], "left")
        .fillna(0)
        .select(
            "continent",
            "month_start",
            revenue,
            F.sum(revenue).over(ytd_window).alias("ytd_revenue"),
            growth_rate(1).alias("month_growth"),
            growth_rate(12).alias("year_growth"),
        )
    )


def quarterly_sales_cube(star: Tables) -> DataFrame:
    """Return quarterly totals for every grouping set of channel, payment method and priority.

    A null grouping column marks a subtotal over all its values. Facts are pre-aggregated at the
    finest grain, so the eight grouping sets expand the aggregates instead of the fact rows.
    """
    quarter_columns = ["year_number", "quarter_number"]
    total_discount = money_sum("discount_amount").alias("total_discount")
    base_totals = (
        join_lookups(
            star[FACT], dimension_lookup(star, "purchase_date_id", *quarter_columns)
        )
        .groupBy(*quarter_columns, *_CUBE_COLUMNS)
        .agg(order_count(), unshipped_count(), total_revenue(), total_discount)
        .withColumns({column: fold(column) for column in _CUBE_COLUMNS})
    )
    grouping_sets = [
        [*quarter_columns, *group_columns]
        for size in range(len(_CUBE_COLUMNS) + 1)
        for group_columns in combinations(_CUBE_COLUMNS, size)
    ]
    return base_totals.groupingSets(
        grouping_sets, *quarter_columns, *_CUBE_COLUMNS
    ).agg(*sum_columns("order_count", "unshipped", "total_revenue", "total_discount"))


def sales_by_weekday(star: Tables) -> DataFrame:
    """Return order count, revenue and average revenue per trading day by weekday, Monday first."""
    weekday_number = (weekday("full_date") + 1).alias("weekday_number")
    revenue_per_day = money_mean(col("total_revenue"), col("trading_days"))
    return (
        aggregate_by_member(star, "purchase_date_id", order_count(), total_revenue())
        .groupBy(weekday_number, "weekday_name")
        .agg(
            count("*").alias("trading_days"),
            *sum_columns("order_count", "total_revenue"),
        )
        .withColumn("revenue_per_day", revenue_per_day)
        .orderBy("weekday_number")
    )
