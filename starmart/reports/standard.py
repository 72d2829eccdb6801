"""The six standard reports that run after every refresh.

Revenue is the sum of sale prices before discounts and includes unshipped sales. Grouping ignores
case and trailing spaces, and each group is labelled with its minimum original value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, when

from starmart.functions.dates import days_to_ship
from starmart.functions.measures import (
    money_mean,
    order_count,
    sum_columns,
    total_revenue,
    truncated_quotient,
)
from starmart.functions.text import fold, canonical_values
from starmart.operators.lookup import join_lookups
from starmart.operators.star import date_lookup, aggregate_by_member
from starmart.schema import DATE_ROLES, EMPLOYEE, FACT, LOCATION, PRODUCT, Dimension
from starmart.sources.tables import Tables

# Reports group products by configuration, ignoring storage type.
PRODUCT_GROUP_COLUMNS = ("pc_make", "pc_model", "storage_capacity", "ram")


def revenue_by_continent(star: Tables) -> DataFrame:
    """Return order count, revenue and average order value by continent, highest revenue first."""
    avg_order_value = money_mean(col("total_revenue"), col("order_count"))
    totals = _revenue_by(star, LOCATION, "continent")
    return totals.withColumn("avg_order_value", avg_order_value).orderBy(
        desc("total_revenue")
    )


def monthly_sales_trend(star: Tables) -> DataFrame:
    """Return order count and revenue for each purchase month with sales, in chronological order."""
    return (
        aggregate_by_member(star, "purchase_date_id", order_count(), total_revenue())
        .groupBy("year_number", "month_number", "month_name")
        .agg(*sum_columns("order_count", "total_revenue"))
        .orderBy("year_number", "month_number")
    )


def top_products(star: Tables, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties on normalized product columns."""
    return (
        _revenue_by(star, PRODUCT, *PRODUCT_GROUP_COLUMNS)
        .withColumnRenamed("order_count", "units_sold")
        .orderBy(desc("total_revenue"), *map(fold, PRODUCT_GROUP_COLUMNS))
        .limit(count)
    )


def revenue_by_department(star: Tables) -> DataFrame:
    """Return order count and revenue by sales department, highest revenue first."""
    return _revenue_by(star, EMPLOYEE, "sales_person_department").orderBy(
        desc("total_revenue")
    )


def shipment_status(star: Tables) -> DataFrame:
    """Return order count and revenue for shipped and unshipped orders."""
    status = when(isnull("ship_date_id"), "Not Yet Shipped").otherwise("Shipped")
    return (
        star[FACT]
        .groupBy(status.alias("shipment_status"))
        .agg(order_count(), total_revenue())
    )


def avg_days_to_ship(star: Tables) -> DataFrame:
    """Return one row with the mean days to ship, truncated toward zero; null if nothing shipped."""
    shipped_sales = join_lookups(
        star[FACT], *(date_lookup(star, role) for role in DATE_ROLES)
    )
    avg_days = truncated_quotient(F.sum(days_to_ship()), F.count("*"))
    return shipped_sales.agg(avg_days.cast("int").alias("avg_days_to_ship"))


STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        revenue_by_continent,
        monthly_sales_trend,
        top_products,
        revenue_by_department,
        shipment_status,
        avg_days_to_ship,
    )
}


def _revenue_by(star: Tables, dimension: Dimension, *group_columns: str) -> DataFrame:
    return (
        aggregate_by_member(star, dimension.id, order_count(), total_revenue())
        .groupBy(*map(fold, group_columns))
        .agg(
            canonical_values(group_columns).alias("label"),
            *sum_columns("order_count", "total_revenue"),
        )
        .select("label.*", "order_count", "total_revenue")
    )
