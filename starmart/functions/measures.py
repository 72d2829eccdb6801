"""Measures shared across reports. Monetary values use decimal types to keep totals exact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count_if,
    isnull,
    lit,
    nullif,
    try_divide,
)

from starmart.schema import MONEY_TOTAL


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate: exact decimal sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def order_count() -> Column:
    """Aggregate: number of sales. The source has no quantity column, so each row is one unit."""
    return F.count("*").alias("order_count")


def total_revenue() -> Column:
    """Aggregate: sum of sale prices. Discounts are not subtracted."""
    return money_sum("sale_price").alias("total_revenue")


def unshipped_count() -> Column:
    """Aggregate: number of fact rows without a ship date."""
    return count_if(isnull("ship_date_id")).alias("unshipped")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum of each column, aliased to its original name, for rolling up subtotals."""
    return [F.sum(name).alias(name) for name in columns]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding; return null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def truncated_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and truncate toward zero; return null if ``denominator`` is 0."""
    return call_function("div", numerator, nullif(denominator, lit(0)))


def money_mean(total: Column, count: Column) -> Column:
    """Return the mean truncated toward zero to six decimal places, unlike Spark's ``avg``."""
    mean_micros = truncated_quotient(total * 1_000_000, count)
    return (mean_micros * lit(Decimal("0.000001"))).cast("decimal(38,6)")
