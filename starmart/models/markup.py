"""Markup per make, estimated by least-squares regression of sale price on cost price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_pop, when

from starmart.functions.measures import order_count, ratio, sum_columns
from starmart.functions.text import normalized_columns
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.star import aggregate_by_member
from starmart.schema import FACT, PRODUCT
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_MIN_FACTS = 3
_CENTS_PER_UNIT = 100
_SLOPE_TYPE = "decimal(27,16)"


def fit_markup_by_make(tables: Tables) -> DataFrame:
    """Fit a linear regression per make and return its ``slope``, ``intercept`` and ``rmse``.

    All are null for makes with fewer than three fact rows or one distinct cost price. Coefficients
    come from exact sums, so they do not depend on partitioning. Residuals are aggregated in a
    second pass, since deriving them from those sums would cause catastrophic cancellation.
    """
    x, y = col("cost_price"), col("sale_price")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    moments = [F.sum(term).alias(name) for name, term in terms.items()]
    make_totals = (
        aggregate_by_member(tables, PRODUCT.id, order_count(), *moments)
        .groupBy(*normalized_columns("pc_make"))
        .agg(*sum_columns("order_count", *terms))
    )

    count = col("order_count")
    xx = _scaled_covariance("x", "x")
    slope = when(
        (count >= _MIN_FACTS) & (xx > 0), ratio(_scaled_covariance("x", "y"), xx)
    )
    intercept = ratio(col("y") - slope * col("x"), count)
    coefs = make_totals.select(
        "pc_make", count, slope.alias("slope"), intercept.alias("intercept")
    )
    products = tables[PRODUCT].select(PRODUCT.id, *normalized_columns("pc_make"))
    product_coefs = materialize(products.join(coefs, "pc_make"))
    # The intercept is the mean offset, so the deviations from that mean are the residuals.
    offset = y - col("slope").cast(_SLOPE_TYPE) * x
    return (
        join_lookups(
            tables[FACT].select(PRODUCT.id, x, y),
            Lookup(product_coefs, [PRODUCT.id], "inner"),
        )
        .groupBy(*coefs.columns)
        .agg(stddev_pop(offset).alias("rmse"))
    )


def _scaled_covariance(col1: str, col2: str) -> Column:
    """Return the covariance in squared cents times the squared count, which is an integer."""
    scaled = col("order_count") * col(col1 + col2) - col(col1) * col(col2)
    return (scaled * _CENTS_PER_UNIT**2).cast("decimal(38,0)")
