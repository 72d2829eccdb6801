"""Helpers for joining the fact table to its dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.functions.text import normalized_join_key
from starmart.operators.lookup import Lookup
from starmart.schema import FACT, FOREIGN_KEYS, Dimension
from starmart.sources.tables import Tables


def natural_key(dimension: Dimension) -> Column:
    """Return the dimension's normalized natural key, for both dimension and Silver rows."""
    return normalized_join_key(dimension.key).alias(dimension.key_column)


def aggregate_by_member(star: Tables, foreign_key: str, *measures: Column) -> DataFrame:
    """Aggregate the facts by foreign key, then join the dimension's columns.

    Aggregating first leaves one row per id, so the join is small and has no skew. Facts
    with no matching dimension row are dropped.
    """
    dimension = FOREIGN_KEYS[foreign_key]
    dimension_df = star[dimension].withColumnRenamed(dimension.id, foreign_key)
    return (
        star[FACT].groupBy(foreign_key).agg(*measures).join(dimension_df, foreign_key)
    )


def dimension_lookup(
    star: Tables, foreign_key: str, *columns: Column | str, how: str = "inner"
) -> Lookup:
    """Build a lookup of ``columns`` from the dimension that ``foreign_key`` references."""
    dimension = FOREIGN_KEYS[foreign_key]
    lookup_df = star[dimension].select(col(dimension.id).alias(foreign_key), *columns)
    return Lookup(lookup_df, [foreign_key], how)


def date_lookup(star: Tables, role: str, how: str = "inner") -> Lookup:
    """Build a lookup of ``purchase_date`` or ``ship_date`` from the role-playing calendar dimension."""
    return dimension_lookup(star, f"{role}_id", col("full_date").alias(role), how=how)
