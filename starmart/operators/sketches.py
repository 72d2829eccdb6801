"""Fixed-size sketches for approximate distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.schema import MONEY

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_DISTINCT_PRECISION = 14

# At this size, the rank error is below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 3_000

# Sketches are merged in two stages, so that no task receives one from every input partition.
_MERGE_GROUPS = 256

# With this many counters per heavy hitter, the count error is under a seventh of the threshold.
_COUNTERS_PER_KEY = 20


def sketch_merge_salt() -> Column:
    """Return the salt column to group by in the first stage of a two-stage sketch merge."""
    return pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), _DISTINCT_PRECISION
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def money_sketch(col_name: str) -> Column:
    """Aggregate a money column into a mergeable KLL quantile sketch."""
    return kll_sketch_agg_bigint(
        (col(col_name) * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )


def money_quantile(sketch_col: str, quantile: float) -> Column:
    """Merge a group's KLL sketches and estimate the amount at ``quantile``."""
    merged_sketch = kll_merge_agg_bigint(sketch_col, _QUANTILE_SKETCH_SIZE)
    cents = kll_sketch_get_quantile_bigint(merged_sketch, lit(quantile))
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float
) -> DataFrame:
    """For each bigint key, find the values that occur in about ``min_share`` of the rows or more.

    Returns ``key_name``, ``key`` and ``approx_rows``, at most ``2 / min_share`` rows per key name.
    A single scan builds a frequent-items sketch per key name; only the sketches are shuffled.
    """
    num_counters = math.ceil(_COUNTERS_PER_KEY / min_share)
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        df.select(sketch_merge_salt(), *(key.alias(name) for name, key in keys.items()))
        .unpivot("merge_group", list(keys), "key_name", "key")
        .groupBy("key_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {num_counters})").alias("sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy("key_name")
        .agg(
            expr(
                f"approx_top_k_estimate({merge_sql}, {math.ceil(2 / min_share)})"
            ).alias("top"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select("key_name", "total_rows", inline("top").alias("key", "approx_rows"))
        .filter(col("approx_rows") >= col("total_rows") * min_share)
        .drop("total_rows")
    )
