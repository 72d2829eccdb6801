"""Exact distinct counts of surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from starmart.functions.bits import bitmap_bit_mask, bitmap_word_index
from starmart.functions.measures import or_zero, sum_columns


def count_distinct_ids(
    df: DataFrame,
    group: Sequence[str],
    id_column: str,
    name: str,
    additive: Mapping[str, Column],
) -> DataFrame:
    """Count distinct ids per group as column ``name``, along with the ``additive`` aggregates.

    Each block of 64 consecutive ids is shuffled as one bitmap word. Ids are assigned sequentially,
    so this shuffles far fewer rows than ``count_distinct``, and never more. The shuffle is keyed
    by group and block, which distributes a large group across all tasks.
    """
    ids = col(id_column)
    subtotals = [measure.alias(column) for column, measure in additive.items()]
    return (
        df.groupBy(*group, bitmap_word_index(ids))
        .agg(bit_or(bitmap_bit_mask(ids)).alias("_bits"), *subtotals)
        .groupBy(*group)
        .agg(or_zero(F.sum(bit_count("_bits"))).alias(name), *sum_columns(*additive))
    )
