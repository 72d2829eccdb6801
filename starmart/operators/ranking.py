"""Exact ranks within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor

from starmart.functions.measures import or_zero
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
)

BAND_WIDTH = 1_000


def rank_by_amount(
    df: DataFrame,
    group_col: str,
    amount_col: str,
    rank_col: str,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the same group with a higher amount.

    ``group_col`` and ``amount_col`` must be non-null, with amounts in whole cents. A window over
    the group would sort it in a single task. Instead, rows are counted per amount and bucketed into
    bands of at most ``100 * band_width`` distinct amounts. The rank combines the row count of higher
    bands with the count of higher rows in the same band. ``df`` is scanned more than once.
    """
    amount_counts = (
        df.groupBy(group_col, amount_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(amount_col) / band_width))
    )
    band_counts = amount_counts.groupBy(group_col, "_band").agg(
        F.sum("_rows").alias("_rows")
    )
    ranks = (
        _count_higher(amount_counts, [group_col, "_band"], amount_col, "_within")
        .join(
            _count_higher(band_counts, [group_col], "_band", "_above"),
            [group_col, "_band"],
        )
        .select(
            group_col, amount_col, (col("_above") + col("_within") + 1).alias(rank_col)
        )
    )
    return join_lookups(
        df, Lookup(materialize_for_size_estimate(ranks), [group_col, amount_col])
    )


def _count_higher(
    counts: DataFrame, partition_cols: list[str], order_col: str, output_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
    higher_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        *partition_cols, order_col, or_zero(higher_count).alias(output_col)
    )
