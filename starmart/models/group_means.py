"""Regression on categorical features, using subgroup means shrunk toward their group mean.

Within each group, a subgroup's mean gets the credibility weight
``n * between / (n * between + within)``, with both variances estimated from the data (Bühlmann
and Straub, 1970). An uninformative subgroup column therefore leaves predictions unchanged, and
small subgroups cannot overfit. Unlike an iterative learner, fitting takes one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, var_pop

from starmart.operators.lookup import Lookup, join_lookups
from starmart.sources.scratch import materialize


@dataclass(frozen=True)
class GroupMeansModel:
    """A fitted model. Unseen categories fall back to the group mean, then the overall mean."""

    subgroups: Lookup
    groups: Lookup
    overall_mean: float | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is null only if the training set was empty."""
        prediction = coalesce("_subgroup_mean", "_group_mean", lit(self.overall_mean))
        scored = join_lookups(df, self.subgroups, self.groups)
        return scored.select(*df.columns, prediction.alias(output_col))


def fit_group_means(
    df: DataFrame, target_col: str, group_cols: Sequence[str], subgroup_col: str
) -> GroupMeansModel:
    """Fit on rows with a non-null ``target_col``. The category columns must be non-null."""
    target = col(target_col).cast("double")
    count, mean = col("_count"), col("_mean")
    group_count = col("_group_count")
    group_mean = col("_group_mean")
    weighted_mean = F.sum(count * mean) / F.sum(count)

    stats = materialize(
        df.filter(target.isNotNull())
        .groupBy(*group_cols, subgroup_col)
        .agg(
            F.count("*").alias("_count"),
            avg(target).alias("_mean"),
            var_pop(target).alias("_variance"),
        )
    )
    group_stats = stats.groupBy(*group_cols).agg(
        F.sum(count).alias("_group_count"), weighted_mean.alias("_group_mean")
    )
    stats = materialize(join_lookups(stats, Lookup(group_stats, group_cols)))

    complement_share = 1 - count / group_count
    within = try_divide(F.sum(count * col("_variance")), F.sum(count - 1))
    excess_sum_squares = (
        F.sum(count * (mean - group_mean) ** 2) - F.sum(complement_share) * within
    )
    between = try_divide(excess_sum_squares, F.sum(count * complement_share))
    overall_mean, within_variance, between_variance = stats.agg(
        weighted_mean, within, between
    ).first()

    credibility = lit(0.0)
    if between_variance is not None and between_variance > 0:
        credibility = count / (count + within_variance / between_variance)
    shrunk_mean = (group_mean + credibility * (mean - group_mean)).alias(
        "_subgroup_mean"
    )
    return GroupMeansModel(
        subgroups=Lookup(
            stats.select(*group_cols, subgroup_col, shrunk_mean),
            [*group_cols, subgroup_col],
        ),
        groups=Lookup(group_stats.drop("_group_count"), group_cols),
        overall_mean=overall_mean,
    )
