"""Helpers to unpivot columns into labelled rows, so many checks share one scan and one shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def labelled_rows(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode ``entries`` into one row each, with the name in ``label_col`` and values as columns."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(key) for key, value in values.items()),
        )
        for name, values in entries.items()
    ]
    return inline(array(*structs))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    measures: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregate ``measures`` per column in one pass, even if ``df`` is empty."""
    return df.agg(
        labelled_rows("column_name", {name: measures(name) for name in columns})
    )


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows in the query plan, since ``createDataFrame`` would start Python workers."""
    columns = StructType.fromDDL(ddl).names
    records = lit(json.dumps([dict(zip(columns, row)) for row in rows], default=str))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(records, f"array<struct<{ddl}>>"))
    )


def fill_missing_labels(
    totals: DataFrame, ddl: str, labels: Iterable[Sequence]
) -> DataFrame:
    """Left join ``labels`` to ``totals`` on the first label column, filling missing totals with 0."""
    labels_df = create_literal_df(totals.sparkSession, ddl, labels)
    return labels_df.join(totals, labels_df.columns[0], "left").fillna(0)
