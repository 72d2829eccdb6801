"""Tests comparing approximate queries with exact results."""

from __future__ import annotations

import pytest

from starmart.quality.profiling import estimate_cardinality
from starmart.quality.queries import approx_column_cardinality
from starmart.statements import load_statement
from tests.compare import values


def assert_close_counts(estimated: list[tuple], exact_rows: list[dict]) -> None:
    """Assert that the last column is within 5% or 2 of the exact count and the others match."""
    exact = {tuple(row.values())[:-1]: row["exact"] for row in exact_rows}
    assert len(estimated) == len(exact)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_column_cardinality(spark, dataset):
    estimated = values(approx_column_cardinality(spark, dataset.folder))
    assert_close_counts(
        estimated, dataset.sql(load_statement("exact_column_cardinality"))
    )


def test_cardinality_of_unique_empty_and_null_columns(spark):
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "string(id) AS many", "'' AS blank", "string(NULL) AS none"
    )
    estimates = values(
        estimate_cardinality(df, df.columns), "column_name", "approx_distinct"
    )
    assert dict(estimates) == pytest.approx(
        {"many": 400_000, "blank": 1, "none": 0}, rel=0.03
    )
