"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from configparser import ConfigParser, ExtendedInterpolation
from pathlib import Path

import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignore: Sequence[str] = ()
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = [name for name in actual[0] if name not in ignore]
    assert set(columns) == set(expected[0]) - set(ignore)
    actual_sorted, expected_sorted = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert actual_row == tuple(map(_approx_if_float, expected_row))


def assert_declared_columns(query: str, df: DataFrame) -> None:
    """The result has the names, order and types that ``result_columns.ini`` gives the query."""
    config = ConfigParser(interpolation=ExtendedInterpolation())
    config.read(Path(__file__).with_name("result_columns.ini"))
    assert ", ".join(map(" ".join, df.dtypes)) == config["queries"][query].replace(
        "\n", " "
    )


def assert_consecutive_ids(ids: Iterable[int], last_id: int = 0) -> None:
    sorted_ids = sorted(ids)
    assert sorted_ids == list(range(last_id + 1, last_id + 1 + len(sorted_ids)))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )
