"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, sequence, size, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and may inline an
    expression from an earlier ``select`` into the lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(length: Column) -> Column:
    """Return an array of 0 to ``length - 1``, or an empty array if ``length`` is not positive."""
    length = greatest(length, lit(0))
    return F.slice(sequence(lit(0), length), 1, length)


def map_sliding_windows(
    values: Column, window_size: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` elements, in order."""
    starts = index_range(size(values) - window_size + 1)
    return transform(
        starts, lambda start: func(F.slice(values, start + 1, window_size))
    )
