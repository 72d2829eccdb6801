"""String normalization for comparisons that ignore case and trailing spaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

_NORMALIZE_SQL = "lower(rtrim(`{}`))"
# Normalized text is lowercase, so an uppercase separator cannot collide with the data.
_KEY_SEPARATOR = "X"


def fold(name: str) -> Column:
    """Lowercase a column and trim trailing spaces, preserving leading spaces, tabs and accents."""
    return expr(_NORMALIZE_SQL.format(name))


def normalized_columns(*columns: str) -> list[Column]:
    """Normalize the given columns, keeping their original names."""
    return [fold(name).alias(name) for name in columns]


def normalized_join_key(columns: Sequence[str]) -> Column:
    """Build a string join key that matches if and only if all normalized columns match.

    If any column is null, the key is null and never matches. A single string sorts and hashes
    faster than a struct, and has the same type regardless of the number of key columns.
    """
    return expr(f" || '{_KEY_SEPARATOR}' || ".join(map(_NORMALIZE_SQL.format, columns)))


def canonical_values(columns: Sequence[str]) -> Column:
    """Aggregate: the group's lexicographically smallest struct of the given columns."""
    return F.min(struct(*columns))


def has_conflicting_values(columns: Sequence[str]) -> Column:
    """Aggregate: whether the group has multiple distinct normalized tuples (null is a value).

    Comparing min and max is exact and avoids the extra shuffle of a distinct count.
    """
    normalized = struct(*map(fold, columns))
    return F.min(normalized) != F.max(normalized)
