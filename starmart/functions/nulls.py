"""Row-level null checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def null_reason(columns: Sequence[str]) -> Column:
    """Return a reason such as ``null in ram,channel``, or null if none of the columns is null."""
    null_names_sql = "".join(
        f", if(`{name}` IS NULL, '{name}', NULL)" for name in columns
    )
    return when(
        any_null(columns), expr(f"'null in ' || concat_ws(','{null_names_sql})")
    )
