"""Compare the contents of two star schemas, ignoring surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct, when

from starmart.functions.measures import or_zero
from starmart.functions.text import fold
from starmart.operators.reshape import union_all
from starmart.plans.facts import flatten
from starmart.schema import (
    CALENDAR,
    DATE_ROLES,
    DIMENSIONS,
    MEASURES,
    STAR,
    TEXT,
    Dimension,
    Table,
)
from starmart.sources.scratch import ScratchSpace, materialize
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse

_COUNTS = ("pairs", "changed_pairs", "only_full", "only_incremental")


def compare_stars(full: Tables, incremental: Tables, report: Warehouse) -> DataFrame:
    """Match rows one-to-one between a full and an incremental load and return counts per table.

    Dimension members match on normalized natural key, calendar rows on date, and facts on all their
    content. Matched members count as changed if their attributes or details differ. Changed and
    unmatched rows are written to ``report``, in one ``<name>_differences`` table per source table.
    """
    with ScratchSpace(report.spark) as scratch:
        comparisons = {
            table: scratch.materialize(_match_rows(full, incremental, table))
            for table in STAR
        }
        differences = {
            Table.like(f"{table.name}_differences", "Gold", df): df.filter(
                "changed_pairs + only_full + only_incremental > 0"
            )
            for table, df in comparisons.items()
        }
        report.replace(differences)
        totals = [or_zero(F.sum(name)).alias(name) for name in _COUNTS]
        return materialize(
            union_all(
                df.agg(lit(table.name).alias("table_name"), *totals)
                for table, df in comparisons.items()
            )
        )


def _match_rows(full: Tables, incremental: Tables, table: Table) -> DataFrame:
    """Return match counts per key, aggregating both sides together to avoid joining duplicates."""
    combined = _select_comparison_columns(full, table, in_full=True).union(
        _select_comparison_columns(incremental, table, in_full=False)
    )
    in_full = col("in_full")
    aggregated = combined.groupBy(*combined.drop("details", "in_full").columns).agg(
        count_if(in_full).alias("full_rows"),
        count_if(~in_full).alias("incremental_rows"),
        F.min(when(in_full, col("details"))).alias("full_details"),
        F.min(when(~in_full, col("details"))).alias("incremental_details"),
    )
    pairs = least("full_rows", "incremental_rows")
    changed = when(col("full_details") != col("incremental_details"), pairs).otherwise(
        0
    )
    counts = pairs, changed, col("full_rows") - pairs, col("incremental_rows") - pairs
    return aggregated.withColumns(dict(zip(_COUNTS, counts)))


def _select_comparison_columns(star: Tables, table: Table, in_full: bool) -> DataFrame:
    """Select the key columns, with the remaining attributes packed into ``details``."""
    if isinstance(table, Dimension):
        df, key_columns = star[table], table.key
        details = struct(*_normalize_columns(df, *(table.details or [table.attribute])))
    elif table == CALENDAR:
        df = star[table]
        key_columns = ["full_date"]
        details = lit(True)
    else:
        natural_keys = [name for dimension in DIMENSIONS for name in dimension.key]
        key_columns = [*natural_keys, *DATE_ROLES, *(field.name for field in MEASURES)]
        df, details = flatten(star), lit(True)
    source_flag = lit(in_full).alias("in_full")
    return df.select(
        *_normalize_columns(df, *key_columns), details.alias("details"), source_flag
    )


def _normalize_columns(df: DataFrame, *names: str) -> list[Column]:
    dtypes = dict(df.dtypes)
    return [
        (fold(name) if dtypes[name] == TEXT else col(name)).alias(name)
        for name in names
    ]
