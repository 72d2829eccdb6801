"""Derive dimension members from sales. All four dimensions share one code path.

Dimensions are insert-only (SCD Type 0): later sales never update an existing member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starmart.functions.nulls import any_null, null_reason
from starmart.functions.text import has_conflicting_values, canonical_values
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
    prefilter_by_keys,
)
from starmart.operators.numbering import add_row_numbers
from starmart.operators.star import natural_key
from starmart.quality.constraints import enforce_constraints
from starmart.schema import SILVER, TEXT, Dimension, Field, Table
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import EmptyTables
from starmart.sources.warehouse import Draft, Warehouse


def set_aside_table(target: Table) -> Table:
    """Define the table for Silver rows rejected while loading ``target``, with a ``reason`` column."""
    return Table(
        f"{target.name}_set_aside", "Silver", (*SILVER.fields, Field("reason", TEXT))
    )


def conflict_reason(dimension: Dimension) -> Column:
    return lit(f"conflicting {dimension.label} details")


def get_member_ids(
    members: DataFrame,
    dimension: Dimension,
    sales: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Map each natural key that ``sales`` may reference to its id, taking the lowest on duplicates."""
    member_ids = members.select(natural_key(dimension), dimension.id)
    return (
        prefilter_by_keys(member_ids, sales.select(natural_key(dimension)), scratch)
        .groupBy(dimension.key_column)
        .agg(F.min(dimension.id).alias(dimension.id))
    )


def build_member_candidates(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, with its minimum spelling and attribute and a ``conflicting`` flag.

    ``uses`` is the key's sales count. If ``sales`` has that column, it is treated as pre-aggregated.
    """
    valid_df = sales.filter(~any_null(dimension.required_input))
    attributes = [dimension.attribute] if dimension.attribute else []
    agg_exprs = [
        *(F.min(name).alias(name) for name in attributes),
        F.sum("uses").alias("uses"),
    ]
    if "uses" not in valid_df.columns:
        valid_df = valid_df.withColumn("uses", lit(1))
        if attributes:
            # A string min needs a sort. Hash-aggregate first to sort one row per spelling, not per sale.
            valid_df = valid_df.groupBy(*dimension.text_columns).agg(*agg_exprs)
    has_conflict = (
        has_conflicting_values(dimension.details) if dimension.details else lit(False)
    )
    return (
        valid_df.groupBy(natural_key(dimension))
        .agg(
            canonical_values(dimension.text_columns).alias("spelling"),
            *agg_exprs,
            has_conflict.alias("conflicting"),
        )
        .select(dimension.key_column, "spelling.*", *attributes, "uses", "conflicting")
    )


def resolve_members(
    sales: DataFrame,
    dimension: Dimension,
    existing_members: DataFrame,
    last_id: int,
    scratch: ScratchSpace,
    *,
    admit_conflicts: bool = False,
    repeatable_ids: bool = False,
) -> DataFrame:
    """Return member candidates with their existing ids or, where ``is_new``, ids after ``last_id``.

    A new key with conflicting details is ambiguous and gets no id, unless ``admit_conflicts``
    accepts it with its canonical (minimum) spelling. ``repeatable_ids`` assigns ids in key order.
    """
    existing_ids = get_member_ids(existing_members, dimension, sales, scratch)
    candidates = build_member_candidates(sales, dimension).join(
        existing_ids, dimension.key_column, "left"
    )
    is_new = isnull(dimension.id) & (lit(admit_conflicts) | ~col("conflicting"))
    sort_cols = [dimension.key_column] if repeatable_ids else []
    numbered_df = add_row_numbers(
        candidates, "new_id", scratch, after=last_id, order_by=sort_cols, only=is_new
    )
    return numbered_df.withColumns(
        {dimension.id: coalesce(dimension.id, "new_id"), "is_new": isnotnull("new_id")}
    ).drop("new_id")


def load_dimension(
    warehouse: Warehouse, silver: DataFrame, dimension: Dimension
) -> None:
    """Overwrite a dimension with the members derived from ``silver``, with ids starting at 1."""
    with warehouse.draft() as draft:
        _stage_members(
            draft, silver, dimension, EmptyTables(warehouse.spark)[dimension], 0
        )
        draft.replace(set_aside_table(dimension), dimension)


def merge_dimension(
    warehouse: Warehouse, silver: DataFrame, dimension: Dimension
) -> int:
    """Insert new members into a dimension and return the last id assigned before the merge."""
    last_id = warehouse.last_id(dimension)
    with warehouse.draft() as draft:
        _stage_members(draft, silver, dimension, warehouse[dimension], last_id)
        draft.append(set_aside_table(dimension), dimension)
    return last_id


def find_rejected_rows(
    silver: DataFrame,
    dimension: Dimension,
    rejected_members: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the rows that are incomplete or match ``rejected_members``, with the ``reason``."""
    reason = null_reason(dimension.required_input)
    if dimension.details:
        keys = materialize_for_size_estimate(
            rejected_members.select(dimension.key_column, "conflicting"), scratch
        )
        keyed_df = silver.select("*", natural_key(dimension))
        silver = join_lookups(keyed_df, Lookup(keys, [dimension.key_column]))
        reason = coalesce(reason, when(col("conflicting"), conflict_reason(dimension)))
    return silver.withColumn("reason", reason).filter(isnotnull("reason"))


def _stage_members(
    draft: Draft,
    silver: DataFrame,
    dimension: Dimension,
    existing_members: DataFrame,
    last_id: int,
) -> None:
    with ScratchSpace(draft.spark) as scratch:
        members = resolve_members(silver, dimension, existing_members, last_id, scratch)
        rejected_members = members.filter(isnull(dimension.id))
        draft.write_all(
            {
                dimension: members.filter("is_new"),
                set_aside_table(dimension): find_rejected_rows(
                    silver, dimension, rejected_members, scratch
                ),
            }
        )
    enforce_constraints(draft, [dimension])
