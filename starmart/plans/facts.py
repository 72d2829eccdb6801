"""Build the fact table from sales, and denormalize it back into flat sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starmart.functions.nulls import null_reason
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.numbering import add_row_numbers
from starmart.operators.star import date_lookup, natural_key, dimension_lookup
from starmart.plans.dimensions import get_member_ids, set_aside_table
from starmart.schema import (
    CALENDAR,
    DATE_ROLES,
    DIMENSIONS,
    FACT,
    SHEET,
    Dimension,
    Table,
)
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse

REJECTED_SALES = set_aside_table(FACT)
FLAT_SALES = Table("flat_sales", "Gold", (FACT.fields[0], *SHEET))


def with_member_ids(
    sales: DataFrame,
    member_ids: Mapping[Dimension, DataFrame],
    condition: Column | None = None,
) -> DataFrame:
    """Look up each dimension's surrogate key by natural key, leaving it null where unmatched.

    Rows that fail the optional ``condition`` get no id. If a lookup table has a ``uses`` column
    with its key counts in the remaining rows, the scan for hot keys is skipped.
    """
    needs_lookup = lit(True) if condition is None else condition
    lookups = [
        Lookup(
            ids_df.select(dimension.key_column, dimension.id),
            [dimension.key_column],
            counted=ids_df if "uses" in ids_df.columns else None,
        )
        for dimension, ids_df in member_ids.items()
    ]
    join_keys = {
        dimension.key_column: when(needs_lookup, natural_key(dimension))
        for dimension in member_ids
    }
    return join_lookups(sales.withColumns(join_keys), *lookups).drop(*join_keys)


def with_date_ids(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the purchase and ship date ids. Outer joins keep unshipped sales, which are half of all sales."""
    date_ids = calendar.select("full_date", "date_id")
    return join_lookups(
        sales,
        *(Lookup(date_ids.toDF(role, f"{role}_id"), [role]) for role in DATE_ROLES),
    )


def nullify_member_columns(sales: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Null out the columns replaced by surrogate keys, except in rows with a rejection ``reason``.

    These columns make up most of the row size and would be written out when assigning row numbers.
    """
    member_cols = [name for dimension in dimensions for name in dimension.columns[1:]]
    is_rejected = isnotnull("reason")
    return sales.withColumns(
        {name: when(is_rejected, col(name)) for name in member_cols}
    )


def load_facts(warehouse: Warehouse, silver: DataFrame, dimensions: Tables) -> None:
    """Overwrite the fact table with the sales that match ``dimensions``, which are not modified.

    Sales missing a required value, a dimension member or a purchase date id go to ``REJECTED_SALES``.
    """
    member_ids = {
        dimension: get_member_ids(dimensions[dimension], dimension, silver)
        for dimension in DIMENSIONS
    }
    resolved_df = with_member_ids(
        with_date_ids(silver, dimensions[CALENDAR]), member_ids
    )
    validated_df = resolved_df.withColumn("reason", null_reason(FACT.required[1:]))
    pruned_df = nullify_member_columns(validated_df, *DIMENSIONS)
    with ScratchSpace(warehouse.spark) as scratch:
        sales = add_row_numbers(pruned_df, FACT.id, scratch, only=isnull("reason"))
        warehouse.replace(
            {
                REJECTED_SALES: sales.filter(isnotnull("reason")),
                FACT: sales.filter(isnull("reason")),
            }
        )


def flatten(star: Tables, after_id: int | None = None) -> DataFrame:
    """Denormalize all facts, or those after ``after_id``, into ``sale_id`` and the 29 sheet columns.

    A fact with no matching dimension row is kept, with nulls in that dimension's columns.
    """
    facts = (
        star[FACT] if after_id is None else star[FACT].filter(col(FACT.id) > after_id)
    )
    member_lookups = [
        dimension_lookup(star, dim.id, *dim.columns[1:], how="left")
        for dim in DIMENSIONS
    ]
    date_lookups = [date_lookup(star, role, "left") for role in DATE_ROLES]
    return join_lookups(facts, *member_lookups, *date_lookups).select(
        *FLAT_SALES.columns
    )


def export_flat_sales(warehouse: Warehouse, star: Tables) -> None:
    """Overwrite the denormalized table that reporting tools read instead of joining the star schema."""
    warehouse.replace({FLAT_SALES: flatten(star)})
