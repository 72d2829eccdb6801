"""Append feeds that contain a subset of a table's columns, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.functions.nulls import any_null, null_reason
from starmart.operators.reshape import union_all
from starmart.schema import TEXT, Field, Table
from starmart.sources.warehouse import Warehouse


def rejected_feed_table(table: Table) -> Table:
    """Define the table for feed rows rejected from ``table``, with a ``reason`` column."""
    return Table(
        f"{table.name}_refused", table.layer, (*table.fields, Field("reason", TEXT))
    )


def with_defaults(feed: DataFrame, table: Table) -> DataFrame:
    """Align a feed to the table's columns, filling missing columns with their defaults.

    Defaults apply only to missing columns; explicit nulls in the feed are preserved.
    """
    unknown_cols = [name for name in feed.columns if name not in table.columns]
    if unknown_cols:
        raise ValueError(f"{table.name} has no columns {unknown_cols}")
    missing_fields = [field for field in table.fields if field.name not in feed.columns]
    missing_required = [
        field.name
        for field in missing_fields
        if field.required and field.default is None
    ]
    if missing_required:
        raise ValueError(
            f"the feed omits required columns without a default: {missing_required}"
        )
    defaults = {
        field.name: lit(field.default).cast(field.type) for field in missing_fields
    }
    return feed.withColumns(defaults).select(*table.columns)


def append_feeds(warehouse: Warehouse, table: Table, *feeds: DataFrame) -> None:
    """Append feeds by column name. Rows with a null in a required column go to the reject table."""
    combined_df = union_all(with_defaults(feed, table) for feed in feeds)
    is_incomplete = any_null(table.required)
    rejected_df = combined_df.filter(is_incomplete).withColumn(
        "reason", null_reason(table.required)
    )
    warehouse.append(
        {
            rejected_feed_table(table): rejected_df,
            table: combined_df.filter(~is_incomplete),
        }
    )
