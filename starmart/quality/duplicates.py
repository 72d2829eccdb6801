"""Duplicate detection for sales and dimension members. Duplicates are reported, not removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from starmart.functions.text import fold, normalized_join_key
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
)
from starmart.operators.reshape import union_all
from starmart.schema import (
    DIMENSIONS,
    FACT,
    SALE_KEY_COLUMNS,
    SALE_KEY_TEXT_COLUMNS,
    TEXT,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables


def duplicate_sales(silver: DataFrame) -> DataFrame:
    """Find combinations of customer, product, date and price shared by multiple Silver rows."""
    return (
        silver.withColumns({name: fold(name) for name in SALE_KEY_TEXT_COLUMNS})
        .groupBy(*SALE_KEY_COLUMNS)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Find facts that match an earlier fact on all non-id columns, e.g. after a replayed append.

    Rows are prefiltered by hash, so only candidate duplicates are grouped by all 15 columns.
    """
    # Joining on a struct is null-safe, which matches how groupBy treats nulls.
    content = struct(
        *(
            fold(field.name) if field.type == TEXT else field.name
            for field in FACT.fields[1:]
        )
    )
    hashed = facts.select(
        FACT.id, content.alias("content"), xxhash64(content).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = materialize(
        join_lookups(
            hashed,
            Lookup(materialize_for_size_estimate(duplicate_hashes), ["hash"], "inner"),
        )
    )
    duplicates = _find_duplicates_by_key(
        candidates, ["content"], FACT.id, "original_sale_id"
    )
    return duplicates.select(
        FACT.id, "original_sale_id", "copies", "content.sale_price"
    )


def find_duplicate_members(star: Tables) -> DataFrame:
    """Find members with a duplicate normalized natural key, and the id that loads use instead."""
    members = union_all(
        star[dimension].select(
            lit(dimension.label).alias("dimension"),
            normalized_join_key(dimension.key).alias("key"),
            col(dimension.id).alias("member_id"),
        )
        for dimension in DIMENSIONS
    )
    duplicates = _find_duplicates_by_key(
        members, ["dimension", "key"], "member_id", "kept_id"
    )
    return duplicates.select("dimension", "member_id", "kept_id")


def _find_duplicates_by_key(
    df: DataFrame, key_columns: list[str], id_column: str, min_id_column: str
) -> DataFrame:
    """Return rows whose id is not their key's minimum, with that minimum and the key's ``copies``.

    Aggregates and joins back because a window would send all rows for a key to a single task.
    """
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(F.min(id_column).alias(min_id_column), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_lookups(
        df, Lookup(materialize_for_size_estimate(duplicate_keys), key_columns, "inner")
    )
    return duplicates.filter(col(id_column) != col(min_id_column))
