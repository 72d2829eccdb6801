"""Skew-resistant many-to-one joins.

One web shop or walk-in customer may account for a third of all sales. Lookup tables within the
broadcast threshold are broadcast to avoid a shuffle. For larger tables, hot keys are salted across
all partitions, and only their lookup rows are replicated. A key is hot if it would fill half a
partition, so no other key can overload one, regardless of the partition count.
Adaptive query execution (AQE) alone would miss the skew when the lookup table is an aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.functions.bits import bitmap_bit_mask, bitmap_word_index
from starmart.operators.reshape import union_all
from starmart.operators.sketches import find_heavy_hitters
from starmart.sources.scratch import ScratchSpace, materialize

# The heavy-hitters sketch grows with the partition count, up to this limit.
_MAX_PARTITIONS = 20_000

# xxhash64 skips nulls, so a null key hashes to the seed.
_HASH_OF_NULL = 42

# Maximum number of 64-bit words (one per row) in the bitmap that ``join_sparse_lookup`` broadcasts.
_BITMAP_WORDS = 1 << 22


@dataclass(frozen=True)
class Lookup:
    """A lookup table for a left or inner join, unique on the join keys ``on``.

    If row counts per key are already known, pass them as ``counted``, with the keys and a ``uses``
    column. Any rows excluded from those counts must have a null key.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    counted: DataFrame | None = None


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join each lookup table to ``df``, which must contain all the join keys.

    If a table is too large to broadcast and has no precomputed counts, hot keys are detected in a
    single scan of the key columns.
    """
    large_lookups = {
        str(i): lookup
        for i, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    hot_hashes = _find_hot_key_hashes(df, large_lookups) if large_lookups else {}
    for i, lookup in enumerate(lookups):
        if str(i) in large_lookups:
            df = _salted_join(df, lookup, hot_hashes[str(i)])
        else:
            df = df.join(broadcast(lookup.table), list(lookup.on), lookup.how)
    return df


def join_sparse_lookup(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join like ``join_lookups``, optimized for wide rows with a low match rate.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast instead. Only
    rows that pass the bitmap filter are shuffled and joined, once no matter how often the result
    is read. A saturated bitmap yields more false positives, but never false negatives.
    """
    lookup = Lookup(table, on)
    if fits_broadcast(table):
        return join_lookups(df, lookup)
    key_hash = _hash_with_table_types(table, on)
    word_index = pmod(bitmap_word_index(key_hash), _BITMAP_WORDS).alias("_word")
    bitmap = table.groupBy(word_index).agg(
        bit_or(bitmap_bit_mask(key_hash)).alias("_bits")
    )
    probed = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bitmap_bit_mask(key_hash)) != 0
    joined = materialize(
        join_lookups(probed.filter(is_candidate).select(df.columns), lookup)
    )
    unmatched = probed.filter(~is_candidate).select(df.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Catalyst's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def materialize_for_size_estimate(
    table: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Materialize a table to improve its size estimate, unless it can already be broadcast.

    Catalyst's estimate does not shrink after a filter or aggregation, but the file size does.
    """
    if fits_broadcast(table):
        return table
    return (scratch or ScratchSpace(table.sparkSession)).materialize(table)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Semi-join a large table with ``keys`` if they are small enough to broadcast.

    This lets a small load scan a large dimension without shuffling it. Otherwise the table is
    returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    keys = materialize_for_size_estimate(keys.distinct(), scratch)
    if not fits_broadcast(keys):
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi").select(*table.columns)


def prefilter_by_key_hash(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on the key hash, for keys of any number or length.

    Each key is shuffled as a single hash. Collisions may keep extra rows but never drop a match.
    """
    key_hash = _hash_with_table_types(df, keys.columns).alias("_hash")
    # Catalyst underestimates one column of a wide table and would broadcast millions of hashes.
    # The hashes are not deduplicated, so that AQE can still split skewed partitions.
    hashes_df = keys.select(key_hash).hint("merge")
    return df.select("*", key_hash).join(hashes_df, "_hash", "left_semi").drop("_hash")


def _hash_with_table_types(table: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the columns after casting to the table's types, so equal values get equal hashes."""
    return xxhash64(
        *(col(name).try_cast(table.schema[name].dataType) for name in columns)
    )


def _require_same_types(
    columns: Sequence[str], left: DataFrame, right: DataFrame
) -> None:
    if left.select(*columns).dtypes != right.select(*columns).dtypes:
        raise TypeError(
            f"{list(columns)} must have the same types on both sides to hash alike"
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_key_hashes(
    df: DataFrame, lookups: Mapping[str, Lookup]
) -> dict[str, list[int]]:
    """Return each lookup's hot key hashes, at most four per shuffle partition."""
    min_share = 0.5 / min(_get_shuffle_partitions(df), _MAX_PARTITIONS)
    uncounted = {
        name: xxhash64(*lookup.on)
        for name, lookup in lookups.items()
        if lookup.counted is None
    }
    hot_key_dfs = (
        [find_heavy_hitters(df, uncounted, min_share).drop("approx_rows")]
        if uncounted
        else []
    )
    for name in lookups.keys() - uncounted.keys():
        counts = lookups[name].counted
        key_hash = xxhash64(*lookups[name].on)
        hot_keys = counts.filter(
            col("uses") >= counts.agg(F.sum("uses")).scalar() * min_share
        )
        hot_key_dfs.append(
            hot_keys.select(lit(name).alias("key_name"), key_hash.alias("key"))
        )
    hot_key_rows = union_all(hot_key_dfs).collect()
    return {
        name: [row.key for row in hot_key_rows if row.key_name == name]
        + ([] if name in uncounted else [_HASH_OF_NULL])
        for name in lookups
    }


def _salted_join(df: DataFrame, lookup: Lookup, hot_hashes: list[int]) -> DataFrame:
    if not hot_hashes:
        return df.join(lookup.table, list(lookup.on), lookup.how)
    _require_same_types(lookup.on, df, lookup.table)
    num_salts = _get_shuffle_partitions(df)
    hash_literals = ", ".join(f"{value}L" for value in hot_hashes)
    is_hot = expr(f"xxhash64({', '.join(lookup.on)}) IN ({hash_literals})")
    # The input partition id distinguishes duplicate rows. Unlike a random number or a row position,
    # it is deterministic across task retries.
    salt = pmod(F.hash(spark_partition_id(), "*"), num_salts)
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    table = lookup.table.withColumn("_salt", explode(salt_values))
    return salted.join(table, [*lookup.on, "_salt"], lookup.how).drop("_salt")
