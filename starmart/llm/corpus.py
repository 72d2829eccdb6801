"""Shared helpers for the text operators: document keys, joins and Arrow UDFs.

A documents table has the columns ``doc_id`` and ``text``. Operators read no other columns unless
documented, so additional columns may have any name. Null text is treated as empty. A document is
identified by both its id and its text: rows that match on both are the same document and each
receives its result, while rows that share only an id (or a null id) are separate documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.functions.bits import bitmap_bit_mask, bitmap_word_index
from starmart.session import temporary_settings
from starmart.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Number of rows of an Arrow batch converted to Python objects at a time.
_ROWS_PER_BATCH = 128

# Maximum number of 64-bit words (one per row) in the bitmap ``split_by_candidate_keys`` broadcasts.
_BITMAP_WORDS = 1 << 22


class StagedScratch(ScratchSpace):
    """Scratch space for multi-step jobs that cleans up shuffle files to limit disk usage."""

    def materialize(self, rows: DataFrame) -> DataFrame:
        with temporary_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            return super().materialize(rows)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def document_key() -> Column:
    """Build the ``key`` column. It is a null-safe join key, as null struct fields compare equal."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each row into ``key`` and ``document`` structs to avoid name collisions in joins."""
    return documents.select(document_key(), struct("*").alias("document"))


def split_by_candidate_keys(
    rows: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``findings`` and those whose key is not.

    Findings are usually too large to broadcast but cover a small part of the corpus. Broadcasting
    a bitmap of their hashed keys avoids shuffling the other texts. As the bitmap saturates, false
    positives increase, but there are never false negatives.
    """
    key_hash = xxhash64("key")
    word_index = pmod(bitmap_word_index(key_hash), _BITMAP_WORDS).alias("word")
    bitmap = findings.groupBy(word_index).agg(
        bit_or(bitmap_bit_mask(key_hash)).alias("bits")
    )
    joined = rows.select("*", word_index).join(broadcast(bitmap), "word", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bitmap_bit_mask(key_hash)) != 0
    return joined.where(is_candidate).select(rows.columns), joined.where(
        ~is_candidate
    ).select(rows.columns)


def join_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` on ``key``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_candidate_keys(rows, findings)
    return candidates.join(findings, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def apply_row_udf(
    function: Callable[..., Any], return_type: str, **arguments: Column
) -> Column:
    """Apply ``function`` to each row in an Arrow UDF, passing column values by keyword."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.array([function(**row) for row in rows], arrow_type)

    return map_rows(struct(*(column.alias(name) for name, column in arguments.items())))


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows. Assumes bounded row width."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1), so sampling is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
