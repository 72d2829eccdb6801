"""Deduplicate substrings using longest-previous-factor arrays over a partitioned suffix array.

Shuffling one row per suffix would move a hundred times the corpus size. Instead, suffixes are
partitioned by an anchor, a minimizer of their leading bytes. Suffixes with the same prefix go to
the same bucket, a run of adjacent suffixes is shuffled as one text segment, and runs with a unique
anchor are dropped before the shuffle. Each bucket sorts its suffixes and finds earlier matches from
the suffix order. Hashes are used only for partitioning; matching always compares the actual bytes.

A skewed anchor with too many suffixes for one bucket, as in boilerplate, is salted across several.
Suffixes with no earlier match there remain unresolved and are repartitioned by a longer anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import let
from starmart.llm.corpus import (
    StagedScratch,
    document_key,
    pack_documents,
    apply_row_udf,
    split_by_candidate_keys,
    text_bytes,
    join_findings,
)
from starmart.llm.suffix_arrays import anchored_runs, longest_previous_factors
from starmart.operators.reshape import union_all

_RUNS_SCHEMA = (
    "array<struct<offset: int, suffixes: int, anchor: bigint, recurs: boolean>>"
)
_REMAINDER_SCHEMA = "struct<spans: array<struct<start: int, end: int>>, kept: binary>"

# Small buckets are batched into one sort until they reach this many suffixes.
_SUFFIXES_PER_SORT = 1 << 13

BUCKET_SUFFIXES = 1 << 16


def remove_repeats(
    documents: DataFrame,
    min_length: int = 200,
    *,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts at an earlier position.

    Documents are ordered by id, with null ids last. Matches may overlap and may be in the same
    document, but never span documents. If ``keep_first`` is false, the first occurrence is removed
    too. ``bucket_suffixes`` bounds per-task memory and does not affect the result.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and
    the ``kept`` bytes, which may begin or end mid-character. Nothing is removed from null, empty or
    short texts. Duplicate rows count as one document and do not match each other. Empty input gives
    empty output.
    """
    texts = documents.select(document_key(), text_bytes().alias("data"))
    duplicate_ranges = _find_duplicate_ranges(
        texts, min_length, keep_first, bucket_suffixes
    )
    remainder = apply_row_udf(
        _remove_byte_ranges, _REMAINDER_SCHEMA, data=col("data"), ranges=col("ranges")
    )
    return (
        join_findings(texts, duplicate_ranges)
        .select(
            "key.doc_id",
            F.length("data").alias("n_bytes"),
            remainder.alias("remainder"),
        )
        .select("doc_id", col("n_bytes").cast("bigint"), "remainder.*")
    )


def strip_repeats_from_text(documents: DataFrame, min_length: int = 200) -> DataFrame:
    """Strip the duplicates ``remove_repeats`` finds from ``text``, keeping first occurrences.

    All rows and columns are preserved. Partially removed characters are dropped entirely, so the
    result is valid UTF-8. Texts with nothing to remove, including nulls, are unchanged.
    """
    texts = documents.select(document_key(), text_bytes().alias("data"))
    duplicate_ranges = _find_duplicate_ranges(
        texts, min_length, keep_first=True, bucket_suffixes=BUCKET_SUFFIXES
    )
    affected_bytes = when(isnotnull("ranges"), text_bytes("document.text"))
    remaining_text = apply_row_udf(
        _decode_remaining_text, "string", data=affected_bytes, ranges=col("ranges")
    )
    document = col("document").withField(
        "text", coalesce(remaining_text, "document.text")
    )
    joined = join_findings(pack_documents(documents), duplicate_ranges)
    return joined.select(document.alias("document")).select("document.*")


def _find_duplicate_ranges(
    texts: DataFrame, depth: int, keep_first: bool, bucket_suffixes: int
) -> DataFrame:
    """Return the sorted, possibly overlapping byte ``ranges`` to remove per affected document."""
    if depth < 1 or bucket_suffixes < 2:
        raise ValueError("min_length must be at least 1 and bucket_suffixes at least 2")
    spark = texts.sparkSession
    find_repeats = partial(_find_repeats_in_buckets, depth=depth, keep_first=keep_first)
    # A full-length anchor identifies one string, for which each bucket leaves one unresolved suffix.
    anchor_lengths = chain((depth // 3 + 1, depth - depth // 8), repeat(depth))
    chunks = texts.withColumn("start", lit(0))
    ranges_per_pass = []
    with StagedScratch(spark) as scratch:
        for seed, anchor_length in enumerate(anchor_lengths):
            split_into_runs = partial(
                anchored_runs, depth=depth, anchor_length=anchor_length, seed=seed
            )
            segments = _slice_runs(
                chunks,
                _find_shared_runs(chunks, split_into_runs, bucket_suffixes, scratch),
                depth,
            )
            output_schema = segments.select(
                "key", "start", col("start").alias("end"), "data"
            ).schema
            results = scratch.materialize(
                segments.repartition("bucket")
                .sortWithinPartitions("bucket")
                .mapInArrow(find_repeats, output_schema.toNullable())
            )
            ranges_per_pass.append(results.filter(isnull("data")))
            chunks = results.filter(isnotnull("data")).drop("end")
            if chunks.isEmpty():
                break
        ranges = sort_array(collect_list(array("start", "end"))).alias("ranges")
        return StagedScratch(spark).materialize(
            union_all(ranges_per_pass).groupBy("key").agg(ranges)
        )


def _find_shared_runs(
    chunks: DataFrame, split_into_runs, bucket_suffixes: int, scratch: StagedScratch
) -> DataFrame:
    """Return each text chunk's ``runs`` that have a repeated anchor, with their assigned buckets."""
    runs = scratch.materialize(
        chunks.select(
            "key",
            "start",
            inline(apply_row_udf(split_into_runs, _RUNS_SCHEMA, data=col("data"))),
        )
    )
    is_repeated = (count("*") > 1) | bool_or("recurs")
    repeated_anchors = scratch.materialize(
        runs.groupBy("anchor")
        .agg(is_repeated.alias("repeats"), F.sum("suffixes").alias("total"))
        .filter("repeats")
        .select("anchor", ceil(col("total") / bucket_suffixes).alias("buckets"))
    )
    salt = pmod(xxhash64("key", "start", "offset"), col("buckets"))
    run = struct(
        "offset",
        "suffixes",
        xxhash64("anchor", salt).alias("bucket"),
        (col("buckets") > 1).alias("spread"),
    )
    runs_by_chunk = runs.join(repeated_anchors, "anchor").groupBy(_chunk_key())
    return scratch.materialize(runs_by_chunk.agg(collect_set(run).alias("runs")))


def _chunk_key() -> Column:
    return struct("key", "start").alias("key")


def _slice_runs(chunks: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """Return each run with the text segment covering the first ``depth`` bytes of its suffixes."""

    def extract_segments(data: Column) -> Column:
        def attach_segment(run: Column) -> Column:
            length = run["suffixes"] + (depth - 1)
            return run.withField("data", substring(data, run["offset"] + 1, length))

        return transform("runs", attach_segment)

    candidates, _ = split_by_candidate_keys(chunks.select(_chunk_key(), "data"), runs)
    return (
        candidates.dropDuplicates(["key"])
        .join(runs, "key")
        .select("key.*", inline(let(col("data"), extract_segments)))
        .withColumn("start", col("start") + col("offset"))
        .drop("offset")
    )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], depth: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ranges to remove (null ``data``) and unresolved chunks (non-null ``data``)."""
    for segments in _rebatch_by_bucket(batches):
        sort_keys = segments.select(["key", "start"]).flatten()
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        segments = segments.take(order).combine_chunks().to_batches()[0]
        data = b"".join(segments["data"].to_pylist())
        suffix_counts = segments["suffixes"].to_numpy()
        segment_ids = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        positions = np.arange(len(segment_ids)) + segment_ids * (depth - 1)
        offset_deltas = (
            segments["start"].to_numpy()
            - positions[np.cumsum(suffix_counts) - suffix_counts]
        )

        lengths, sources = longest_previous_factors(
            np.frombuffer(data, np.uint8), positions, depth
        )
        has_earlier_match = lengths >= depth
        should_remove = has_earlier_match.copy()
        if not keep_first:
            should_remove[sources[has_earlier_match]] = True
        is_unresolved = (
            segments["spread"].to_numpy(zero_copy_only=False)[segment_ids]
            & ~has_earlier_match
        )

        for mask, include_data in ((should_remove, False), (is_unresolved, True)):
            first, last = _find_run_bounds(mask, segment_ids)
            run_segment_ids, starts, ends = (
                segment_ids[first],
                positions[first],
                positions[last] + depth,
            )
            texts = [
                data[start:end] if include_data else None
                for start, end in zip(starts, ends)
            ]
            yield pa.record_batch(
                {
                    "key": segments["key"].take(run_segment_ids),
                    "start": pa.array(
                        starts + offset_deltas[run_segment_ids], pa.int32()
                    ),
                    "end": pa.array(ends + offset_deltas[run_segment_ids], pa.int32()),
                    "data": pa.array(texts, segments["data"].type),
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup bucket-sorted segments into small tables without splitting any bucket."""
    buffered, n_suffixes, current_bucket = [], 0, None
    for batch in batches:
        start = 0
        segment_sizes = zip(
            batch["bucket"].to_numpy().tolist(), batch["suffixes"].to_numpy().tolist()
        )
        for index, (bucket, size) in enumerate(segment_sizes):
            if bucket != current_bucket and n_suffixes >= _SUFFIXES_PER_SORT:
                yield pa.Table.from_batches([*buffered, batch[start:index]])
                buffered, n_suffixes, start = [], 0, index
            current_bucket = bucket
            n_suffixes = n_suffixes + size
        buffered.append(batch[start:])
    if n_suffixes:
        yield pa.Table.from_batches(buffered)


def _find_run_bounds(
    mask: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of selected suffixes within a segment."""
    continues_run = mask[1:] & mask[:-1] & (segment_ids[1:] == segment_ids[:-1])
    is_first = mask & ~np.append(False, continues_run)
    is_last = mask & ~np.append(continues_run, False)
    return np.flatnonzero(is_first), np.flatnonzero(is_last)


def _remove_byte_ranges(
    data: bytes, ranges: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    spans, remaining_parts, cursor = [], [], 0
    for start, end in ranges or ():
        if spans and start <= cursor:
            start = spans.pop()[0]
        else:
            remaining_parts.append(data[cursor:start])
        cursor = max(cursor, end)
        spans.append((start, cursor))
    return spans, b"".join([*remaining_parts, data[cursor:]])


def _decode_remaining_text(
    data: bytes | None, ranges: list[list[int]] | None
) -> str | None:
    if not ranges:
        return None
    spans, _ = _remove_byte_ranges(data, ranges)
    bounds = [0, *chain.from_iterable(spans), len(data)]
    # Decode each part separately, or bytes from two truncated characters could form a new one.
    parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return "".join(part.decode(errors="ignore") for part in parts)
