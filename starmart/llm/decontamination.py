"""Detect benchmark passages in documents with a prefix-filtered set join, without Python UDFs.

Each window of a benchmark item is a set of shingles with their offsets. A document that contains
enough of them must contain one of the window's rarest shingles, known as its prefix (Chaudhuri,
Ganti and Kaushik, 2006). Only prefixes are joined to the corpus, so common phrases generate no
candidates. Candidates are pruned by length and position, then verified against the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starmart.llm.arrays import index_range, let, map_sliding_windows
from starmart.llm.corpus import (
    StagedScratch,
    broadcast_if_small,
    document_key,
    pack_documents,
    text_or_empty,
    join_findings,
)

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against documents.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is one window.
    A window matches where at least a ``containment`` fraction of its shingles appear at their
    expected offsets. A containment of 1 requires an exact match, regardless of ``shingle_words``.
    Up to ``broadcast_shingles`` benchmark shingles are broadcast; larger sets use a shuffle join.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    broadcast_shingles: int = 4_000_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each document for overlap with a ``benchmark`` of ``item_id`` and ``text``.

    For each row, returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words
    inside a match) and the sorted matching ``item_ids``. Null and empty texts in either input have
    no words, so an empty benchmark matches nothing. An item with a null id contributes to
    ``hit_words`` but not ``item_ids``. Duplicate items count once, duplicate rows get the same
    result, and empty input produces empty output.
    """

    def summarize_matches(words: Column) -> Column:
        return let(
            _verify_candidates(words, coalesce("candidates", array())),
            lambda matches: struct(
                size(words).cast("bigint").alias("n_words"),
                _sorted_union(transform(matches, _covered_positions)).alias(
                    "hit_words"
                ),
                _sorted_union(matches["item_ids"]).alias("item_ids"),
            ),
        )

    candidates = _find_candidate_windows(documents, benchmark, config)
    texts = join_findings(documents.select(document_key(), "text"), candidates)
    return texts.select(
        "key.doc_id", inline(array(let(tokenize_words("text"), summarize_matches)))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    matches = let(
        tokenize_words("document.text"),
        lambda words: _verify_candidates(words, col("candidates")),
    )
    return (
        join_findings(
            pack_documents(documents),
            _find_candidate_windows(documents, benchmark, config),
        )
        .filter(isnull("candidates") | (size(matches) == 0))
        .select("document.*")
    )


def tokenize_words(text: Column | str) -> Column:
    text = text_or_empty(text)
    # lower is faster than translate, but would also change non-ASCII letters.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _find_candidate_windows(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return candidate windows and start positions for each document with a prefix shingle."""
    spark = documents.sparkSession
    with StagedScratch(spark) as scratch:
        shingles = scratch.materialize(_build_window_shingles(benchmark, config))
        occurrences = scratch.materialize(
            _find_shingle_occurrences(documents, shingles, config)
        )
        rarest_first = Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "offset"
        )
        prefixes = scratch.materialize(
            shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
            .withColumn("rank", row_number().over(rarest_first))
            .filter("rank <= n_shingles - needed + 1 AND count > 0")
        )
        start = col("position") - col("offset")
        candidate = struct(
            start.alias("start"), "window", "width", "needed", "item_ids"
        )
        return StagedScratch(spark).materialize(
            occurrences.join(prefixes, "shingle")
            .filter((start >= 0) & (start + size("window") <= col("n_words")))
            .groupBy("key")
            .agg(collect_set(candidate).alias("candidates"))
        )


def _build_window_shingles(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per ``shingle`` of each distinct ``window``, with ``offset`` and item ids."""

    def build_windows(words: Column) -> Column:
        return map_sliding_windows(
            words, least(size(words), lit(config.window_words)), lambda x: x
        )

    window = col("window")
    width = col("width")
    n_shingles = col("n_shingles")
    return (
        benchmark.select(
            "item_id",
            explode(let(tokenize_words("text"), build_windows)).alias("window"),
        )
        .filter(size(window) > 0)
        .groupBy(window)
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(size(window), lit(config.shingle_words)))
        .withColumn("n_shingles", size(window) - width + 1)
        .withColumn(
            "needed", greatest(ceil(n_shingles * config.containment - 1e-9), lit(1))
        )
        .select(
            "*",
            posexplode(map_sliding_windows(window, width, xxhash64)).alias(
                "offset", "shingle"
            ),
        )
    )


def _find_shingle_occurrences(
    documents: DataFrame, shingles: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find each corpus ``position`` of a benchmark shingle. Short items have shorter shingles."""
    widths = [row.width for row in shingles.select("width").distinct().collect()]

    def hash_shingles_by_width(words: Column) -> Column:
        return transform(
            lit(widths).cast("array<int>"),
            lambda width: struct(
                size(words).alias("n_words"),
                map_sliding_windows(words, width, xxhash64).alias("shingles"),
            ),
        )

    distinct_shingles = broadcast_if_small(
        shingles.select("shingle").distinct(), config.broadcast_shingles
    )
    return (
        documents.select(document_key(), "text")
        .select("key", inline(let(tokenize_words("text"), hash_shingles_by_width)))
        .select("key", "n_words", posexplode("shingles").alias("position", "shingle"))
        .join(distinct_shingles, "shingle", "left_semi")
    )


def _verify_candidates(words: Column, candidates: Column) -> Column:
    def meets_containment(candidate: Column) -> Column:
        window = candidate["window"]
        width = candidate["width"]
        matching_offsets = F.filter(
            index_range(size(window) - width + 1),
            lambda offset: F.slice(window, offset + 1, width)
            == F.slice(words, candidate["start"] + offset + 1, width),
        )
        return size(matching_offsets) >= candidate["needed"]

    return F.filter(candidates, meets_containment)


def _covered_positions(occurrence: Column) -> Column:
    return sequence(
        occurrence["start"], occurrence["start"] + size(occurrence["window"]) - 1
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
