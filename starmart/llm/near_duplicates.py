"""Cluster near-duplicate documents using bottom-k MinHash sketches, without enumerating pairs.

1. Documents with identical shingle sets are deduplicated into one node.
2. Similar nodes share most of their sketch values, and therefore one of their rarest values (prefix
   filtering). The posting lists of those values supply the candidates. Lists with the same minimum
   node are merged into one candidate group, so a duplicate cluster is compared a few times rather
   than once per value.
3. A task compares one candidate group: it prefilters on union sketches, verifies with exact Jaccard
   similarity, and emits only the edges that merge components. An oversized group is split into
   blocks, and each block is first compared only with its parent in a binary tree. This connects a
   duplicate cluster of any size in linear work.
4. Nodes still outside the largest component of an oversized group are compared with all its blocks,
   so no edge is missed. Texts with too many unique shingles to match anything skip this pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from starmart.functions.measures import or_zero
from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.corpus import (
    StagedScratch,
    document_key,
    pack_documents,
    apply_row_udf,
    split_by_candidate_keys,
    text_bytes,
)
from starmart.operators.components import connected_components
from starmart.operators.lookup import Lookup, join_lookups

_SUMMARY_SCHEMA = (
    "struct<content: binary, n_shingles: bigint, sketch: array<bigint>, needed: int>"
)

# Minimum weight of a text, in shingles. This also bounds the number of texts per block.
_MIN_WEIGHT = 256

BLOCK_SHINGLES = 1 << 16


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the minimum id in the connected component, and the document with that id is
    kept. Null ids sort last; ties are broken by text hash. Null texts and texts without words match
    nothing. Duplicate rows get the same result, and empty input gives empty output.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    return _assign_groups(documents, similarity, block_shingles).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's representative with all its columns, deduplicating repeated rows."""
    key_counts = (
        _assign_groups(documents, similarity, BLOCK_SHINGLES)
        .groupBy("key", "first")
        .count()
    )
    duplicates = StagedScratch(documents.sparkSession).materialize(
        key_counts.filter("key != first OR count > 1")
    )
    candidates, non_candidates = split_by_candidate_keys(
        pack_documents(documents), duplicates
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicates.filter("key != first"), "key", "left_anti"
    )
    return deduplicated.union(non_candidates).select("document.*")


def _assign_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's representative key, ``first``."""
    spark = documents.sparkSession
    summary = apply_row_udf(similarity.summary, _SUMMARY_SCHEMA, text=text_bytes())
    with StagedScratch(spark) as scratch:
        summaries = scratch.materialize(
            documents.select(document_key(), summary.alias("summary")).select(
                "key", "summary.*"
            )
        )
        nodes = scratch.materialize(
            summaries.filter("n_shingles > 0")
            .groupBy("content", "n_shingles", "needed")
            .agg(_representative_key().alias("key"), first("sketch").alias("sketch"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = _build_candidate_groups(nodes, block_shingles, scratch)
        tiles = scratch.materialize(
            _assign_tree_tiles(members, block_shingles, scratch)
        )
        edges = _links(tiles, _fetch_member_texts(members, documents), similarity)
        roots = connected_components(edges, scratch)
        large_group_members = tiles.filter("blocks > 2 AND tile = block").select(
            *members.columns
        )
        if not large_group_members.isEmpty():
            texts = scratch.materialize(
                _fetch_member_texts(large_group_members, documents)
            )
            linkable_members = _filter_linkable_members(
                large_group_members, texts, similarity, scratch
            )
            tiles = _assign_unmatched_tiles(
                _with_component_root(linkable_members, roots), block_shingles, scratch
            )
            roots = connected_components(
                roots.union(_links(tiles, texts, similarity)), scratch
            )

        nodes_with_roots = scratch.materialize(
            _with_component_root(nodes.select("node", "content", "key"), roots)
        )
        representatives = scratch.materialize(
            nodes_with_roots.groupBy("root").agg(_representative_key().alias("first"))
        )
        content_lookup = Lookup(
            nodes_with_roots.join(representatives, "root").select("content", "first"),
            ["content"],
        )
        assignments = join_lookups(
            summaries.select("key", "n_shingles", "content"), content_lookup
        )
        return StagedScratch(spark).materialize(
            assignments.select(
                "key", "n_shingles", coalesce("first", "key").alias("first")
            )
        )


def _representative_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key"))


def _with_component_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_candidate_groups(
    nodes: DataFrame, block_shingles: int, scratch: StagedScratch
) -> DataFrame:
    """Return (``pivot``, ``node``) rows such that any two matching nodes share a pivot."""
    sketch_values = nodes.select("node", explode("sketch").alias("value"))
    shared_values = scratch.materialize(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    values_by_rarity = sort_array(collect_list(struct("count", "value")))["value"]
    prefix_length = size("by_rarity") - col("needed") + 1
    # Cap the weight so that even a very long text fills at most one block.
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(block_shingles))
    postings = scratch.materialize(
        sketch_values.join(shared_values, "value")
        .groupBy("node")
        .agg(values_by_rarity.alias("by_rarity"))
        .join(nodes.drop("sketch", "content"), "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "key",
            "n_shingles",
            weight.alias("weight"),
            explode(F.slice("by_rarity", 1, prefix_length)).alias("value"),
        )
    )
    pivots = scratch.materialize(
        postings.groupBy("value")
        .agg(F.min("node").alias("pivot"), count("*").alias("length"))
        .filter("length > 1")
    )
    members = postings.join(pivots, "value").drop("value", "length")
    return scratch.materialize(members.distinct())


def _fetch_member_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one ``text`` per member ``key``. May include a few false-positive keys."""
    texts = documents.select(document_key(), text_bytes().alias("text"))
    candidates, _ = split_by_candidate_keys(texts, members)
    return candidates.dropDuplicates(["key"])


def _block_count(weight: Column, block_shingles: int) -> Column:
    return ceil(weight / block_shingles).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(F.hash("pivot", "node"), n_blocks)


def _assign_tree_tiles(
    members: DataFrame, block_shingles: int, scratch: StagedScratch
) -> DataFrame:
    """Assign each block to its own ``tile`` and to those of its two children in a binary tree."""
    block_counts = scratch.materialize(
        members.groupBy("pivot").agg(
            _block_count(F.sum("weight"), block_shingles).alias("blocks")
        )
    )
    block = col("block")
    return (
        members.join(block_counts, "pivot")
        .withColumns({"block": _assign_block(col("blocks")), "root": col("node")})
        .withColumn("tile", explode(array(block, 2 * block + 1, 2 * block + 2)))
        .filter("tile < blocks")
    )


def _filter_linkable_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: StagedScratch,
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the group's smallest text has all of the member's non-unique shingles.
    This prunes large groups of distinct texts that share only one common passage.
    """
    shingle_hashes = apply_row_udf(
        similarity.hashed_shingles, "array<bigint>", text=col("text")
    )
    unique_shingle_counts = (
        texts.join(members.select("key", "node").distinct(), "key")
        .select("node", explode(shingle_hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    min_shingle_counts = members.groupBy("pivot").agg(
        F.min("n_shingles").alias("smallest")
    )
    max_intersection = col("n_shingles") - or_zero("unshared")
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    return (
        members.join(unique_shingle_counts, "node", "left")
        .join(scratch.materialize(min_shingle_counts), "pivot")
        .filter(100 * max_intersection >= similarity.percent * min_union)
    )


def _assign_unmatched_tiles(
    members: DataFrame, block_shingles: int, scratch: StagedScratch
) -> DataFrame:
    """Pair each block outside the largest component with every block in its candidate group.

    Each pair of blocks forms one ``tile``.
    """
    members = scratch.materialize(members)
    block_counts = scratch.materialize(
        members.groupBy("pivot", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            max_by("root", "weight").alias("largest"),
            _block_count(F.max("weight"), block_shingles).alias("inner"),
            _block_count(F.sum("weight") - F.max("weight"), block_shingles).alias(
                "outer"
            ),
        )
        .filter(col("outer") > 0)
    )
    n_inner = col("inner")
    n_outer = col("outer")
    in_largest_component = col("root") == col("largest")
    block = when(in_largest_component, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    n_partners = when(in_largest_component, n_outer).otherwise(n_outer + n_inner)
    return (
        members.join(block_counts, "pivot")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", sort_array(array(block, "partner")))
    )


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts within each tile and return the resulting edges between component roots."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        old_roots = tile["root"].to_numpy()
        new_roots = similarity.merge_groups(tile["text"].to_pylist(), old_roots)
        changed = np.flatnonzero(old_roots != new_roots)
        return pa.table({"node": old_roots[changed], "root": new_roots[changed]})

    # Comparison is expensive per byte, so fix the partition count to prevent size-based coalescing.
    # Range partitioning separates full tiles, whereas hashing would give some tasks several.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.join(texts, "key")
        .select("pivot", "tile", "root", "text")
        .repartitionByRange(n_partitions, "pivot", "tile")
        .groupBy("pivot", "tile")
        .applyInArrow(compare_tile, "node bigint, root bigint")
    )
