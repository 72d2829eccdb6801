from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from starmart.llm import near_duplicates, queries
from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.statements import load_statement
from tests.compare import assert_same_rows, collect_rows, values
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    random_text,
    random_words,
)


def brute_force(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 4 * len(shingles[i] & shingles[j]) >= 3 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [(i, len(shingles[i]), group, i == group) for i, group in enumerate(groups)]


@pytest.mark.parametrize("block_shingles", [2_000, 1 << 16])
def test_matches_brute_force_regardless_of_block_size(spark, block_shingles):
    passage = random_text("passage", 90)
    long_text = random_text("long", 30_000)
    chain_words = random_words("chain", 400)
    texts = [
        replace_random_words(random_text("family", 140), n, 1 + n % 5)
        for n in range(90)
    ]
    texts += [f"{passage} {random_text(n, 5 + n)}" for n in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [random_text("copy", 20)] * 60 + [
        long_text,
        replace_random_words(long_text, 0, 500),
        replace_random_words(long_text, 1, 2_000),
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One two",
        "one\x0bTWO",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    docs_df = make_documents(spark, enumerate(texts))
    assert values(
        find_near_duplicate_groups(docs_df, block_shingles=block_shingles)
    ) == brute_force(texts)


def test_shared_passage_alone_does_not_trigger_cross_block_comparisons(
    spark, monkeypatch
):
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    docs_df = make_documents(
        spark,
        [(n, f"{random_text('passage', 84)} {random_text(n, 20)}") for n in range(600)],
    )
    assert (
        find_near_duplicate_groups(docs_df, block_shingles=5_000).filter("kept").count()
        == 600
    )
    assert tile_row_counts[0] <= 3 * 600 and tile_row_counts[1] == 0


@pytest.mark.parametrize("shingles", [4, 100, 128, 132, 172, 400, 4_000])
def test_pair_is_linked_at_similarity_threshold_but_not_below(shingles):
    similarity = SimilarityConfig()
    for seed in range(20):
        words = random_words(seed, shingles + 4)
        at_threshold, below_threshold = (
            " ".join(words[: shingles * 3 // 4 + extra]).encode() for extra in (4, 3)
        )
        full_text = " ".join(words).encode()
        assert similarity.merge_groups(
            [full_text, at_threshold], np.arange(2)
        ).tolist() == [0, 0]
        assert similarity.merge_groups(
            [full_text, below_threshold], np.arange(2)
        ).tolist() == [0, 1]
        (_, _, sketch_a, min_overlap_a), (_, _, sketch_b, min_overlap_b) = map(
            similarity.summary, (full_text, at_threshold)
        )
        assert len(np.intersect1d(sketch_a, sketch_b)) >= max(
            min_overlap_a, min_overlap_b
        )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    unique_text = random_text(3, 100)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (5, replace_random_words(text, 0, 1)),
        (5, other_text),
        (None, unique_text),
    ]
    docs_df = make_documents(spark, [*rows, (8, None), (9, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(None, unique_text), (4, text), (5, other_text), (8, None), (9, None)]
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, typical):
    actual = collect_rows(queries.near_duplicates(spark, typical.folder))
    assert_same_rows(actual, typical.sql(load_statement("near_duplicates")))
