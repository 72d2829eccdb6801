from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.repeats import strip_repeats_from_text, remove_repeats
from starmart.llm.suffix_arrays import (
    anchored_runs,
    longest_previous_factors,
    sort_suffixes,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import make_documents, replace_random_words, random_text, stored

small_alphabet_bytes = st.text("ab\0", min_size=8, max_size=200).map(str.encode)


def brute_force(
    texts: list[str | None], length: int, keep_first: bool
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    results = []
    for data, ngrams in zip(encoded, ngrams_by_doc):
        removed_mask = np.zeros(len(data), bool)
        for i, ngram in enumerate(ngrams):
            if ngram in seen or (not keep_first and counts[ngram] > 1):
                removed_mask[i : i + length] = True
            seen.add(ngram)
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (num_spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes())
        )
    return results


def collect_results(df) -> list[tuple[int, bytes]]:
    return [
        (len(row["spans"]), row["kept"]) for row in collect_rows(df.orderBy("doc_id"))
    ]


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_sort_suffixes_returns_suffix_and_lcp_arrays(chunk, depth):
    data = chunk + b"\xff" + chunk * 2
    prefixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in pairwise(sorted(prefixes))
    ]


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 8))
def test_longest_previous_factors_finds_earlier_match_if_present(data, depth):
    positions = np.arange(len(data) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), positions, depth
    )
    for position, length, source in zip(positions, lengths, sources):
        prefix = data[position : position + depth]
        if data.find(prefix) < position:
            assert (
                length == depth
                and source < position
                and data[source:].startswith(prefix)
            )
        else:
            assert (length, source) == (0, -1)


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 8))
def test_suffixes_with_same_prefix_share_anchor(data, anchor_length):
    anchors, covered_positions = {}, []
    for offset, num_suffixes, anchor, may_repeat in anchored_runs(
        data, 8, anchor_length, seed=0
    ):
        prefixes = [data[i : i + 8] for i in range(offset, offset + num_suffixes)]
        assert all(anchors.setdefault(prefix, anchor) == anchor for prefix in prefixes)
        assert may_repeat or len(set(prefixes)) == len(prefixes)
        covered_positions += range(offset, offset + num_suffixes)
    assert covered_positions == list(range(len(data) - 7))


@pytest.mark.parametrize(
    ("keep_first", "bucket"), [(True, 500), (False, 500), (True, 1 << 16)]
)
def test_matches_brute_force_with_frequent_passages_and_edge_cases(
    spark, keep_first, bucket
):
    passage = random_text("passage", 60)
    long_text = random_text("long", 14_000)
    texts = [
        f"{random_text(n, 30)} {passage} {random_text(-n, 30)}" for n in range(1, 30)
    ]
    texts += [replace_random_words(random_text("family", 150), n, 2) for n in range(20)]
    texts += [None, "", "short", "short", "a" * 201, "xy" * 3_000, "é" * 99, "語" * 68]
    texts += [
        long_text,
        long_text[32_600:32_900],
        long_text[500:699],
        long_text[1_000:1_200],
        passage[:150],
    ]
    docs_df = make_documents(spark, enumerate(texts))
    result_df = remove_repeats(docs_df, keep_first=keep_first, bucket_suffixes=bucket)
    assert collect_results(result_df) == brute_force(texts, 200, keep_first)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [(None, text), (7, text), (7, text), (7, other_text)]
    assert values(remove_repeats(make_documents(spark, rows)), "doc_id", "kept") == [
        (None, b""),
        *sorted((7, doc_text.encode()) for doc_text in (text, text, other_text)),
    ]


def test_removes_entire_multi_megabyte_duplicate(spark):
    text = random_text("vast", 500_000)
    result_df = remove_repeats(make_documents(spark, [(1, text), (2, f"<{text}>")]))
    assert collect_results(result_df) == [(0, text.encode()), (1, b"<>")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    rows = stored(folder)
    expected = brute_force([row["text"] for row in rows], 200, keep_first=False)
    sizes = [len(row["text"].encode()) for row in rows]
    assert values(queries.repeated_passages(spark, str(folder))) == sorted(
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for row, size, (num_spans, kept_bytes) in zip(rows, sizes, expected)
    )


def test_strip_repeats_preserves_rows_and_utf8_boundaries(spark):
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    passage = random_text("passage", 60)
    first = f"one é{passage}à"
    second = f"two ũ{passage}ü end"
    rows = [(None, passage), (1, first), (1, first), (2, second), (3, None), (4, "")]
    docs_df = make_documents(spark, rows)
    stripped_df = strip_repeats_from_text(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    expected = [(None, ""), (1, first), (1, first), (2, "two  end"), (3, None), (4, "")]
    assert values(stripped_df, "doc_id", "text") == expected
    assert values(strip_repeats_from_text(make_documents(spark, [])), "doc_id") == []
