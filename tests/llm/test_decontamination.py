from __future__ import annotations

import re

import pytest

from starmart.llm import queries
from starmart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from starmart.statements import load_statement
from tests.compare import assert_same_rows, collect_rows, values
from tests.llm.corpus import (
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)

BENCHMARK_WORDS = random_words("item", 25)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:17])),
    (2, "Où est-il?"),
    (3, "solo"),
    (4, "la la la la la la la la la la la"),
    (5, "seven little words in one short item"),
    (None, "nameless item"),
    (6, None),
    (7, " ... "),
]
TEXTS = [
    " ".join(BENCHMARK_WORDS),
    f"{random_text(1, 20)} {', '.join(BENCHMARK_WORDS[3:13]).upper()}!",
    " ".join(BENCHMARK_WORDS[3:12]),
    " ".join([*BENCHMARK_WORDS[:5], "gap", *BENCHMARK_WORDS[6:12]]),
    " ".join([*BENCHMARK_WORDS[5:10], *BENCHMARK_WORDS[:9]]),
    f"{random_text(2, 40_000)} {' '.join(BENCHMARK_WORDS[-10:])}",
    "où EST il / OÙ est il",
    "solo_solo, solos",
    "la " * 9,
    "la " * 30,
    "Seven little words in one short item",
    "a nameless item",
    "",
    None,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", items))


def brute_force(text: str | None) -> tuple:
    def tokenize(raw):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw or "").encode().lower())

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(raw)) for item_id, raw in BENCHMARK_ITEMS):
        width = min(len(item), 10)
        windows = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for i in range(len(doc_words)):
            if doc_words[i : i + width] in windows:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(shingle_words=2, broadcast_shingles=0)]
)
def test_matches_brute_force(spark, no_broadcast, overlap):
    result_df = find_contamination(
        make_documents(spark, enumerate(TEXTS)), benchmark(spark), overlap
    )
    assert values(result_df) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(TEXTS)
    ]


def test_lower_containment_threshold_tolerates_word_substitution(spark):
    docs_df = make_documents(
        spark,
        [
            (1, " ".join([*BENCHMARK_WORDS[:4], "gap", *BENCHMARK_WORDS[5:10]])),
            (2, TEXTS[4]),
        ],
    )
    result_df = find_contamination(
        docs_df, benchmark(spark), OverlapConfig(shingle_words=1, containment=0.9)
    )
    assert values(result_df, "doc_id", "item_ids") == [(1, [10]), (2, [])]


def test_only_contaminated_rows_are_dropped(spark):
    contaminated, near_miss = TEXTS[0], TEXTS[4]
    docs_df = make_documents(
        spark,
        [(1, contaminated), (1, near_miss)] * 2 + [(None, contaminated), (None, None)],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, near_miss),
        (1, near_miss),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(make_documents(spark, []), benchmark(spark)).count() == 0
    result_df = find_contamination(
        make_documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert values(result_df) == [(1, 2, [], [])]


def test_query_matches_reference_sql(spark, typical):
    actual = collect_rows(queries.benchmark_contamination(spark, typical.folder))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(actual, typical.sql(load_statement("benchmark_contamination")))
