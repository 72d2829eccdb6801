from __future__ import annotations

import pytest

import corpus_pipeline
from starmart.llm import queries
from starmart.sources.scratch import materialize
from tests.compare import collect_rows, values
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH, FRENCH = "thenas", "ouéliq"
BENCHMARK_ITEM = random_text("item", 12, ENGLISH)
# Dummy password for testing.
TEXT_WITH_SECRET = f"{random_text(6, 80, ENGLISH)} password=made-up-1"


def corpus(spark):
    base_text = random_text(1, 100, ENGLISH)
    rows = [
        (1, base_text, "en"),
        (1, base_text, "en"),
        (2, replace_random_words(base_text, 0, 1), "en"),
        (3, "12345", "en"),
        (4, None, None),
        (5, f"{random_text(5, 80, ENGLISH)} {BENCHMARK_ITEM}", "en"),
        (6, TEXT_WITH_SECRET, None),
        (7, "", "fr"),
        (None, random_text(8, 40_000, FRENCH), "fr"),
        *((n, random_text(n, 80, FRENCH), "fr") for n in range(10, 16)),
    ]
    return table(
        spark, COLUMNS, [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = with_conflicting_columns(corpus(spark))
    unaffected_ids = [*range(10, 16)]
    ids_by_stage = [[None, 1, 1, 2, 5, 6], [None, 1, 5, 6], [None, 1, 6], [None, 1, 6]]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert [
            doc_id for doc_id, in values(docs_df, "doc_id")
        ] == expected + unaffected_ids
    redacted = TEXT_WITH_SECRET.replace("password=made-up-1", "[REDACTED]")
    assert values(docs_df.filter("doc_id = 6"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    [tokens] = collect_rows(
        corpus_pipeline.tokenize(spark, docs_df, folder).filter("doc_id = 6")
    )
    assert (
        queries.load_multilingual_vocabulary().decode(tokens["token_ids"]).decode()
        == redacted
    )


@pytest.mark.parametrize(("rows", "kept"), [(100, 9), (0, 0)])
def test_pipeline_outputs_tokenized_documents(spark, folder, rows, kept):
    corpus(spark).limit(rows).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, folder)
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
    assert values(result_df, "lossless") == [(True,)] * kept
