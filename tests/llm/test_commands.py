from __future__ import annotations

import os
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from starmart.llm.cli import main
from starmart.llm.queries import RANK_FILE
from tests.compare import values
from tests.llm.corpus import replace_random_words, random_text, table

FIRST = random_text(1, 100, "thenas")
SECOND = random_text(2, 100, "ouéliq")
# Dummy password for testing.
TEXT_WITH_SECRET = f"{SECOND} password=made-up-1"


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def store(spark, new_path):
    def write_parquet(ddl: str, rows: list[tuple]) -> str:
        table(spark, ddl, rows).write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.fixture
def corpus(store):
    rows = [
        (1, FIRST, "en"),
        (2, replace_random_words(FIRST, 0, 1), "en"),
        (3, TEXT_WITH_SECRET, "fr"),
        (4, None, None),
    ]
    return store("doc_id bigint, text string, lang string", rows)


@pytest.fixture
def run(spark, new_path):
    def run_command(command: str, input_path: str, *options: str):
        main([command, input_path, output_path := new_path(), *options])
        return spark.read.parquet(output_path)

    return run_command


def test_filter_commands_write_chainable_output(run, store, corpus):
    deduplicated_df = run("deduplicate", corpus)
    assert deduplicated_df.columns == ["doc_id", "text", "lang"]
    assert values(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]
    item = " ".join([*SECOND.split()[:6], random_text("rest", 6)])
    benchmark_path = store("item_id bigint, text string", [(1, item)])
    clean_df = run(
        "decontaminate", corpus, "--benchmark", benchmark_path, "--window", "6"
    )
    assert values(clean_df, "doc_id") == [(1,), (2,), (4,)]
    texts = dict(
        values(run("cut-repeats", corpus, "--min-length", "50"), "doc_id", "text")
    )
    assert (texts[1], texts[3], texts[4]) == (FIRST, TEXT_WITH_SECRET, None) and len(
        texts[2]
    ) < 60


def test_redact_secrets_reuses_scan_ledger(spark, run, corpus, new_path):
    ledger_path = new_path()
    findings_df = run(
        "scan-secrets", corpus, "--ledger", ledger_path, "--identity", "lang", "doc_id"
    )
    assert values(findings_df.filter("size(findings) > 0"), "lang", "doc_id") == [
        ("fr", 3)
    ]
    redacted_df = run("redact-secrets", corpus, "--ledger", ledger_path)
    assert values(redacted_df.filter("doc_id = 3"), "text") == [
        (f"{SECOND} [REDACTED]",)
    ]
    assert spark.read.parquet(ledger_path).count() == 4


def test_reports_have_one_row_per_document(run, store, corpus):
    languages = values(run("identify-languages", corpus), "doc_id", "lang_pred")
    assert languages == [(1, "en"), (2, "en"), (3, "fr"), (4, "und")]
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    assert (
        values(run("encode", corpus, "--ranks", ranks_path), "lossless")
        == [(True,)] * 4
    )
    labels_path = store("doc_id bigint, quality int", [(1, 1), (4, 0)])
    scores_df = run("score-quality", corpus, "--labels", labels_path)
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == 4
    assert len(set(values(run("fingerprint", corpus), "fingerprint"))) == 4
    catalog_path = store(
        "license_id string, category string, text string", [("own", "open", FIRST)]
    )
    licenses_df = run("scan-licenses", corpus, "--catalog", catalog_path)
    assert values(licenses_df.selectExpr("doc_id", "explode(license_ids)")) == [
        (1, "own")
    ]


def test_chats_are_formatted(run, store):
    # Synthetic chat turn for testing.
    turns_path = store(
        "conv_id bigint, turn bigint, role string, text string", [(1, 0, "user", "hi")]
    )
    assert values(run("format-chats", turns_path), "formatted") == [
        ("<s>[INST]user[/INST]hi</s>",)
    ]


def test_rejects_existing_output_path(spark, corpus):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprint", corpus, corpus])
    assert spark.read.parquet(corpus).count() == 4
