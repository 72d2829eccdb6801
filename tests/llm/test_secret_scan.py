from __future__ import annotations

import re
from hashlib import sha256

import pytest

from starmart.llm import corpus, queries
from starmart.llm.secret_scan import (
    GENERIC_RULES,
    BlobLedger,
    Rule,
    redact_secrets,
    scan_secrets,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import make_documents, random_text, stored, table

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
PRIVATE_KEY = f"-----BEGIN RSA PRIVATE KEY-----\n{'QUJD' * 16}\nQQ==\n-----END RSA PRIVATE KEY-----"


def collect_findings(spark, texts) -> list[list[tuple]]:
    rows = collect_rows(
        scan_secrets(make_documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    return [
        [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in row["findings"]
        ]
        for text, row in zip(texts, rows, strict=True)
    ]


def test_rules_report_spans_as_code_point_offsets(spark):
    cases = {
        f'😀é API_Key" : "{HEX}"': [("assign", f'API_Key" : "{HEX}'), ("hex", HEX)],
        "password=short token=longer": [("assign", "token=longer")],
        "secret=token: abcdefgh": [],
        "to\N{KELVIN SIGN}en=abcdefgh": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"{HEX[:23]} {HEX[:24]} {HEX.upper()}": [("hex", HEX[:24])],
        f"{PRIVATE_KEY}\nand prose": [("private_key", PRIVATE_KEY)],
        "ftp://user:made-up@host": [("url_password", "://user:made-up@")],
        f"{random_text(1, 200_000)} {ACCESS_KEY}": [("access", ACCESS_KEY)],
        "": [],
        None: [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_ledger_scans_each_blob_once_per_rule_version(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    history = [("a", 1, ACCESS_KEY), *[("b", 1, ACCESS_KEY)] * 2, ("a", 2, "pin 1234")]

    def scan(rows, rules):
        versions_df = table(spark, "path string, commit int, text string", rows)
        findings_df = scan_secrets(
            versions_df, ledger, rules, identity=["path", "commit"]
        )
        kinds = values(
            findings_df.selectExpr("path", "commit", "explode(findings.kind)")
        )
        return kinds, sorted(
            len(row["rule_versions"]) for row in collect_rows(ledger.scans())
        )

    key_hits = [("a", 1, "access"), ("b", 1, "access"), ("b", 1, "access")]
    assert scan(history, GENERIC_RULES) == (key_hits, [3, 3])
    assert scan(history, GENERIC_RULES) == (key_hits, [3, 3])
    extended = [*history, ("c", 3, ACCESS_KEY), ("d", 3, HEX)]
    assert scan(extended, GENERIC_RULES) == (
        [*key_hits, ("c", 3, "access"), ("d", 3, "hex")],
        [3, 3, 3],
    )
    assert scan(history, [Rule("pin", r"\d{4}")]) == (
        [("a", 2, "pin")],
        [1, 1, 3, 3, 3],
    )
    assert scan(history, [Rule("pin", r"\d{5}")]) == ([], [1, 1, 1, 1, 3, 3, 3])


@pytest.mark.parametrize("bitmap_words", [1, 8])
def test_bitmap_collisions_do_not_skip_or_repeat_scans(
    spark, tmp_path, monkeypatch, bitmap_words
):
    monkeypatch.setattr(corpus, "_BITMAP_WORDS", bitmap_words)
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    rows = [
        (doc_id, f"{doc_id % 400} {ACCESS_KEY}") for doc_id in [*range(600), 399, 399]
    ]
    scan_secrets(make_documents(spark, rows[:100]), ledger)
    counts_df = scan_secrets(make_documents(spark, rows), ledger).selectExpr(
        "doc_id", "size(findings)"
    )
    assert values(counts_df) == sorted((doc_id, 1) for doc_id, _ in rows)
    assert values(ledger.scans().groupBy("blob").count(), "count") == [(1,)] * 400


def test_redaction_masks_overlapping_findings_and_keeps_every_row(spark, no_broadcast):
    secret_text = f'é token = "{HEX}" and {ACCESS_KEY}.'
    input_df = make_documents(
        spark, [(1, secret_text)] * 2 + [(1, "clean"), (None, HEX), (2, None), (3, "")]
    )
    redacted_df = redact_secrets(input_df, mask="#")
    assert redacted_df.dtypes == input_df.dtypes
    masked_row = (1, 'é #" and #.')
    expected = [(None, "#"), (1, "clean"), masked_row, masked_row, (2, None), (3, "")]
    assert values(redacted_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_findings(spark, []) == []


def test_secret_findings_match_python_reference(spark, typical):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (f"(?i){assign_pattern}", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
    }
    rules["hex"] = ("[0-9a-f]+", 0, 24)
    expected = []
    for row in stored(typical.folder):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, row["text"], re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized.encode()).hexdigest())
        )
    assert values(
        queries.secret_findings(spark, typical.folder).drop("spans")
    ) == sorted(expected)
