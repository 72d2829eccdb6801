from __future__ import annotations

from starmart.llm.fingerprints import (
    DEFAULT_TABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import table, with_conflicting_columns


def make_paragraphs(start: int, end: int) -> str:
    return "\n".join(f"paragraph {i} é" for i in range(start, end))


def make_version_pairs(spark, pairs):
    return with_conflicting_columns(table(spark, "old string, new string", pairs))


def distinct_paragraphs(text: str | None) -> set[str]:
    return {line.strip() for line in (text or "").split("\n")} - {""}


def test_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [
        (make_paragraphs(0, 60), make_paragraphs(shift, 60 + shift // 2))
        for shift in range(0, 60, 3)
    ]
    pairs += [
        (None, None),
        ("", " \n"),
        (None, "one"),
        ("a\nb\na", " b\r\n\na"),
        ("a", "b"),
    ]
    pairs += [
        (make_paragraphs(0, 20_000), make_paragraphs(3, 20_001)),
        (make_paragraphs(0, 3_000), make_paragraphs(2_000, 5_000)),
    ]
    rows = collect_rows(
        compare_versions(make_version_pairs(spark, pairs), "old", "new").select(
            "old",
            "new",
            paragraph_digests("old").alias("before"),
            paragraph_digests("new").alias("after"),
            "change",
        )
    )
    for row in rows:
        before = set(row["before"])
        after = set(row["after"])
        change = row["change"]
        old = distinct_paragraphs(row["old"])
        new = distinct_paragraphs(row["new"])
        assert change["removed"] == sorted(before - after)
        assert change["added"] == sorted(after - before)
        assert change["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
    assert (
        rows[-2]["change"]["width"] == DEFAULT_TABLE_WIDTH < rows[-1]["change"]["width"]
    )


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        (make_paragraphs(0, 500), make_paragraphs(2, 501)),
        (None, "one"),
        (make_paragraphs(0, 500), make_paragraphs(300, 800)),
    ]
    fingerprint_cols = {
        "a": fingerprint("old"),
        "b": fingerprint("new"),
        "c": fingerprint("new", 2 * DEFAULT_TABLE_WIDTH),
    }
    df = compare_versions(
        make_version_pairs(spark, pairs).withColumns(fingerprint_cols),
        "old",
        "new",
        "direct",
    )
    df = compare_fingerprints(df, "a", "b", "stored")
    small_diff, from_null, large_diff = collect_rows(
        compare_fingerprints(df, "a", "c", "mismatched")
    )
    assert (
        small_diff["stored"] == small_diff["direct"]
        and small_diff["mismatched"] is None
    )
    assert from_null["stored"] == from_null["direct"]
    assert large_diff["stored"] is None and large_diff["direct"]["likeness"] == 0.25


def test_fingerprints_are_deterministic_and_bounded_in_size(spark):
    pairs = [
        ("a\nb", "a\nb"),
        ("a\nb", "a\nb"),
        (None, ""),
        ("a", "A"),
        (make_paragraphs(0, 9_000), ""),
    ]
    fingerprints_df = make_version_pairs(spark, pairs).select(
        fingerprint("old"), fingerprint("new")
    )
    rows = collect_rows(fingerprints_df.toDF("a", "b"))
    assert [row["a"] == row["b"] for row in rows] == [True, True, True, False, False]
    assert len(rows[-1]["a"]) < 3 * DEFAULT_TABLE_WIDTH * 45


def test_empty_input_returns_no_rows(spark):
    assert (
        values(make_version_pairs(spark, []).select(fingerprint("old").alias("print")))
        == []
    )
