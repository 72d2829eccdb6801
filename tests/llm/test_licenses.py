from __future__ import annotations

import textwrap

from starmart.llm import queries
from starmart.llm.license_catalog import LICENSE_TEXTS, build_license_catalog
from starmart.llm.licenses import canonical_digest, scan_licenses
from tests.compare import collect_rows, values
from tests.llm.corpus import make_documents, random_text, stored, table


def test_canonical_digest_ignores_only_non_substantive_differences():
    base_digest = canonical_digest("the copyright holder may sublicense and use it")
    # The copyright holders in this file are fictional.
    variant = "© 2020 Ann\n# Copyright (c) Bo\n 1. The COPYRIGHT owner\r\n"
    variant += "# may sub-license & “use” it."
    assert canonical_digest(variant) == base_digest
    assert (
        canonical_digest("the\ncopyright holder may sublicense and use it")
        == base_digest
    )
    assert (
        canonical_digest("the copyright holder may not sublicense and use it")
        != base_digest
    )
    assert canonical_digest("Copyright 2020 Ann\n---") is None


def test_each_catalog_digest_maps_to_one_license(spark):
    license_by_digest = {}
    for license_id, _, text in values(build_license_catalog(spark)):
        assert (
            license_by_digest.setdefault(canonical_digest(text), license_id)
            == license_id
        )


def test_detects_full_texts_headers_and_notices(spark):
    header = textwrap.indent(
        LICENSE_TEXTS["Apache-2.0"].strip(), "# ", lambda line: True
    )
    bulleted = LICENSE_TEXTS["BSD-3-Clause"].replace("\n3. ", "\n* ")
    cases = {
        f"The MIT Licence\nCopyright (c) 2021 Ann\n\n{textwrap.fill(LICENSE_TEXTS['MIT'], 40)}": [
            ("MIT", "text"),
            ("MIT", "block"),
        ],
        f"Copyright 2001 Bo\nAll rights reserved.{bulleted}": [
            ("BSD-3-Clause", "text"),
            ("LicenseRef-All-Rights-Reserved", "line"),
        ],
        f"{header}\n\nimport sys\n": [("Apache-2.0", "block")],
        f"{random_text(1, 100_000)}\nlicenced under CC-BY-NC 4.0": [
            ("CC-BY-NC-4.0", "line")
        ],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": [("GPL-2.0", "line")],
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"): [],
        "Not released under the MIT License.": [],
        "": [],
        None: [],
    }
    rows = collect_rows(
        scan_licenses(make_documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    actual = [
        [(match["license_id"], match["scope"]) for match in row["matches"]]
        for row in rows
    ]
    assert actual == list(cases.values())
    assert (rows[2]["matches"][0]["start"], rows[2]["matches"][0]["end"]) == (
        0,
        len(header) + 1,
    )


def test_custom_catalog_handles_nulls_duplicates_and_empty_inputs(spark, no_broadcast):
    entries = [
        ("B", "x", "Do as you like"),
        ("A", None, "do as you like!"),
        ("C", "x", None),
    ] * 2
    catalog_df = table(
        spark, "license_id string, category string, text string", entries
    )
    docs_df = make_documents(
        spark, [(1, "DO AS YOU LIKE")] * 2 + [(1, "?"), (None, "Do as\nyou like")]
    )
    expected = [(None, ["A", "B"]), (1, []), (1, ["A", "B"]), (1, ["A", "B"])]
    assert (
        values(scan_licenses(docs_df, catalog_df), "doc_id", "license_ids") == expected
    )
    assert (
        values(scan_licenses(docs_df, catalog_df.limit(0)), "license_ids")
        == [([],)] * 4
    )
    assert scan_licenses(make_documents(spark, []), catalog_df).count() == 0


def test_query_finds_documents_with_known_license_line(spark, typical):
    license_by_digest = {
        canonical_digest(text): license_id
        for license_id, _, text in values(build_license_catalog(spark))
    }
    expected = []
    for row in stored(typical.folder):
        license_ids = {
            license_by_digest.get(canonical_digest(line))
            for line in row["text"].splitlines()
        } - {None}
        expected.append((row["doc_id"], ",".join(sorted(license_ids))))
    assert len({licenses for _, licenses in expected}) > 4
    result_df = queries.license_findings(spark, typical.folder)
    assert values(result_df, "doc_id", "licenses") == sorted(expected)
