"""Detect licenses by the digest of their canonical form.

Copies of a license can differ in case, punctuation, line wrapping, comment markers, copyright lines
and a few spellings. Normalization removes these differences, so licenses can be matched with a hash
join against the digests of known texts. A reworded license never matches the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
)

from starmart.llm.corpus import (
    StagedScratch,
    broadcast_if_small,
    document_key,
    apply_row_udf,
    text_or_empty,
)
from starmart.llm.license_catalog import build_license_catalog

# Words used interchangeably in license texts, mapped to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "sharealike": "share alike",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "whilst": "while",
}

_WORD = re.compile(r"[^\W_]+")

# Require a copyright symbol or year, since an ordinary wrapped line can also start with "copyright".
_COPYRIGHT_LINE = re.compile(
    r"\W*?(copyright\W*?(\(c\)|©|\d{4}|year|yyyy)|©|\(c\) *\d{4})"
)

# Leading clause numbers are stripped because some copies use bullets instead.
_CLAUSE_NUMBER = re.compile(r"\W*+\d[.)] +(?=[^\W\d])")

_SEGMENTS_SCHEMA = "array<struct<scope: string, start: int, end: int, digest: binary>>"
_MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each full text, blank-line-delimited block and line against a license catalog.

    ``catalog`` has one row of ``license_id``, ``category`` and ``text`` per text variant and
    defaults to ``build_license_catalog``. Catalog texts that are null or have no words never match,
    and a text listed under several ids matches all of them.

    For each row, returns ``doc_id``, the sorted ``license_ids`` and ``matches``: structs of
    ``start`` and ``end`` (in code points), ``scope``, ``license_id`` and ``category``. Null and
    empty texts have no matches. Duplicate rows get the same result, and empty input produces empty
    output. No text is shuffled.
    """
    spark = documents.sparkSession
    catalog = build_license_catalog(spark) if catalog is None else catalog
    text = make_valid_utf8(text_or_empty())
    digest = apply_row_udf(canonical_digest, "binary", text=text).alias("digest")
    catalog_digests = StagedScratch(spark).materialize(
        catalog.select("license_id", "category", digest).distinct()
    )
    match = struct("start", "end", "scope", "license_id", "category")
    matches_by_key = (
        documents.select(document_key(), "text")
        .select("key", inline(apply_row_udf(unit_digests, _SEGMENTS_SCHEMA, text=text)))
        .join(broadcast_if_small(catalog_digests, _MAX_BROADCAST_DIGESTS), "digest")
        .groupBy("key")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    matches = coalesce("matches", array())
    license_ids = sort_array(array_distinct(matches["license_id"]))
    return (
        documents.select(document_key())
        .join(matches_by_key, "key", "left")
        .select(
            "key.doc_id", license_ids.alias("license_ids"), matches.alias("matches")
        )
    )


def canonical_digest(text: str) -> bytes | None:
    """Return the SHA-256 digest of a text's canonical form, or None if that form is empty."""
    canonical = b"".join(map(_normalize_line, text.splitlines()))
    return sha256(canonical).digest() if canonical else None


def unit_digests(text: str) -> list[tuple[str, int, int, bytes]]:
    """Return the scope, start, end and digest of each segment.

    When nested segments have the same canonical form, only the outermost is kept.
    """
    lines = text.splitlines(keepends=True)
    offsets = list(accumulate(map(len, lines), initial=0))
    canonical = list(map(_normalize_line, lines))
    canonical_offsets = list(accumulate(map(len, canonical), initial=0))
    segments = {}
    for scope, start, end in _iter_segments(lines):
        span = canonical_offsets[start], canonical_offsets[end]
        if span[0] < span[1] and span not in segments:
            digest = sha256(b"".join(canonical[start:end])).digest()
            segments[span] = scope, offsets[start], offsets[end], digest
    return list(segments.values())


def _iter_segments(lines: list[str]) -> Iterator[tuple[str, int, int]]:
    yield "text", 0, len(lines)
    for _, indices in groupby(
        range(len(lines)), key=lambda index: lines[index].isspace()
    ):
        block = list(indices)
        yield "block", block[0], block[-1] + 1
    for index in range(len(lines)):
        yield "line", index, index + 1


def _normalize_line(line: str) -> bytes:
    """Normalize a line, ending every word with one space so that line wrapping has no effect."""
    normalized = unicodedata.normalize("NFKC", line).casefold()
    if _COPYRIGHT_LINE.match(normalized):
        return b""
    if clause_match := _CLAUSE_NUMBER.match(normalized):
        normalized = normalized[clause_match.end() :]
    words = _WORD.findall(normalized.replace("&", " and "))
    return " ".join([*map(EQUIVALENT_SPELLINGS.get, words, words), ""]).encode()
