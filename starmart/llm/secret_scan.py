"""Incrementally scan all file versions for secrets, processing each distinct text only once.

Each text is a blob, addressed by its SHA-256. A ledger records which blobs were scanned with which
rule versions, along with the matches. A run scans only the pairs missing from the ledger, so
duplicates, unchanged files and unchanged rules need no rescan, and then joins the findings back to
all file versions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from starmart.llm.corpus import (
    StagedScratch,
    document_key,
    pack_documents,
    apply_row_udf,
    split_by_candidate_keys,
    text_or_empty,
    join_findings,
)
from starmart.operators.lookup import Lookup, join_lookups
from starmart.sources.folders import Folder


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of an ASCII regex.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of all fields, so that editing the rule triggers a rescan of every blob."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,})*+"
        r"(?:\s++[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
    Rule("stripe_key", r"sk_live_[A-Za-z0-9]{24,}"),
)

RULES = GENERIC_RULES + FORMAT_RULES

_MATCHES_SCHEMA = "array<struct<rule_version: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, matches {_MATCHES_SCHEMA}"


class BlobLedger:
    """A Parquet directory with one row per blob scan. It stores offsets, never the secrets.

    Rows are independent, so an interrupted or repeated run leaves the ledger valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = Folder(spark, folder).create().path

    def scans(self) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def record(self, scans: DataFrame) -> None:
        scans.write.parquet(self.path, mode="append")

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs not yet scanned by every rule, with their pending ``rule_versions``."""
        scanned_versions = flatten(collect_set("rule_versions")).alias("seen")
        required_versions = _rule_versions(rules)
        return (
            blobs.join(
                self.scans().groupBy("blob").agg(scanned_versions), "blob", "left"
            )
            .withColumn(
                "rule_versions",
                array_except(required_versions, coalesce("seen", array())),
            )
            .filter(size("rule_versions") > 0)
            .drop("seen")
        )

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each matching blob's findings for ``rules``, sorted by start offset, then rule."""
        rule_versions = _rule_versions(rules)
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        sorted_matches = sort_array(collect_set(struct("start", "rule", "end")))
        findings = transform(
            sorted_matches,
            lambda match: struct(
                element_at(kinds, match["rule"]).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )
        return (
            self.scans()
            .select("blob", inline("matches"))
            .withColumn(
                "rule", array_position(rule_versions, col("rule_version")).cast("int")
            )
            .filter("rule > 0")
            .groupBy("blob")
            .agg(findings.alias("findings"))
        )


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[Rule] = RULES,
    identity: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Scan the ``text`` of each file version, keyed by ``identity`` (e.g. path and commit).

    Returns each row's identity columns, ``blob`` and ``findings``: the ``kind``, ``start`` and
    ``end`` of each full match, in code points. Null and empty texts have no findings. Duplicate
    rows and rows with null or duplicate keys each get the result for their own text, and empty
    input gives empty output. If ``ledger`` is omitted, a temporary one is used that lasts for the
    lifetime of the application.
    """
    spark = file_versions.sparkSession
    scratch = StagedScratch(spark)
    ledger = ledger or BlobLedger(spark, f"{scratch.path}/ledger")
    hashed_texts = file_versions.select(
        struct(*identity).alias("version"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    blob_refs = scratch.materialize(hashed_texts.drop("text"))
    blobs = blob_refs.groupBy("blob").agg(F.min("version").alias("version"))
    unscanned_blobs = scratch.materialize(ledger.unseen(blobs, rules))
    if not unscanned_blobs.isEmpty():
        scans = _scan_blobs(
            _fetch_unscanned_texts(
                hashed_texts, blob_refs, unscanned_blobs, rules, scratch
            ),
            rules,
        )
        ledger.record(scratch.materialize(scans))
    findings_lookup = Lookup(scratch.materialize(ledger.findings(rules)), ["blob"])
    return join_lookups(blob_refs, findings_lookup).select(
        "version.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def redact_secrets(
    documents: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping findings.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_text(text: str | None, findings: list[dict] | None) -> str | None:
        if not findings:
            return None
        parts, cursor = [], 0
        for finding in findings:
            if finding["start"] >= cursor:
                parts += text[cursor : finding["start"]], mask
            cursor = max(cursor, finding["end"])
        return "".join([*parts, text[cursor:]])

    scan_results = scan_secrets(documents, ledger, rules, identity=[document_key()])
    document_findings = StagedScratch(documents.sparkSession).materialize(
        scan_results.filter(size("findings") > 0)
        .select("key", "findings")
        .dropDuplicates(["key"])
    )
    affected_text = when(isnotnull("findings"), make_valid_utf8("document.text"))
    redacted_text = apply_row_udf(
        redact_text, "string", text=affected_text, findings=col("findings")
    )
    document = col("document").withField(
        "text", coalesce(redacted_text, "document.text")
    )
    joined = join_findings(pack_documents(documents), document_findings)
    return joined.select(document.alias("document")).select("document.*")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _fetch_unscanned_texts(
    hashed_texts: DataFrame,
    blob_refs: DataFrame,
    unscanned_blobs: DataFrame,
    rules: Sequence[Rule],
    scratch: StagedScratch,
) -> DataFrame:
    """Return one row per unscanned ``blob``, with its ``text`` and pending ``rule_versions``.

    Each blob has one representative file version. If no rule has scanned the blob, that row stays
    in its partition, and rows that represent no unscanned blob are filtered out locally. Only the
    remaining ambiguous rows are shuffled.
    """
    key = struct("blob", "version").alias("key")
    pending_scans = unscanned_blobs.select(key, "rule_versions")
    new_blobs = pending_scans.filter(col("rule_versions") == _rule_versions(rules))
    key_counts = blob_refs.groupBy(key).count().join(new_blobs, "key", "left")
    slow_path_keys = scratch.materialize(
        key_counts.filter("count > 1 OR rule_versions IS NULL")
    )
    slow_path_scans = scratch.materialize(
        split_by_candidate_keys(pending_scans, slow_path_keys)[0]
    )
    slow_path_texts, fast_path_texts = split_by_candidate_keys(
        hashed_texts.select(key, "text"), slow_path_keys
    )
    candidates, _ = split_by_candidate_keys(slow_path_texts, slow_path_scans)
    return (
        fast_path_texts.withColumn("rule_versions", _rule_versions(rules))
        .unionByName(candidates.dropDuplicates(["key"]).join(slow_path_scans, "key"))
        .select("key.blob", "text", "rule_versions")
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_text(text: str, versions: list[str]) -> list[tuple[str, int, int]]:
        return [
            (version, *span)
            for version in versions
            for span in rules_by_version[version].spans(text)
        ]

    matches = apply_row_udf(
        scan_text, _MATCHES_SCHEMA, text=col("text"), versions=col("rule_versions")
    )
    return blobs.select("blob", "rule_versions", matches.alias("matches"))
