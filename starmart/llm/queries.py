"""Run the text operators on a directory of tables, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from starmart.llm.corpus import read_table
from starmart.llm.decontamination import find_contamination
from starmart.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from starmart.llm.licenses import scan_licenses
from starmart.llm.near_duplicates import find_near_duplicate_groups
from starmart.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from starmart.llm.repeats import remove_repeats
from starmart.llm.secret_scan import GENERIC_RULES, scan_secrets
from starmart.llm.tokens import Vocabulary, encode_documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the generic ones."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return _format_structs(findings, "kind", "start", "end")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_findings(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their categories and match spans."""
    categories = sort_array(array_distinct("matches.category"))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _array_size("license_ids").alias("n_licenses"),
        array_join("license_ids", ",").alias("licenses"),
        array_join(categories, ",").alias("categories"),
        _format_structs(col("matches"), "license_id", "scope", "start", "end").alias(
            "spans"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicate 200-byte substrings."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeats(documents, 200, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    is_held_out = _in_fold(0, folds=5)
    statistics = compute_document_statistics(read_table(spark, data_dir, "documents"))
    model = train_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(statistics, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(documents, load_multilingual_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    documents = read_table(spark, data_dir, "documents")
    return identify_languages(documents, train_corpus_language_model(documents)).select(
        "doc_id", _in_fold(1, folds=3).alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train on the documents' ``lang`` labels, holding out one third for evaluation."""
    return train_language_model(documents.filter(~_in_fold(1, folds=3)))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _format_structs(structs: Column, *fields: str) -> Column:
    formatted = transform(
        structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
    )
    return array_join(formatted, ",")
