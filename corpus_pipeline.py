"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart import start_session
from starmart.llm.corpus import StagedScratch, read_table
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.languages import filter_by_language
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.queries import (
    train_corpus_language_model,
    load_multilingual_vocabulary,
)
from starmart.llm.secret_scan import redact_secrets
from starmart.llm.tokens import encode_documents


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no identifiable language.

    The model is trained on documents with a ``lang`` label and applied to all documents. If none
    are labelled, every document containing a letter is kept. Duplicate rows get the same result.
    """
    return filter_by_language(docs, train_corpus_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and one copy of each duplicate row.

    Null ids sort last. Texts that are null or contain no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a round-trip flag for each row. Null and empty texts have no tokens."""
    return encode_documents(docs, load_multilingual_vocabulary()).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with StagedScratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return StagedScratch(spark).materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run_pipeline(start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
