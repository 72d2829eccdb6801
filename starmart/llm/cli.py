"""Run one text operator on a Parquet table, and write its whole result to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.chat import format_conversations
from starmart.llm.decontamination import OverlapConfig, drop_contaminated
from starmart.llm.fingerprints import fingerprint
from starmart.llm.languages import identify_languages, train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from starmart.llm.repeats import strip_repeats_from_text
from starmart.llm.secret_scan import BlobLedger, redact_secrets, scan_secrets
from starmart.llm.tokens import Vocabulary, encode_documents
from starmart.session import start_session

_ARGUMENTS = {
    "input": {"help": "a Parquet table"},
    "output": {"help": "a new folder for the result"},
    "--ledger": {
        "help": "folder that remembers earlier scans, so that none is repeated"
    },
    "--identity": {
        "nargs": "+",
        "default": ["doc_id"],
        "help": "the columns that name a version",
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--window": {
        "type": int,
        "default": OverlapConfig.window_words,
        "help": "words that make a quote",
    },
    "--catalog": {
        "help": "a table of license_id, category and text, instead of the built-in one"
    },
    "--min-length": {"type": int, "default": 200, "help": "bytes that make a repeat"},
    "--labels": {"required": True, "help": "a table of doc_id and quality, 0 or 1"},
    "--ranks": {"required": True, "help": "a local tiktoken rank file"},
    "--examples": {
        "help": "a table of text and lang to learn from, instead of the input"
    },
    "--percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "similarity of near copies",
    },
}
_COMMANDS = {
    "scan-secrets": ("list the secrets in each version", "--ledger", "--identity"),
    "redact-secrets": ("mask the secrets in each document", "--ledger"),
    "decontaminate": (
        "drop the documents that quote a benchmark",
        "--benchmark",
        "--window",
    ),
    "fingerprint": (
        "give each document a fingerprint that another can be subtracted from",
    ),
    "scan-licenses": ("list the licences that each document states", "--catalog"),
    "format-chats": ("render rows of turns as training text with a loss mask",),
    "cut-repeats": ("cut the later copies of long passages", "--min-length"),
    "score-quality": ("learn from the labelled documents and score all", "--labels"),
    "encode": ("turn each document into token ids", "--ranks"),
    "identify-languages": ("name the language of each document", "--examples"),
    "deduplicate": ("keep one document of each group of near copies", "--percent"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Fail if the output directory exists instead of overwriting it."""
    args = _build_parser().parse_args(argv)
    _run_command(start_session(), args).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (summary, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name in ("input", "output", *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    read_parquet = spark.read.parquet
    df = read_parquet(args.input)
    match args.command:
        case "scan-secrets":
            return scan_secrets(
                df, _open_ledger(spark, args.ledger), identity=args.identity
            )
        case "redact-secrets":
            return redact_secrets(df, _open_ledger(spark, args.ledger))
        case "decontaminate":
            return drop_contaminated(
                df, read_parquet(args.benchmark), OverlapConfig(args.window)
            )
        case "fingerprint":
            return df.select("doc_id", fingerprint("text").alias("fingerprint"))
        case "scan-licenses":
            return scan_licenses(
                df, read_parquet(args.catalog) if args.catalog else None
            )
        case "format-chats":
            return format_conversations(df)
        case "cut-repeats":
            return strip_repeats_from_text(df, args.min_length)
        case "score-quality":
            stats_df = compute_document_statistics(df)
            return score_quality(
                stats_df, train_quality_model(stats_df, read_parquet(args.labels))
            )
        case "encode":
            return encode_documents(df, Vocabulary.from_file(args.ranks)).drop(
                "decoded"
            )
        case "identify-languages":
            model = train_language_model(read_parquet(args.examples or args.input))
            return identify_languages(df, model)
        case "deduplicate":
            return drop_near_duplicates(df, SimilarityConfig(percent=args.percent))


def _open_ledger(spark: SparkSession, path: str | None) -> BlobLedger | None:
    return BlobLedger(spark, path) if path else None
