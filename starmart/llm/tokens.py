"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col

from starmart.llm.corpus import apply_row_udf, text_bytes

# Pre-tokenization pattern used to build the rank files. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace as matched by SPLIT_PATTERN. Python's class includes four extra control characters.
_SPACE = r"[^\S\x1c-\x1f]"

# Positions where a match always ends: before whitespace, and between a word and punctuation.
_SAFE_SPLIT_POINT = re.compile(rf"(?<=\S)(?={_SPACE})|(?<=[^\W_])(?=[.,;:!?。，、])")

# SPLIT_PATTERN's lookahead overflows tiktoken's stack on a very long whitespace run. Such a run
# is a single match, excluding its last character if more text follows.
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!{_SPACE})({_SPACE}{{4096,}})(?={_SPACE}|\Z)")


class Vocabulary:
    """Byte-level BPE ranks, serialized with the tasks so executors do not need the rank file.

    Text longer than ``chunk_chars`` is encoded in chunks, which produces the same token ids.
    """

    def __init__(self, ranks: Mapping[bytes, int], chunk_chars: int = 1 << 15):
        self._ranks = dict(ranks)
        self._chunk_chars = chunk_chars

    @classmethod
    def from_file(cls, path: str, chunk_chars: int = 1 << 15) -> Vocabulary:
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, chunk_chars
        )

    def __reduce__(self):
        return type(self), (self._ranks, self._chunk_chars)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids, treating special tokens as ordinary text."""
        chunks = self._parts(text.decode(errors="replace"))
        return np.concatenate(
            [
                np.array(encoding.encode_ordinary(chunk), np.int32)
                for encoding, chunk in chunks
            ]
        )

    def decode(self, ids: list[int] | None) -> bytes:
        return self._by_pattern.decode_bytes(ids or [])

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        segments = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) > self._chunk_chars
            else [text]
        )
        for index, segment in enumerate(segments):
            if index % 2:
                yield self._as_one_match, segment
                continue
            start = 0
            while boundary := _SAFE_SPLIT_POINT.search(
                segment, start + self._chunk_chars
            ):
                yield self._by_pattern, segment[start : boundary.start()]
                start = boundary.start()
            yield self._by_pattern, segment[start:]

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _as_one_match(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token ids. Null or empty text produces no tokens."""
    return apply_row_udf(vocabulary.encode, "array<int>", text=text_bytes(text))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. A slice of a text's ids may end mid-character.

    Null arrays and null ids produce no bytes. An out-of-vocabulary id fails the job.
    """
    return apply_row_udf(vocabulary.decode, "binary", ids=array_compact(token_ids))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document and check the round trip, in a single pass with no shuffle.

    Returns ``doc_id``, ``token_ids``, ``n_tokens``, the ``decoded`` bytes and ``lossless`` (whether
    those bytes match the text; false only for invalid UTF-8) per row. Null and empty texts have no
    tokens. Duplicate rows are encoded identically, and empty input produces empty output.
    """

    def round_trip(text: bytes) -> tuple[np.ndarray, int, bytes, bool]:
        ids = vocabulary.encode(text)
        decoded = vocabulary.decode(ids.tolist())
        return ids, len(ids), decoded, decoded == text

    schema = "struct<token_ids: array<int>, n_tokens: bigint, decoded: binary, lossless: boolean>"
    encoded = apply_row_udf(round_trip, schema, text=text_bytes())
    return documents.select(col("doc_id"), encoded.alias("coded")).select(
        "doc_id", "coded.*"
    )
