from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.llm import queries
from starmart.llm.tokens import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_documents,
)
from tests.compare import values
from tests.llm.corpus import make_documents, random_text, stored, table


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def whole(rank_file):
    """Return the reference tiktoken encoder, which encodes a text without chunking."""
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def cutting(rank_file):
    """Return a vocabulary that splits text into chunks at every safe boundary."""
    return Vocabulary.from_file(rank_file, chunk_chars=1)


@settings(max_examples=500, deadline=None)
@given(
    st.text(" \n\t\x1c\x85\xa0　'sltae1²_.,!。語é́😀", max_size=40)
    | st.text(max_size=40)
)
def test_chunking_at_safe_boundaries_preserves_token_ids(whole, cutting, text):
    assert cutting.encode(text.encode()).tolist() == whole(text)


@pytest.mark.parametrize("text", ["a{}b", "{}", "a{}", "{}\nb{} c", ".{}\x1c"])
@pytest.mark.parametrize(
    "run", [" " * 4_096, " " * 4_097, "\n" * 5_001, " \n" * 3_000], ids=len
)
def test_long_whitespace_encoding_matches_tiktoken(whole, cutting, text, run):
    text = text.replace("{}", run)
    assert cutting.encode(text.encode()).tolist() == whole(text)


def test_whitespace_exceeding_regex_limit_round_trips(cutting):
    text = b"a" + b" " * 1_200_000 + b"b"
    assert cutting.decode(cutting.encode(text).tolist()) == text


def test_edge_case_documents_round_trip(spark, whole):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "語" * 50_000,
        random_text(1, 60_000),
        "a" * 100_000,
    ]
    rows = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    vocabulary = queries.load_multilingual_vocabulary()
    assert values(encode_documents(make_documents(spark, rows), vocabulary)) == [
        (doc_id, whole(text or ""), len(whole(text or "")), (text or "").encode(), True)
        for doc_id, text in rows
    ]
    assert encode_documents(make_documents(spark, []), vocabulary).count() == 0


def test_token_id_slice_decodes_to_raw_bytes(spark):
    vocabulary = queries.load_multilingual_vocabulary()
    first_token = decode(F.slice(encode("text", vocabulary), 1, 1), vocabulary)
    [(raw,)] = values(
        make_documents(spark, [(1, "𓀀")]).select(first_token.alias("raw"))
    )
    assert 0 < len(raw) < 4 and "𓀀".encode().startswith(raw)


def test_null_token_ids_decode_to_empty_bytes(spark, whole):
    rows = [(1, None), (2, []), (3, [*whole("one"), None, *whole(" two")])]
    decoded = decode(col("ids"), queries.load_multilingual_vocabulary()).alias(
        "decoded"
    )
    result_df = table(spark, "row int, ids array<int>", rows).select("row", decoded)
    assert values(result_df) == [(1, b""), (2, b""), (3, b"one two")]


def test_token_counts_match_tiktoken(spark, typical, whole):
    expected = []
    for row in stored(typical.folder):
        ids = whole(row["text"])
        serialized = ",".join(map(str, ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized, row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert values(queries.token_counts(spark, typical.folder)) == sorted(expected)
