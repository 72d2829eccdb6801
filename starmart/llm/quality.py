"""Score document quality with gradient-boosted trees trained on text statistics.

The texts are read once, by ``compute_document_statistics``. Training and scoring then use a few
numeric features per document, so joining the labels shuffles no text.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from starmart.llm.corpus import StagedScratch, hash_fraction, apply_row_udf, text_bytes

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "shouts": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [
        np.bincount(list(byte_class), minlength=256)
        for byte_class in _BYTE_CLASSES.values()
    ]
)


def compute_text_statistics(text: bytes) -> dict[str, float]:
    """Compute length, byte-class ratio and repetition features. All are 0 for empty text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    vocabulary = Counter(words)
    word_counts = np.fromiter(vocabulary.values(), int, len(vocabulary))
    word_lengths = np.fromiter(map(len, vocabulary), int, len(vocabulary))
    return {
        **dict(
            zip(_BYTE_CLASSES, (_BYTE_CLASS_MASKS @ byte_counts / n_bytes).tolist())
        ),
        "log_words": math.log(n_words),
        "words_per_line": len(words) / n_lines,
        "word_length": word_counts @ word_lengths / n_words,
        "short_words": word_counts @ (word_lengths <= 3) / n_words,
        "long_words": word_counts @ (word_lengths >= 20) / n_words,
        "distinct_words": len(vocabulary) / n_words,
        "vocabulary_growth": math.log1p(len(vocabulary)) / math.log1p(n_words),
        "commonest_word": word_counts.max(initial=0) / n_words,
        "doubled_words": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "repeated_line_bytes": (sum(map(len, lines)) - sum(map(len, set(lines))))
        / n_bytes,
        "finished_lines": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    }


STATISTIC_NAMES = tuple(compute_text_statistics(b""))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and the ``statistics`` computed over its full text."""
    statistics = apply_row_udf(
        lambda text: list(compute_text_statistics(text).values()),
        "array<float>",
        text=text_bytes(),
    )
    features = documents.select("doc_id", statistics.alias("statistics"))
    return StagedScratch(documents.sparkSession).materialize(features)


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a model on the binary (0 or 1) ``quality`` column of ``labels``, joined on ``doc_id``.

    Samples at most ``max_examples`` by id hash. Null ids and null labels are dropped, duplicate
    rows count once, and a document with both labels is labelled 0.5. With no training examples,
    the model scores everything 0.5.
    """
    label = (F.min("quality") + F.max("quality")) / 2
    document_labels = labels.groupBy("doc_id").agg(label.alias("label"))
    with StagedScratch(statistics.sparkSession) as scratch:
        examples = scratch.materialize(
            statistics.distinct().join(document_labels.dropna(), "doc_id")
        )
        sample = (
            examples.filter(hash_fraction("doc_id") * examples.count() < max_examples)
            .orderBy(hash_fraction("doc_id"), "statistics")
            .limit(max_examples)
            .toArrow()
        )
    features = _to_feature_matrix(sample["statistics"].combine_chunks())
    return fit_boosted_trees(features, sample["label"].to_numpy(), boosting)


def score_quality(statistics: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its text.

    Null and empty texts are scored normally, using all-zero features. Duplicate rows get the same
    score, and empty input gives empty output.
    """

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    return statistics.select("doc_id", predict_probability("statistics").alias("score"))


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES)).astype(float)
    )
