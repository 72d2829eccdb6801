"""Two-stage language identification: predict the family, then the language within it.

Both stages are one-vs-one linear support vector machines over hashed byte n-grams. The second
stage is trained per family, so its weights focus on distinguishing closely related languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, when

from starmart.llm.corpus import hash_fraction, apply_row_udf, text_or_empty
from starmart.llm.svm import OneVsOneClassifier

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# ASCII digits, punctuation and whitespace carry little signal, so treat them as word separators.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and a language classifier per family. Empty if trained on no text."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        features = extract_ngram_features(text)
        family, family_confidence = self.families.predict(features)
        language, confidence = self.languages[family].predict(features)
        return language, family_confidence * confidence


def train_language_model(
    examples: DataFrame,
    *,
    max_examples: int = 6_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on rows of ``text`` and ``lang``, skipping those with a null label or no letters.

    Uses at most ``max_examples`` distinct, untruncated texts, each taking 8 kB of features. Texts
    are sampled by hash, roughly equally per language, so rare languages are learned as well.
    """
    sample = _balanced_sample(examples, max_examples).toArrow()
    labels = np.array(sample["lang"].to_pylist(), object)
    features = [
        np.frombuffer(profile.as_buffer(), np.uint16) for profile in sample["profile"]
    ]
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [family_by_language.get(label, f"only {label}") for label in labels], object
    )
    family_classifier = OneVsOneClassifier.fit(
        features, family_labels, np.arange(len(labels))
    )
    language_classifiers = {
        family: OneVsOneClassifier.fit(
            features, labels, np.flatnonzero(family_labels == family)
        )
        for family in family_classifier.classes
    }
    return LanguageModel(family_classifier, language_classifiers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each row, using its full text.

    Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if the
    model had no training examples. Ties are broken by name. Duplicate rows get the same result, and
    empty input produces empty output. No shuffle is required.
    """
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose language scores at least ``min_score`` and is in ``languages``, if given.

    All columns are preserved. A model with no training examples drops only texts without letters.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    prediction = _predict_language(model)
    language = prediction["lang_pred"]
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a unit vector."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    counts = np.zeros(_NUM_FEATURES, np.float32)
    ngrams = codes
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        buckets = (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - _FEATURE_BITS)
        counts += np.bincount(buckets, minlength=_NUM_FEATURES)
        ngrams = (ngrams[:-1] << np.uint32(8)) | codes[length:]
    return np.sqrt(counts / counts.sum())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    text = when(_has_letter(), col("text").cast("binary"))
    return apply_row_udf(
        model.predict, "struct<lang_pred: string, score: double>", text=text
    )


def _balanced_sample(examples: DataFrame, size: int) -> DataFrame:
    valid_examples = examples.select("lang", "text").filter(
        isnotnull("lang") & _has_letter()
    )
    counts = dict(valid_examples.groupBy("lang").count().limit(size + 1).collect())
    if len(counts) > size:
        raise ValueError(f"{size} examples are too few for the number of languages")
    rows_in_language = map_from_arrays(
        lit(list(counts)).cast("array<string>"),
        lit(list(counts.values())).cast("array<long>"),
    )[col("lang")]
    # A row's expected rank within its language when ordered by text hash.
    expected_rank = (hash_fraction("text") * rows_in_language).alias("place")
    features = apply_row_udf(
        lambda text: (extract_ngram_features(text) * 0xFFFF)
        .astype(np.uint16)
        .tobytes(),
        "binary",
        text=col("text").cast("binary"),
    )
    return (
        valid_examples.select("*", expected_rank)
        .filter(col("place") < size / max(len(counts), 1))
        .distinct()
        .select("place", "lang", features.alias("profile"))
        .orderBy("place", "lang")
        .limit(size)
    )
