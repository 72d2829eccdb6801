"""Bottom-k sketches of word shingles for near-duplicate detection within a bounded block of texts.

A sketch holds the k smallest values of a single hash function over a text's shingles. The k
smallest values across two sketches form the sketch of their union, and the fraction of those
present in both estimates the Jaccard similarity (Broder, 1997; Cohen and Kaplan, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Margin in standard deviations. A pair exactly at the threshold has a false negative rate of ~1e-9.
_DEVIATIONS = 6.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingle Jaccard similarity reaches ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(min(self.shingle_words, len(word_hashes)), 1)
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
        sorted_hashes = np.sort(hashes.view(np.int64))
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def summary(self, text: bytes) -> tuple[bytes, int, np.ndarray, int]:
        """Return the shingle set's digest, size, sketch, and minimum sketch overlap for a match."""
        hashes = self.hashed_shingles(text)
        sketch = hashes[: self.sketch_size].copy()
        max_union_size = max(len(hashes), 1) * 100 / self.percent
        min_overlap = max(
            1, math.ceil(self._least_estimate(max_union_size) * len(sketch))
        )
        return sha256(hashes).digest(), len(hashes), sketch, min_overlap

    def merge_groups(self, texts: Sequence[bytes], groups: np.ndarray) -> np.ndarray:
        """Merge the groups of matching texts under the lowest group id; return each text's group.

        Similarity is estimated only for pairs still in different groups, and verified exactly only
        if the estimate passes the cutoff. A cluster of near duplicates therefore needs about one
        verification per text.
        """
        groups = groups.copy()
        shingle_hashes = [self.hashed_shingles(text) for text in texts]
        sizes = np.array([len(hashes) for hashes in shingle_hashes])
        sketches = _Sketches(
            [hashes[: self.sketch_size] for hashes in shingle_hashes], self.sketch_size
        )
        get_shingles = cache(lambda index: self.shingles(texts[index]))
        for i in range(1, len(texts)):
            prev_sizes, size = sizes[:i], sizes[i]
            size_mask = 100 * np.minimum(prev_sizes, size) >= self.percent * np.maximum(
                prev_sizes, size
            )
            candidates = np.flatnonzero(size_mask & (groups[:i] != groups[i]))
            estimates = sketches.estimates(i, candidates)
            max_union_sizes = (sizes[candidates] + size) * 100 / (100 + self.percent)
            passes_cutoff = estimates >= self._least_estimate(max_union_sizes)
            candidates = candidates[passes_cutoff][
                np.argsort(-estimates[passes_cutoff])
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._linked(get_shingles(i), get_shingles(int(candidate))):
                    min_group, max_group = sorted(groups[[i, candidate]])
                    groups[groups == max_group] = min_group
                    candidates = candidates[groups[candidates] != min_group]
        return groups

    def _linked(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _least_estimate(self, union_size):
        """Return the lowest plausible estimate for a match; exact if the union fits in a sketch."""
        threshold = self.percent / 100
        unsampled_fraction = np.maximum(0.0, 1 - self.sketch_size / union_size)
        stddev = np.sqrt(
            threshold * (1 - threshold) * unsampled_fraction / self.sketch_size
        )
        return threshold - _DEVIATIONS * stddev - 1e-9


class _Sketches:
    """Matrix of dictionary-encoded sketches for vectorized one-to-many Jaccard estimation."""

    def __init__(self, sketches: Sequence[np.ndarray], size: int):
        unique_hashes, codes = np.unique(np.concatenate(sketches), return_inverse=True)
        self._size = size
        self._lengths = np.array([len(sketch) for sketch in sketches])
        self._rows = np.full((len(sketches), size), len(unique_hashes), np.int32)
        self._rows[np.arange(size) < self._lengths[:, None]] = codes
        self._rank_of = np.full(len(unique_hashes) + 1, -1, np.int32)

    def estimates(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query = self._rows[query_idx, : self._lengths[query_idx]]
        self._rank_of[query] = np.arange(len(query))
        ranks = self._rank_of[self._rows[candidates]]
        self._rank_of[query] = -1
        is_shared = ranks >= 0
        cum_overlap = is_shared.cumsum(axis=1, dtype=np.int32)
        rank_in_union = (
            ranks + np.arange(1, self._size + 1, dtype=np.int32) - cum_overlap
        )
        sample_sizes = np.minimum(
            self._size, len(query) + self._lengths[candidates] - cum_overlap[:, -1]
        )
        return (is_shared & (rank_in_union < self._size)).sum(axis=1) / sample_sizes
