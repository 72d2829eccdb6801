"""NumPy suffix array routines that run within each task during substring deduplication."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hash long texts in batches of this many suffixes so that the arrays fit in the CPU cache.
_SUFFIXES_PER_BATCH = 1 << 15

# Periodic text has a single anchor throughout; cap the run length so it can be partitioned.
_MAX_RUN_LENGTH = 256


def anchored_runs(
    data: bytes, depth: int, anchor_length: int, seed: int
) -> list[tuple[int, int, int, bool]]:
    """Group suffixes of at least ``depth`` bytes into runs of (offset, suffixes, anchor, recurs).

    A suffix's anchor is its minimizer: the minimum hash of any ``anchor_length``-byte window in its
    first ``depth`` bytes. Suffixes that share this prefix therefore share an anchor, as do most
    adjacent suffixes. Two suffixes in one run can share it only if the anchor ``recurs`` nearby.
    """
    runs = []
    n_windows = depth - anchor_length + 1
    for batch_start in range(0, len(data) - depth + 1, _SUFFIXES_PER_BATCH):
        batch = np.frombuffer(data, np.uint8)[
            batch_start : batch_start + _SUFFIXES_PER_BATCH + depth - 1
        ]
        seeded = batch.astype(np.uint64) + np.uint64(seed + 1)
        hashes = _reduce_sliding_windows(seeded, anchor_length, _hash_pair).view(
            np.int64
        )
        anchors = _reduce_sliding_windows(hashes, n_windows, np.minimum)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        ends, run_anchors = [*starts[1:], len(anchors)], anchors[starts].tolist()
        candidate_hashes = np.sort(hashes[hashes <= max(run_anchors)])
        repeated_hashes = set(
            candidate_hashes[1:][candidate_hashes[1:] == candidate_hashes[:-1]].tolist()
        )
        runs += [
            (
                batch_start + offset,
                min(_MAX_RUN_LENGTH, end - offset),
                anchor,
                anchor in repeated_hashes,
            )
            for start, end, anchor in zip(starts, ends, run_anchors)
            for offset in range(start, end, _MAX_RUN_LENGTH)
        ]
    return runs


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes.

    Returns the sort order and the longest common prefix (LCP) lengths of adjacent suffixes.
    Comparing the first eight bytes as one integer resolves most of the order. Only ties that differ
    in later bytes are sorted as strings.
    """
    prefixes = sliding_window_view(data, depth)
    leading_bytes = np.zeros((len(positions), 8), np.uint8)
    leading_bytes[:, :depth] = prefixes[:, :8][positions]
    sort_keys = leading_bytes.view(">u8").ravel().astype(np.uint64)
    order = np.argsort(sort_keys)
    lcp = _common_prefix_lengths(prefixes[positions[order]])

    is_tied = lcp >= min(depth, 8)
    tie_group_ids = np.concatenate(([0], np.cumsum(~is_tied)))
    needs_tiebreak = np.zeros(len(tie_group_ids), bool)
    needs_tiebreak[tie_group_ids[1:][is_tied & (lcp < depth)]] = True
    ranks = np.flatnonzero(needs_tiebreak[tie_group_ids])
    tied_prefixes = prefixes[positions[order[ranks]]]
    tiebreak_order = np.argsort(tied_prefixes.view(f"V{depth}").ravel())
    order[ranks] = order[ranks][tiebreak_order]
    is_adjacent = np.diff(ranks) == 1
    lcp[ranks[:-1][is_adjacent]] = _common_prefix_lengths(
        tied_prefixes[tiebreak_order]
    )[is_adjacent]
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return longest-previous-factor lengths and sources for suffixes at ascending ``positions``.

    A suffix's longest match among earlier suffixes is with the previous or the next smaller
    position in suffix order (Crochemore and Ilie, 2008). Only factors of ``depth`` bytes matter
    here: longer ones are reported as ``depth``, and shorter ones as 0 with source index -1.
    """
    suffix_array, lcp = sort_suffixes(data, positions, depth)
    left, left_lcp = _nearest_smaller(suffix_array, lcp, depth)
    right, right_lcp = _nearest_smaller(suffix_array[::-1], lcp[::-1], depth)
    right, right_lcp = right[::-1], right_lcp[::-1]
    max_lcp = np.maximum(left_lcp, right_lcp)
    best_sources = np.where(left_lcp >= right_lcp, left, right)
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.where(max_lcp >= depth, max_lcp, 0)
    sources[suffix_array] = np.where(max_lcp >= depth, best_sources, -1)
    return lengths, sources


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    return mixed


def _common_prefix_lengths(sorted_prefixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each row and the next."""
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        sorted_prefixes.shape[1],
    )


def _nearest_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous smaller value for each rank and the LCP length of the two suffixes.

    Uses vectorized pointer jumping. The search for a rank stops once its LCP falls below ``depth``.
    """
    pointers = np.arange(len(suffix_array)) - 1
    pointer_lcp = np.concatenate(([0], lcp))
    active = np.flatnonzero(pointer_lcp >= depth)
    while len(active):
        active = active[suffix_array[pointers[active]] > suffix_array[active]]
        targets = pointers[active]
        pointer_lcp[active] = np.minimum(pointer_lcp[active], pointer_lcp[targets])
        pointers[active] = pointers[targets]
        active = active[pointer_lcp[active] >= depth]
    return suffix_array[pointers], pointer_lcp
