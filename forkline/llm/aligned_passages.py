"""Vectorized comparison of aligned passages in two arrays of 32-bit shingle hashes."""

from __future__ import annotations

import numpy as np

_POSITION_BITS = 32


def find_similar_passages(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shared shingle positions of passages at `starts` that meet the Jaccard threshold."""
    n_union = _sliding_distinct_counts(
        np.stack([left, right], axis=1).ravel(), 2 * width
    )[2 * starts]
    n_intersection = (
        _sliding_distinct_counts(left, width) + _sliding_distinct_counts(right, width)
    )[starts] - n_union
    match_starts = starts[n_intersection / n_union >= threshold]

    def find_nearest_shared_shingle(offset: int, step: int) -> np.ndarray:
        positions = match_starts + offset
        pending = np.flatnonzero(left[positions] != right[positions])
        while len(pending):
            right_windows = right[match_starts[pending, None] + np.arange(width)]
            pending = pending[
                (right_windows != left[positions[pending], None]).all(axis=1)
            ]
            positions[pending] += step
        return positions

    return find_nearest_shared_shingle(0, 1), find_nearest_shared_shingle(width - 1, -1)


def count_span_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the spans that cover each of `size` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )


def flags_to_spans(flags: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).T


def _sliding_distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values per sliding window, as its width minus the pairs of successive occurrences in it."""
    keys = values.astype(np.uint64) << _POSITION_BITS | np.arange(
        len(values), dtype=np.uint64
    )
    keys.sort()
    pair_indices = np.flatnonzero(np.diff(keys) < width)
    prev_pos, next_pos = (
        (keys[idx] & (2**_POSITION_BITS - 1)).view(np.int64)
        for idx in (pair_indices, pair_indices + 1)
    )
    return width - count_span_coverage(
        np.maximum(next_pos - width + 1, 0), prev_pos + 1, len(values)
    )
