"""NumPy routines for suffix arrays, longest common prefix (LCP) arrays and merging sorted runs.

The text is a concatenation of segments. For each byte, `remaining` holds the length of the suffix
from that byte to the end of its segment.
"""

from __future__ import annotations

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_TEXT_BYTES = 2**POSITION_BITS
_INITIAL_PREFIX_BYTES = 5
_LANE = 64


def read_uint64_words(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, including `len(data)`, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1).astype(
        np.uint64
    )


def suffix_array(data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane, 2007), breaking ties by position.

    Suffixes with the same first `depth` bytes form a group. Each pass sorts the groups that still
    have multiple members by the rank of the suffix following those bytes, which doubles the depth.
    """
    if len(data) > MAX_TEXT_BYTES:
        raise ValueError(f"a suffix array covers at most {MAX_TEXT_BYTES} bytes")
    order = np.empty(len(data), np.int64)
    rank = np.empty(len(data), np.uint32)
    unsorted = positions = np.arange(len(data))
    depth = _INITIAL_PREFIX_BYTES
    keys = _initial_sort_keys(data, remaining)
    while len(unsorted):
        keys <<= POSITION_BITS
        keys |= positions.view(np.uint64)
        keys.sort()
        positions = (keys & (MAX_TEXT_BYTES - 1)).view(np.int64)
        keys >>= POSITION_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        if depth == _INITIAL_PREFIX_BYTES:
            is_group_start[:-1] |= remaining[positions] <= depth
        order[unsorted] = positions
        rank[positions] = np.maximum.accumulate(unsorted * is_group_start[:-1])
        tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        unsorted = unsorted[tied_indices]
        positions = positions[tied_indices]
        depth, keys = (
            2 * depth,
            (rank[positions].astype(np.uint64) << POSITION_BITS)
            | rank[positions + depth],
        )
    return order


def compute_lcp_array(
    data: np.ndarray, remaining: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP length of each suffix in `order` and its predecessor, capped at `limit` (Kasai et al., 2001).

    The LCP decreases by at most one between consecutive text positions, so each comparison resumes
    where the previous one stopped. The text is split into lanes, and each step is vectorised across them.
    """
    words = read_uint64_words(data)
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    max_lcp = np.minimum(np.minimum(remaining, remaining[predecessors]), limit)
    max_lcp[order[:1]] = 0
    lcp = np.empty(len(data), np.int64)
    lane_lcp = np.zeros(len(lcp[::_LANE]), np.int64)
    for step in range(_LANE):
        positions = np.arange(step, len(data), _LANE)
        prev_positions = predecessors[step::_LANE]
        bound = max_lcp[step::_LANE]
        lane_lcp = np.maximum(lane_lcp[: len(positions)] - 1, 0)
        lanes = np.flatnonzero(lane_lcp < bound)
        while len(lanes):
            difference = (
                words[positions[lanes] + lane_lcp[lanes]]
                ^ words[prev_positions[lanes] + lane_lcp[lanes]]
            )
            lane_lcp[lanes] += np.bitwise_count(~difference & (difference - 1)) // 8
            lanes = lanes[(difference == 0) & (lane_lcp[lanes] < bound[lanes])]
        lcp[step::_LANE] = lane_lcp = np.minimum(lane_lcp, bound)
    return lcp[order]


def merge_sorted_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a byte matrix of sorted runs, numbered from 0 in `run_ids`.

    Runs are merged pairwise, using binary search to insert each row of the second run into the first.
    Prefixing each row with its pair id lets a single search handle all pairs.
    """
    order = np.arange(len(strings))
    while run_ids.any():
        is_second_run = run_ids % 2 == 1
        run_ids = run_ids // 2
        prefixed_rows = np.hstack(
            [run_ids.astype(">u4")[:, None].view(np.uint8), strings[order]]
        )
        keys = prefixed_rows.view(f"V{prefixed_rows.shape[1]}").ravel()
        order = np.insert(
            order[~is_second_run],
            np.searchsorted(keys[~is_second_run], keys[is_second_run], "right"),
            order[is_second_run],
        )
    return order


def _initial_sort_keys(data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Pack each suffix's zero-padded prefix and its length, capped at `_INITIAL_PREFIX_BYTES + 1`, into a sort key."""
    unused_bits = (8 * (8 - np.minimum(remaining, _INITIAL_PREFIX_BYTES))).astype(
        np.uint8
    )
    prefixes = (
        read_uint64_words(data, ">")[:-1]
        >> unused_bits
        << unused_bits
        >> (8 * (8 - _INITIAL_PREFIX_BYTES))
    )
    return prefixes << 3 | np.minimum(remaining, _INITIAL_PREFIX_BYTES + 1).astype(
        np.uint8
    )
