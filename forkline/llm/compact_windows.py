"""Compact windows of min-hashed sequences (Peng, Wang and Deng, 2023).

In the Cartesian tree of a hash sequence, the root is the minimum hash, and its children are the
trees of the elements to its left and right. Every subsequence within a node's subtree that includes the
node has that node's hash as its min-hash. One compact window therefore represents all of them, and only
nodes with large subtrees are needed to describe all long subsequences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forkline.llm.minima import find_minimizer_runs, compute_priorities


class CompactWindows(NamedTuple):
    """Nodes at position `centre` in sequence `owner`, whose subtrees span `[left, right)`."""

    owner: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start positions of each window's subsequences of the given length."""
        return np.maximum(self.left, self.centre - length + 1), np.minimum(
            self.centre, self.right - length
        )


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> CompactWindows:
    """Build the Cartesian trees of concatenated sequences, pruning subtrees smaller than `min_length`.

    All trees are built together, bottom-up. The nodes that remain after pruning are the minima of the
    subsequences of exactly that length. A subtree is bounded by the nearest ancestor on each side.
    """
    runs = find_minimizer_runs(hashes, min_length, offsets[:-1], offsets[1:])
    sequence_ids, positions = runs.owner, runs.centre
    priorities = compute_priorities(hashes[positions], positions)
    left_ancestors, right_ancestors = (
        _nearest_ancestors(priorities, sequence_ids, direction) for direction in (-1, 1)
    )
    left = np.where(
        left_ancestors < 0, offsets[sequence_ids], positions[left_ancestors] + 1
    )
    right = np.where(
        right_ancestors < 0, offsets[sequence_ids + 1], positions[right_ancestors]
    )
    return CompactWindows(sequence_ids, left, positions, right)


def _nearest_ancestors(
    priorities: np.ndarray, sequence_ids: np.ndarray, direction: int
) -> np.ndarray:
    """Use pointer jumping to find each node's nearest smaller node in `direction`, or -1 if its sequence has none."""
    nearest = np.arange(len(sequence_ids)) + direction
    nearest[np.append(sequence_ids, -1)[nearest] != sequence_ids] = -1
    unresolved = np.flatnonzero(nearest >= 0)
    while len(unresolved):
        unresolved = unresolved[
            priorities[nearest[unresolved]] > priorities[unresolved]
        ]
        nearest[unresolved] = nearest[nearest[unresolved]]
        unresolved = unresolved[nearest[unresolved] >= 0]
    return nearest
