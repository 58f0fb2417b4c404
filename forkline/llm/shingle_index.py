"""Prune text segments that cannot contain a passage similar to the query, with no false negatives."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, groupby, repeat, zip_longest
from operator import or_

# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-9


class ShingleIndex:
    """Inverted index from shingles to text segments. Segment sets are integer bitmaps, with bit n for the nth added."""

    def __init__(self, width: int, similarity: float):
        self.width, self.similarity = width, similarity
        self.max_lacking = int(width * (1 - similarity) + _EPSILON)
        self._next = 1
        self._by_shingle: dict[int, int] = {}
        self._by_least_size: dict[int, int] = defaultdict(int)
        self._known_allowances: dict[int, list[int]] = {}

    def add(self, shingles: Sequence[int]) -> None:
        """Index a segment and record a lower bound on the distinct shingle count of its passages."""
        bit = self._next
        postings = self._by_shingle
        distinct = set(shingles)
        for shingle in distinct:
            postings[shingle] = postings[shingle] | bit if shingle in postings else bit
        self._by_least_size[max(1, self.width - len(shingles) + len(distinct))] |= bit
        self._known_allowances.clear()
        self._next <<= 1

    def holders(self, shingles: Sequence[int]) -> list[int]:
        """Return, for each shingle, the bitmap of segments that contain it."""
        return list(map(self._by_shingle.get, shingles, repeat(0)))

    def close_to(self, passage: Sequence[int], candidates: int) -> int:
        """Return the candidates that share enough shingles with the passage to possibly meet the Jaccard threshold."""
        distinct = list(dict.fromkeys(passage))
        # Entry n is the bitmap of segments that can tolerate n more missing shingles.
        by_miss_budget = list(
            filter(None, map(candidates.__and__, self._allowances(len(distinct))))
        )
        if not by_miss_budget:
            return 0
        sorted_postings = sorted(
            map(candidates.__and__, self.holders(distinct)), key=int.bit_count
        )
        for bitmap, group in groupby(sorted_postings):
            if by_miss_budget[0] & bitmap != by_miss_budget[0]:
                levels = zip_longest(
                    by_miss_budget, by_miss_budget[len(list(group)) :], fillvalue=0
                )
                by_miss_budget = [
                    remaining
                    for current, shifted in levels
                    if (remaining := current & bitmap | shifted)
                ]
                if not by_miss_budget:
                    return 0
        return by_miss_budget[0]

    def _allowances(self, n_distinct: int) -> list[int]:
        """Return bitmaps where entry n holds the segments allowed to miss n of a passage's `n_distinct` shingles."""
        if n_distinct not in self._known_allowances:
            by_max_missing = [0] * (self.max_lacking + 1)
            for min_size, segments in self._by_least_size.items():
                max_missing = (n_distinct - self.similarity * min_size) / (
                    1 + self.similarity
                ) + _EPSILON
                if max_missing >= 0:
                    by_max_missing[min(int(max_missing), self.max_lacking)] |= segments
            self._known_allowances[n_distinct] = list(
                accumulate(reversed(by_max_missing), or_)
            )[::-1]
        return self._known_allowances[n_distinct]
