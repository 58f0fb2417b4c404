"""A generalised suffix automaton over the words of test items (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from forkline.llm.words import Span


class ItemAutomaton:
    """Suffix automaton that recognises every word n-gram occurring in any item.

    Each state represents the n-grams that share the same end positions in the items. `longest` holds
    the length of each state's longest n-gram, and `link` holds its suffix link.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], min_words: int
    ):
        self.min_words = min_words
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._label(items)

    def matches(self, words: Sequence[bytes]) -> tuple[list[Span], set[str | None]]:
        """Return the spans and item ids for matches of at least `min_words` words and full matches of shorter items."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        min_match_lengths = self.needed
        spans = []
        window_states = set()
        full_match_states = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            if length < min_match_lengths[state]:
                continue
            if length >= self.min_words:
                spans.append((end - length, end))
                window_states.add(self.window[state])
            full_match_state = (
                state
                if state in self.whole_items and length == max_lengths[state]
                else self.next_whole[state]
            )
            while full_match_state:
                spans.append((end - max_lengths[full_match_state], end))
                full_match_states.add(full_match_state)
                full_match_state = self.next_whole[full_match_state]
        return spans, set().union(
            *map(self.window_items.get, window_states),
            *map(self.whole_items.get, full_match_states),
        )

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning the target if necessary."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _label(self, items: list[tuple[str | None, Sequence[bytes]]]) -> None:
        """Precompute the matches that end at each state.

        `window` is the state for the last `min_words` words, `next_whole` is the state for the next shorter
        suffix that is a complete short item, and `needed` is the minimum matched length that yields a result.
        """
        n_states = len(self.moves)
        states_by_length = sorted(range(1, n_states), key=self.longest.__getitem__)
        self.window = [0] * n_states
        for state in states_by_length:
            if self.longest[state] >= self.min_words:
                self.window[state] = self.window[self.link[state]] or state

        self.window_items, self.whole_items = {}, {}
        for item_id, words in items:
            state = 0
            for length, word in enumerate(words, 1):
                state = self.moves[state][word]
                if length >= self.min_words:
                    self.window_items.setdefault(self.window[state], []).append(item_id)
            if len(words) < self.min_words:
                self.whole_items.setdefault(state, []).append(item_id)

        self.next_whole, self.needed = [0] * n_states, [self.min_words] * n_states
        for state in states_by_length:
            suffix_state = self.link[state]
            self.next_whole[state] = (
                suffix_state
                if suffix_state in self.whole_items
                else self.next_whole[suffix_state]
            )
            required_length = (
                self.longest[state] if state in self.whole_items else self.min_words
            )
            self.needed[state] = min(required_length, self.needed[suffix_state])
