"""A generalised suffix automaton that recognises every word n-gram in a set of benchmark items.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985). It has at
most two states per word in the items and scans a text in linear time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built from items, each a name and a sequence of word ids.

    A window is ``width`` consecutive words of an item, or the entire item if it is shorter. Each
    window has an id, and ``items_of[window_id]`` holds the names of the items that contain it.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], width: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self.items_of: list[frozenset[str]] = []
        self._windows = self._find_windows(items, width)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Find every window that occurs in ``words``, ordered by end position.

        Yields the end position, the window length, the window id, and the length of the longest
        match against any item that ends at the same position.
        """
        transitions = self._moves
        link = self._link
        max_length = self._longest
        windows = self._windows
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = link[state]
                match_length = max_length[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length += 1
                for length, window_id in windows[state]:
                    if length <= match_length:
                        yield end, length, window_id, match_length

    def _new_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state({}, _ROOT, self._longest[last] + 1)
        while last != -1 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last != -1:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest string is this state's plus ``word``, cloning if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state != -1 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _find_windows(
        self, items: Sequence[tuple[str, Sequence[int]]], width: int
    ) -> list[tuple[tuple[int, int], ...]]:
        """Return, per state, the length and id of each window that ends its longest string."""
        names_by_window = defaultdict(set)
        for name, words in items:
            state, length = _ROOT, min(width, len(words))
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= length:
                    state = self._link[state]
                if end >= length:
                    names_by_window[state, length].add(name)

        windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._moves)
        for (state, length), names in names_by_window.items():
            windows[state] += ((length, len(self.items_of)),)
            self.items_of.append(frozenset(names))
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] += windows[self._link[state]]
        return windows
