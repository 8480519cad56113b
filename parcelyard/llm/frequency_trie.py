"""A trie over character frequency vectors for finding words at edit distance 1.

Characters are bucketed into a few groups, and a word's vector holds its count for each group.
Level g of the trie branches on the count for group g. An edit removes at most one character and
adds at most one, so a search may deviate from the query's path twice: once to a count one lower (a
*deficit*) and once to a count one higher (a *surplus*). A surplus for one word of a pair is a
deficit for the other, so always taking the deficit first still finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges

# The count delta allowed for a search's first and second deviation from the query's path.
EDIT_BUDGET = (-1, 1)


class EncodedWords:
    """A batch of words stored as a flat array of code points, with their frequency ``vectors``."""

    def __init__(self, words: list[bytes], num_groups: int):
        texts = [word.decode(errors="replace") for word in words]
        self.letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.sizes = np.array(list(map(len, texts)), np.int64)
        self.offsets = sizes_to_offsets(self.sizes)
        bins = (
            np.repeat(np.arange(len(texts)) * num_groups, self.sizes)
            + self.letters % num_groups
        )
        self.vectors = np.bincount(bins, minlength=len(texts) * num_groups).reshape(
            -1, num_groups
        )


class FrequencyTrie:
    """A subtree indexing words whose vectors share the same first ``depth`` counts."""

    def __init__(self, words: EncodedWords, depth: int = 0):
        self._words, self._depth = words, depth
        # Edges per level, packed as ``parent << 32 | count``. A node's id is its edge's index.
        self._edges: dict[int, np.ndarray] = {}
        nodes = np.zeros(len(words.sizes), np.int64)
        for level in range(depth, words.vectors.shape[1]):
            edges = nodes << 32 | words.vectors[:, level]
            self._edges[level], nodes = np.unique(edges, return_inverse=True)
        self._by_leaf = np.argsort(nodes)
        self._leaf_sizes = np.bincount(nodes)
        self._leaf_starts = sizes_to_offsets(self._leaf_sizes)

    def search(
        self, queries: EncodedWords, budget_used: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of query indices and candidate word indices from reachable leaves.

        ``budget_used`` is the edit budget the queries consumed before reaching this subtree.
        Traversal is depth-first, and queries that deviate at the same levels are batched together.
        """
        all_query_ids = np.arange(len(queries.sizes))
        counts = queries.vectors.T.copy()
        stack = [
            (self._depth, budget_used, all_query_ids, np.zeros_like(all_query_ids))
        ]
        while stack:
            level, budget_used, query_ids, nodes = stack.pop()
            if level not in self._edges:
                sizes = self._leaf_sizes[nodes]
                yield np.repeat(query_ids, sizes), self._by_leaf[
                    concat_ranges(self._leaf_starts[nodes], sizes)
                ]
                continue
            edges = self._edges[level]
            query_edges = nodes << 32 | counts[level][query_ids]
            for delta in (0, *EDIT_BUDGET[budget_used : budget_used + 1]):
                children = edges.searchsorted(query_edges + delta)
                hits = np.flatnonzero(
                    edges.take(children, mode="clip") == query_edges + delta
                )
                if len(hits):
                    stack.append(
                        (
                            level + 1,
                            budget_used + abs(delta),
                            query_ids[hits],
                            children[hits],
                        )
                    )

    def verify(
        self, queries: EncodedWords, query_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs from ``search`` that differ by exactly one code point."""
        words = self._words

        def count_matching(
            query_pos: np.ndarray, word_pos: np.ndarray, step: int, limit: np.ndarray
        ) -> np.ndarray:
            counts = np.zeros_like(limit)
            active = np.flatnonzero(limit)
            n_compared = 0
            while len(active):
                offset = n_compared * step
                active = active[
                    queries.letters[query_pos[active] + offset]
                    == words.letters[word_pos[active] + offset]
                ]
                counts[active] = n_compared = n_compared + 1
                active = active[limit[active] > n_compared]
            return counts

        # A candidate is either the same length as its query or one code point shorter.
        word_len = words.sizes[word_ids]
        prefix_len = count_matching(
            queries.offsets[query_ids], words.offsets[word_ids], 1, word_len
        )
        last_positions = (
            queries.offsets[query_ids + 1] - 1,
            words.offsets[word_ids + 1] - 1,
        )
        return (
            prefix_len + count_matching(*last_positions, -1, word_len - prefix_len)
            == queries.sizes[query_ids] - 1
        )
