"""Single-pass BPE tokenisation that avoids applying merges to the text.

Standard BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost
first, until no pair forms a piece. Two properties give the same result in linear time. First,
splitting a valid encoding at a token boundary gives the valid encodings of both parts. Second, a
token sequence is a valid encoding if and only if every adjacent pair is *compatible*, meaning that
running BPE on just their characters reproduces the pair.

So among all pieces that end a prefix of the text, exactly one is compatible with the last token of
the preceding text. See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from math import inf

import ahocorasick

# The pair compatibility cache is cleared when it reaches this many entries.
REMEMBERED_PAIRS = 1 << 20
_NO_MERGE_SCORE = -inf

# One step in merging a piece's characters into a token: (first part, last part, next merge score).
MergeStep = tuple[str, str, float]


class PrefixTable:
    """BPE tokenizer over scored pieces. Every character of a piece must itself be a piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._stages = cache(self._merge_alone)
        self._may_follow: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._pairs_tested = 0
        self._automaton = ahocorasick.Automaton()
        for piece, pair_cache in self._may_follow.items():
            self._automaton.add_word(piece, (piece, len(piece), pair_cache))
        self._automaton.make_automaton()

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix, or ``''`` if it ends in an unknown character."""
        # The extra entry is a sentinel for the empty prefix, accessed as index -1.
        last_tokens = [""] * (len(text) + 1)
        for end, (piece, length, pair_cache) in self._automaton.iter(text):
            if not last_tokens[end]:
                prev_token = last_tokens[end - length]
                is_compatible = pair_cache.get(prev_token)
                if is_compatible or (
                    is_compatible is None and self._test(prev_token, piece)
                ):
                    last_tokens[end] = piece
        del last_tokens[-1]
        return last_tokens

    def split(self, text: str) -> list[str]:
        """Tokenise a text by backtracking from its end. Each unknown character is its own token."""
        last_tokens = self.last_tokens(text)
        tokens = []
        end = len(text) - 1
        while end >= 0:
            tokens.append(token := last_tokens[end] or text[end])
            end -= len(token)
        return tokens[::-1]

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE reproduces both pieces, or just ``right`` if ``left`` is empty."""
        left_steps = self._stages(left)
        right_steps = self._stages(right)
        if not (left and left_steps and right_steps):
            return not left and bool(right_steps)
        left_steps = iter(left_steps)
        right_steps = iter(right_steps)
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _test(self, left: str, right: str) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % REMEMBERED_PAIRS == 0:
            for pair_cache in self._may_follow.values():
                pair_cache.clear()
        is_compatible = self._may_follow[right][left] = self.are_compatible(left, right)
        return is_compatible

    def _merge_alone(self, piece: str) -> list[MergeStep]:
        """Return the merge steps that build a piece, or ``[]`` if BPE yields other pieces."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            best = scores.index(max(scores))
            if scores[best] == _NO_MERGE_SCORE:
                return []
            steps.append((parts[0], parts[-1], scores[best]))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]
