"""Labeling functions (lexicons and regex patterns) that either vote a text toxic or abstain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.terms import Terms, encode_word_terms

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic imbecile cretin dimwit stupid dumb",
    "mockery": "loser losers clown clowns buffoon jerk jerks creep freak coward",
    "contempt": "pathetic worthless disgusting despicable repulsive revolting vile",
    "dehumanising": "scum scumbag trash filth vermin subhuman lowlife",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch wanker",
}

# Patterns that often indicate abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou( are|'re)? (such |just )?(an? )?(fool|liar|joke|disgrace|waste)\b",
    "threat": r"(?i)\b(i will|i'll|gonna|going to) (kill|hurt|beat|strangle) you\b",
    "death_wish": r"(?i)\b(kill yourself|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"(?i)\b(shut up|go to hell|screw you|i hate you|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{4}!!",
}


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Named labeling functions. A lexicon fires on any of its terms, a pattern on any match."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of_words(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> LabelingFunctionSet:
        """Build a labeling function set from lexicons given as space-separated words."""
        return cls(
            {
                name: encode_word_terms(words.split())
                for name, words in lexicons.items()
            },
            patterns,
        )

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def vocabulary(self) -> np.ndarray:
        """The distinct terms across all lexicons."""
        return np.unique(
            np.concatenate([np.zeros(0, np.uint64), *self.lexicons.values()])
        )

    def votes(self, terms: Terms) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per labeling function."""
        vocabulary = self.vocabulary
        term_matrix = terms.among(vocabulary)
        lexicon_votes = [
            term_matrix.row_sums(np.isin(vocabulary, lexicon)) > 0
            for lexicon in self.lexicons.values()
        ]
        return np.column_stack([*lexicon_votes, *self.pattern_votes(terms.texts)])

    def pattern_votes(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return a boolean mask of the matching texts for each pattern."""
        text_array = pa.array(texts, pa.large_binary())
        return [
            pc.match_substring_regex(text_array, pattern).to_numpy(zero_copy_only=False)
            for pattern in self.patterns.values()
        ]
