"""Word shingle sets: hashed for candidate generation and exact for verification.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
width yields a single shingle containing all its words, and a text with no words yields none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from parcelyard.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from parcelyard.llm.words import TokenizedTexts

SKETCH_LONGS = 16


class ShingleSets:
    """The distinct shingle hashes of each text, concatenated in input order in ``hashes``."""

    def __init__(self, texts: list[bytes], width: int):
        words = TokenizedTexts(texts, lower=True)
        word_hashes = words.hashes()
        starts = words.first[:-1]
        n_windows = np.maximum(words.counts - width + 1, 0)
        shingle_counts = np.maximum(n_windows, words.counts > 0)
        offsets = sizes_to_offsets(shingle_counts)

        hashes = np.empty(offsets[-1], np.uint64)
        windows = window_hashes(word_hashes, width)
        hashes[concat_ranges(offsets[:-1], n_windows)] = windows[
            concat_ranges(starts, n_windows)
        ]
        for n_words in range(1, width):
            short_indices = np.flatnonzero(words.counts == n_words)
            short_word_hashes = word_hashes[
                starts[short_indices, None] + np.arange(n_words)
            ]
            hashes[offsets[short_indices]] = window_hashes(short_word_hashes, n_words)[
                :, 0
            ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()

        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        is_first = run_start_mask(hashes, text_indices)
        self.hashes = hashes[is_first]
        self.owners = text_indices[is_first]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def sketches(self) -> np.ndarray:
        """Return a parity sketch for each set, in which every shingle toggles one bit.

        The Hamming distance between two sketches is a lower bound on the size of the symmetric
        difference of their sets.
        """
        n_bits = 64 * SKETCH_LONGS
        flip_counts = np.zeros(len(self.sizes) * n_bits, np.uint8)
        bit_indices = self.owners * n_bits + (self.hashes % np.uint64(n_bits)).astype(
            np.int64
        )
        np.add.at(flip_counts, bit_indices, np.uint8(1))
        return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, SKETCH_LONGS)


def get_exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles of a text, which must contain at least one word."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}
