"""Minimiser-based suffix sampling and duplicate window detection over sorted suffixes.

A window is a word n-gram of the minimum repeat length. Its anchor is the position of its minimiser:
the seed (a shorter n-gram) with the smallest hash (Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004). The anchor depends only on the window's words, so equal
windows have the same anchor offset and the suffixes at the anchors suffice to find every repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from parcelyard.llm.words import TokenizedTexts

_POSITION_MASK = np.uint64((1 << 31) - 1)
_HASH_BYTES = 8


@dataclass(frozen=True)
class WindowSettings:
    """Settings for windows of ``words`` words: two fifths form the seed, the rest its context."""

    words: int

    @property
    def seed(self) -> int:
        """The seed length in words."""
        return max(1, 2 * self.words // 5)

    @property
    def context(self) -> int:
        """The total number of words before and after the seed in a window."""
        return self.words - self.seed

    def anchors(self, words: TokenizedTexts) -> dict[str, np.ndarray]:
        """Return each anchor's ``text`` index, ``position`` in that text and ``seed`` hash.

        ``before`` and ``after`` give the number of words that the anchor's windows cover on each
        side of the seed.
        """
        seed_hashes = window_hashes(words.hashes(), self.seed)
        sort_keys = (seed_hashes & ~_POSITION_MASK) | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - self.words + 1, 0)
        )
        minimisers = (
            _sliding_minimum(sort_keys, self.context + 1)[starts] & _POSITION_MASK
        ).astype(np.int64)
        is_first = run_start_mask(minimisers)
        anchors = minimisers[is_first]
        text_indices = np.searchsorted(words.first, anchors, side="right") - 1
        return {
            "text": text_indices,
            "position": anchors - words.first[text_indices],
            "seed": seed_hashes[anchors].view(np.int64),
            "before": anchors - starts[is_first],
            "after": starts[np.roll(is_first, -1)] + self.context - anchors,
        }

    def contexts(
        self,
        words: TokenizedTexts,
        anchors: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ) -> dict[str, pa.Array]:
        """Return the packed word hashes ``left`` and ``right`` of each seed, nearest word first."""
        hashes = words.hashes()
        return {
            "left": _pack_hashes(hashes[-concat_ranges(1 - anchors, before)], before),
            "right": _pack_hashes(
                hashes[concat_ranges(anchors + self.seed, after)], after
            ),
        }


class SortedSuffixes:
    """Complete buckets of suffixes, sorted by ``seed``, ``part`` and ``right`` context."""

    def __init__(self, batch: pa.RecordBatch, settings: WindowSettings):
        self._context = settings.context
        self._seeds = batch["seed"].to_numpy()
        is_bucket_start = run_start_mask(self._seeds, batch["part"].to_numpy())
        self._right, self._after = _unpack_hashes(batch["right"], settings.context)
        self._left, self._before = _unpack_hashes(batch["left"], settings.context)
        self._shared_right = _compute_lcp_array(self._right, is_bucket_start)
        # The longest left match is only guaranteed to be adjacent after sorting by left context.
        left_keys = pa.table(
            {"bucket": np.cumsum(is_bucket_start), "left": batch["left"]}
        )
        order = pc.sort_indices(
            left_keys, [("bucket", "ascending"), ("left", "ascending")]
        )
        self._shared_left = _compute_lcp_array(
            self._left[order.to_numpy()], is_bucket_start
        )
        self._place_backwards = np.argsort(order.to_numpy())

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Iterate over every left/right split that extends the seeds to a full window.

        Yields the left context length, the indices of the suffixes that have such a window, and a
        group id for each of them. Equal windows share a group id.
        """
        for n_left in range(self._context + 1):
            n_right = self._context - n_left
            suffixes = np.flatnonzero(
                (self._before >= n_left) & (self._after >= n_right)
            )
            right_groups = np.cumsum(self._shared_right < n_right)[suffixes]
            left_groups = np.cumsum(self._shared_left < n_left)[
                self._place_backwards[suffixes]
            ]
            yield n_left, suffixes, pd.factorize(right_groups << 32 | left_groups)[0]

    def window_hashes(self, suffixes: np.ndarray, n_left: int) -> np.ndarray:
        """For each suffix, hash the window that starts ``n_left`` words before its seed."""
        parts = [
            self._left[suffixes, :n_left],
            self._seeds[suffixes, None].view(np.uint64),
            self._right[suffixes, : self._context - n_left],
        ]
        return window_hashes(np.hstack(parts), self._context + 1)[:, 0].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _pack_hashes(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * _HASH_BYTES),
        pa.py_buffer(hashes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _unpack_hashes(contexts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts as a zero-padded matrix of hashes, along with their lengths."""
    sizes = pc.binary_length(contexts).to_numpy() // _HASH_BYTES
    padded = np.zeros((len(contexts), width), np.uint64)
    hashes = np.frombuffer(b"".join(contexts.to_pylist()), np.uint64)
    padded[np.arange(width) < sizes[:, None]] = hashes
    return padded, sizes


def _compute_lcp_array(rows: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or -1 at a bucket start."""
    lcp = np.logical_and.accumulate(rows == np.roll(rows, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(is_bucket_start, -1, lcp)
