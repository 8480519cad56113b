"""NumPy helpers for vectorized text processing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes along the last axis."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    windows = hashes[..., :num_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[..., offset : offset + num_windows]
    return mix64(windows)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
