"""Signature generation for a partition-based set similarity join.

Sets are grouped into bands by size, and each band partitions the shingle space into segments, with
more segments for larger bands. Two similar sets differ in few shingles, so given enough segments,
their subsets in at least one segment must be equal or one deletion apart. See Deng, Li, Wen and
Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelyard.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from parcelyard.llm.shingles import ShingleSets

# Maximum set size for each band. The last bound exceeds the size of any text Spark can store.
BAND_UPPER_BOUNDS = (8 * 1.5 ** np.arange(50)).astype(np.int64)


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria: the Jaccard threshold (``percent``) and words per shingle (``width``)."""

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if self.percent not in range(1, 101) or self.width < 1:
            raise ValueError(
                "percent must be a whole number from 1 to 100, and width at least 1"
            )

    def tolerance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two matching sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return the segment count for a band: enough for its largest set, plus a margin."""
        max_size = BAND_UPPER_BOUNDS[band]
        return self.tolerance(max_size, self.largest_partner(max_size)) * 11 // 10 + 2


class BandAssignments:
    """Assignments of sets to size bands, stored as parallel arrays.

    A pair is compared in the band of its smaller set. Each set is therefore assigned to the primary
    band for its own size (``at_home``) and to every lower band covering sizes it could match.
    """

    def __init__(self, sizes: np.ndarray, similarity: SimilaritySettings):
        primary_band = np.searchsorted(BAND_UPPER_BOUNDS, sizes)
        lowest_band = np.searchsorted(
            similarity.largest_partner(BAND_UPPER_BOUNDS), sizes
        )
        self.counts = np.where(sizes > 0, primary_band - lowest_band + 1, 0)
        self.owners = np.repeat(np.arange(len(sizes)), self.counts)
        self.bands = concat_ranges(lowest_band, self.counts)
        self.at_home = self.bands == primary_band[self.owners]
        size = sizes[self.owners]
        max_match_size = np.where(
            self.at_home,
            similarity.largest_partner(size),
            BAND_UPPER_BOUNDS[self.bands],
        )
        self.tolerances = similarity.tolerance(size, max_match_size)


class Segments:
    """Shingle sets partitioned into segments, for each pair in ``set_indices`` and ``bands``.

    Each segment has a ``placement`` (the index of its set and band pair), a ``number`` within the
    band, and a ``key`` identifying its subset. Keys are additive over the subset's hashes, so
    deleting a shingle only requires subtracting its hash.
    """

    def __init__(
        self,
        sets: ShingleSets,
        set_indices: np.ndarray,
        bands: np.ndarray,
        similarity: SimilaritySettings,
    ):
        counts = similarity.segments(bands)
        sizes = sets.sizes[set_indices]
        self.placement = np.repeat(np.arange(len(set_indices)), counts)
        self.number = concat_ranges(np.zeros_like(counts), counts)
        self.key = mix64(bands[self.placement] << 40 | self.number)

        self._hashes = sets.hashes[
            concat_ranges(sizes_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        high_bits = (self._hashes >> np.uint64(34)).astype(np.int64)
        self._segment_of = np.repeat(sizes_to_offsets(counts)[:-1], sizes)
        self._segment_of += high_bits * np.repeat(counts, sizes) >> 30
        np.add.at(self.key, self._segment_of, self._hashes)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and that segment's key with the shingle removed."""
        return self._segment_of, self.key[self._segment_of] - self._hashes
