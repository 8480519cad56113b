"""Best-fit decreasing bin packing with limits on tokens, documents and attention cost.

The two bin selection heuristics follow Panigrahy et al., "Heuristics for vector bin packing" (2011).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask


@dataclass(frozen=True)
class PackingConstraints:
    """Capacity limits for a packed sequence and the heuristic for choosing among feasible bins.

    An item of n tokens uses n tokens, one document and an attention cost of n squared. If unset,
    the document and attention limits default to the most that the token limit allows. Each resource
    is normalized by its capacity, and an item goes to the bin that minimizes ``measure``: the
    weighted ``"norm"`` of the residual capacity after placement, or the weighted ``"dot"`` product
    of that residual with the item's demand.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    measure: Literal["dot", "norm"] = "dot"

    def __post_init__(self) -> None:
        if (
            self.capacity.min() < 1
            or min(self.weights) < 0
            or self.measure not in ("dot", "norm")
        ):
            raise ValueError(f"no packing can follow {self}")

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention limits as a vector."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum length, in tokens, of an item that fits in an empty sequence."""
        return min(self.tokens, int(np.sqrt(self.capacity[2])))

    def misfit(self, demand: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Score ``demand`` against each column of residual capacities. Lower is a tighter fit."""
        scaled_demand = (demand / self.capacity)[:, None]
        remaining = residuals / self.capacity[:, None] - scaled_demand
        terms = remaining * (scaled_demand if self.measure == "dot" else remaining)
        return (np.array(self.weights)[:, None] * terms).sum(axis=0)


def pack_best_fit(
    lengths: np.ndarray, constraints: PackingConstraints
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Ties go to earlier items and earlier bins.

    The best bin for an item remains the best for further items of the same length until it is
    full, so all items of one length are placed in a single step.
    """
    if (
        len(lengths)
        and not 1 <= lengths.min() <= lengths.max() <= constraints.longest_piece
    ):
        raise ValueError(f"pieces must have 1 to {constraints.longest_piece} tokens")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    residuals = np.repeat(constraints.capacity[:, None], len(lengths), axis=1)
    num_open_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(lengths[order])), len(order)]
    ):
        items = order[start:end]
        length = int(lengths[items[0]])
        demand = np.array([length, 1, length**2])

        candidate_bins = np.flatnonzero(residuals[0, :num_open_bins] >= length)
        ranked_bins = candidate_bins[
            np.argsort(
                constraints.misfit(demand, residuals[:, candidate_bins]), kind="stable"
            )
        ]
        target_bins = np.concatenate(
            [ranked_bins, num_open_bins + np.arange(len(items))]
        )
        free_slots = (residuals[:, target_bins] // demand[:, None]).min(axis=0)
        item_counts = np.diff(np.minimum(sizes_to_offsets(free_slots), len(items)))
        target_bins = target_bins[item_counts > 0]
        item_counts = item_counts[item_counts > 0]

        bins[items] = np.repeat(target_bins, item_counts)
        rank_in_bin = concat_ranges(np.zeros_like(item_counts), item_counts)
        offsets[items] = (
            constraints.tokens - residuals[0, bins[items]] + length * rank_in_bin
        )
        residuals[:, target_bins] -= demand[:, None] * item_counts
        num_open_bins = max(num_open_bins, target_bins.max() + 1)
    return bins, offsets
