"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with second-order gains (Chen and Guestrin, "XGBoost", KDD 2016). A
split on a constrained feature must keep its two child values in order. Their midpoint propagates as
a bound to all descendant leaves, so monotonicity holds for each tree and hence for the ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from parcelyard.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree growth and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves to ``child[node]`` if its ``feature[node]`` is at most ``threshold[node]``, and
    to ``child[node] + 1`` otherwise. A leaf has an infinite threshold and is its own child.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, traversing all trees level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit boosted trees to 0/1 labels. With no training rows, the model predicts 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 increasing, -1 decreasing, 0 none.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(directions), settings)
    margins = np.full(len(features), base_margin)
    for _ in range(settings.trees):
        probabilities = sigmoid(margins)
        margins += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    feature, threshold, child, value = map(np.array, zip(*builder.nodes))
    return Forest(
        base_margin,
        settings.depth,
        np.array(builder.roots),
        feature,
        threshold,
        child,
        value,
    )


@dataclass(frozen=True)
class _Split:
    feature: int
    bin: int
    midpoint: float


class _TreeBuilder:
    """Builds trees into a shared list of (feature, threshold, child, value) nodes."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingSettings
    ):
        self.settings = settings
        self.directions = directions
        self.cuts = [
            _compute_bin_thresholds(column, settings.bins) for column in features.T
        ]
        self.bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.cuts, features.T)]
        )
        self.roots: list[int] = []
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each training row."""
        values = np.zeros(len(gradients))
        self.roots.append(self._reserve(1))
        stack = [(self.roots[-1], np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        while stack:
            node, row_indices, depth, bounds = stack.pop()
            node_stats = gradients[row_indices], hessians[row_indices]
            split = (
                self._best_split(row_indices, *node_stats, bounds)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                step = self._step(node_stats[0].sum(), node_stats[1].sum(), bounds)
                values[row_indices] = value = self.settings.learning_rate * step
                self.nodes[node] = (0, np.inf, node, value)
                continue
            child = self._reserve(2)
            self.nodes[node] = (
                split.feature,
                self.cuts[split.feature][split.bin],
                child,
                0.0,
            )
            child_bounds = [(bounds[0], split.midpoint), (split.midpoint, bounds[1])]
            direction = self.directions[split.feature]
            left_bounds, right_bounds = (
                child_bounds[::direction] if direction else (bounds, bounds)
            )
            goes_left = self.bins[split.feature, row_indices] <= split.bin
            stack.append((child, row_indices[goes_left], depth + 1, left_bounds))
            stack.append((child + 1, row_indices[~goes_left], depth + 1, right_bounds))
        return values

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _step(self, gradient, hessian, bounds: tuple[float, float]):
        return np.clip(-gradient / (hessian + self.settings.l2), *bounds)

    def _gain(self, gradient, hessian, bounds: tuple[float, float]):
        step = self._step(gradient, hessian, bounds)
        return -step * (gradient + 0.5 * (hessian + self.settings.l2) * step)

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> _Split | None:
        bins = self.bins[:, row_indices]
        histograms = [
            [
                np.bincount(feature_bins, values, self.settings.bins)
                for feature_bins in bins
            ]
            for values in (gradients, hessians)
        ]
        left = np.cumsum(histograms, axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        steps = self._step(*left, bounds), self._step(*right, bounds)
        gains = (
            self._gain(*left, bounds)
            + self._gain(*right, bounds)
            - self._gain(*parent, bounds)
        )
        gains[np.minimum(left[1], right[1]) <= self.settings.min_leaf_weight] = 0
        gains[self.directions[:, None] * (steps[1] - steps[0]) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-6:
            return None
        return _Split(int(best[0]), int(best[1]), (steps[0][best] + steps[1][best]) / 2)


def _compute_bin_thresholds(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` thresholds, each midway between adjacent distinct values.

    Half are placed at quantiles and the rest in the widest gaps, where classes tend to separate.
    """
    values, counts = np.unique(column, return_counts=True)
    quantile_ranks = np.linspace(0, len(column), num_bins // 2, endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts), quantile_ranks)
    gap_indices = np.argsort(-np.diff(values), kind="stable")[: num_bins // 2]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1], gap_indices
    )
    return (values[lower_indices] + values[lower_indices + 1]) / 2
