"""Logistic regression with soft labels on sparse binary features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import sigmoid
from parcelyard.sources.scratch import materialize

# Rows with at most this many features are replicated to every training task.
NARROW_ROW_THRESHOLD = 100

_NEWTON_STEPS = 60
_INNER_STEPS = 40
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, with a 1 at each ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    height: int
    width: int

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return ``matrix @ weights``, given one weight per column."""
        return np.bincount(self.rows, weights[self.columns], self.height)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return ``weights @ matrix``, given one weight per row."""
        return np.bincount(self.columns, weights[self.rows], self.width)


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and bias of a logistic regression model."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(features.row_sums(self.weights) + self.bias)


def fit_distributed(
    examples: DataFrame, num_features: int, l2: float, entries_per_task: int
) -> LinearModel:
    """Fit a model on a bounded sample of ``features`` and ``target``, collecting only the weights.

    Duplicate rows are first aggregated into counts. If the wide rows then have more than
    ``entries_per_task`` features in total, they are hash-partitioned into shards. Each task trains
    on one shard, upweighted by the number of shards, plus all narrow rows, and the resulting models
    are averaged. An extra row with no features and target 0 makes the model default to the clean
    class when there is no training signal.
    """
    empty_row = examples.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<int>"), F.lit(0.0)
    )
    examples = materialize(
        examples.select(F.sort_array("features").alias("features"), "target")
        .union(empty_row)
        .groupBy("features", "target")
        .count()
        .withColumn("lot", F.xxhash64("features", "target"))
    )
    nnz = F.size("features")
    (wide_nnz,) = (
        examples.filter(nnz > NARROW_ROW_THRESHOLD)
        .select(F.zeroifnull(F.sum(nnz)))
        .first()
    )
    num_shards = wide_nnz // entries_per_task + 1

    def fit_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lot")
        row_nnz = pc.list_value_length(rows["features"]).to_numpy()
        columns = pc.list_flatten(rows["features"]).to_numpy()
        features = SparseBinaryMatrix(
            np.repeat(np.arange(len(rows)), row_nnz), columns, len(rows), num_features
        )
        sample_weights = rows["count"].to_numpy() * np.where(
            row_nnz > NARROW_ROW_THRESHOLD, num_shards, 1
        )
        model = fit_logistic(features, rows["target"].to_numpy(), l2, sample_weights)
        # Use fixed-point integers (millionths) so the sum does not depend on aggregation order.
        scaled_params = np.round(1e6 * np.append(model.weights, model.bias)).astype(
            np.int64
        )
        return pa.table(
            {"feature": np.arange(num_features + 1), "millionths": scaled_params}
        )

    assigned_shard = F.when(
        nnz > NARROW_ROW_THRESHOLD, F.array(F.pmod("lot", num_shards))
    )
    all_shards = F.sequence(F.lit(0), F.lit(num_shards - 1))
    param_sums = (
        examples.withColumn("share", F.explode(assigned_shard.otherwise(all_shards)))
        .repartition(num_shards, "share")
        .groupBy("share")
        .applyInArrow(fit_shard, "feature long, millionths long")
        .groupBy("feature")
        .agg(F.sum("millionths").alias("millionths"))
        .toArrow()
    )
    params = param_sums.sort_by("feature")["millionths"].to_numpy() / (1e6 * num_shards)
    return LinearModel(params[:-1], float(params[-1]))


def fit_logistic(
    features: SparseBinaryMatrix,
    targets: np.ndarray,
    l2: float,
    sample_weights: np.ndarray | int = 1,
) -> LinearModel:
    """Minimise cross-entropy against targets in [0, 1] using a projected truncated Newton method.

    Rows are weighted by ``sample_weights``. Feature weights are constrained to be non-negative, so
    a feature never lowers the predicted probability.
    """
    lower_bounds = np.append(np.zeros(features.width), -np.inf)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features.row_sums(params) + params[-1]

    def backpropagate(errors: np.ndarray) -> np.ndarray:
        return np.append(
            features.column_sums(sample_weights * errors),
            (sample_weights * errors).sum(),
        )

    def loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        return (
            sample_weights * (np.logaddexp(0, logits) - targets * logits)
        ).sum() + l2 * (params @ params) / 2

    def newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(compute_logits(params))
        neg_gradient = backpropagate(targets - probs) - l2 * params
        is_free = (params > lower_bounds + _TOLERANCE) | (neg_gradient > 0)
        return _solve_conjugate_gradient(
            lambda v: is_free
            * (backpropagate(probs * (1 - probs) * compute_logits(v)) + l2 * v),
            is_free * neg_gradient,
        )

    params = np.zeros(features.width + 1)
    for _ in range(_NEWTON_STEPS):
        step = newton_step(params)
        prev_loss = loss(params)
        while (new_loss := loss(np.maximum(params + step, lower_bounds))) > prev_loss:
            step /= 2
        params = np.maximum(params + step, lower_bounds)
        if prev_loss - new_loss < _TOLERANCE:
            break
    return LinearModel(params[:-1], float(params[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    for _ in range(_INNER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
