"""Estimate each product's weight from its dimensions, price and category.

Weight is a power of size times a density, so the model is log-linear with a per-category offset.
Products are hashed into folds by ID, and each gets an out-of-fold estimate. A single pass
aggregates the regression moments per fold, which is sufficient to fit every fold's model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import deterministic_sum, to_grams
from parcelyard.functions.text import empty_if_null
from parcelyard.sources.scratch import checkpoint

FIELDS = ("weight", "width", "height", "depth", "price", "category_id")
NUM_FOLDS = 5
RIDGE_PENALTY = 0.1

# Shrinks each category's offset towards 0, as if it had this many extra zero-residual products.
OFFSET_PRIOR = 5

# Estimates are clamped to the range of weights that the catalogue can store.
GRAMS_RANGE = (1.0, 1e12)


def estimate_weights(products: DataFrame) -> DataFrame:
    """Return each product's ``known_grams``, if any, and an out-of-fold weight estimate."""
    grams = F.when(F.col("weight") > 0, to_grams("weight"))
    features = _build_features()
    featurized = checkpoint(
        products.select(
            "product_id",
            grams.alias("known_grams"),
            F.log(grams).alias("label"),
            empty_if_null("category").alias("category"),
            F.pmod(F.xxhash64("product_id"), NUM_FOLDS).cast("int").alias("fold"),
            F.array(*features).alias("features"),
        )
    )
    train_df = featurized.filter(F.col("label").isNotNull())
    moments = _compute_fold_moments(train_df, len(features))
    total_moments = moments.sum(axis=0)
    models = [
        _solve_ridge(np.delete(moments, fold, axis=0).sum(axis=0))
        for fold in range(NUM_FOLDS)
    ]

    log_grams = F.coalesce(
        _predict_log_weight(models) + F.zeroifnull("offset"),
        _leave_one_out_mean(count=total_moments[0, 0], label_sum=total_moments[0, -1]),
    )
    min_grams, max_grams = map(F.lit, GRAMS_RANGE)
    estimate = F.round(F.least(F.greatest(F.exp("log_grams"), min_grams), max_grams), 1)
    # Safe to broadcast: one row per category and fold, and the number of categories is bounded.
    offsets = F.broadcast(_compute_category_offsets(train_df, models))
    return (
        featurized.join(offsets, ["category", "fold"], "left")
        .withColumn("log_grams", log_grams)
        .withColumn("estimated_grams", F.when(F.col("log_grams").isNotNull(), estimate))
        .select("product_id", "known_grams", "estimated_grams")
    )


def _build_features() -> list[Column]:
    """Build the intercept, mean log dimension, log price and missing-value indicator features."""
    log_dims = [F.log(dim) for dim in ("width", "height", "depth")]
    num_dims = sum(dim.isNotNull().cast("int") for dim in log_dims)
    log_size = F.try_divide(sum(map(F.zeroifnull, log_dims)), num_dims)
    log_price = F.log("price")
    fallback_log_price = F.when(log_size.isNull(), log_price)
    null_flags = [
        value.isNull().cast("double")
        for value in (*log_dims, log_size, log_price, fallback_log_price)
    ]
    return [
        F.lit(1.0),
        *map(F.zeroifnull, (log_size, log_price, fallback_log_price)),
        *null_flags,
    ]


def _compute_fold_moments(train_df: DataFrame, num_features: int) -> np.ndarray:
    """Compute each fold's Gram matrix (sums of pairwise products) of the features and label."""
    terms = [*[F.col("features")[i] for i in range(num_features)], F.col("label")]
    row_idx, col_idx = np.triu_indices(len(terms))
    sums = F.array(
        *[deterministic_sum(terms[i] * terms[j]) for i, j in zip(row_idx, col_idx)]
    )
    moments = np.zeros((NUM_FOLDS, len(terms), len(terms)))
    for fold, values in train_df.groupBy("fold").agg(sums).collect():
        moments[fold, row_idx, col_idx] = moments[fold, col_idx, row_idx] = values
    return moments


def _solve_ridge(moments: np.ndarray) -> list[float] | None:
    """Return ridge coefficients (intercept unpenalized), or ``None`` without training rows."""
    if not moments[0, 0]:
        return None
    penalty = RIDGE_PENALTY * np.diag([0, *[1] * (len(moments) - 2)])
    return np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, -1]).tolist()


def _predict_log_weight(models: list[list[float] | None]) -> Column:
    """Predict log weight using the model for the row's ``fold``."""
    prediction = F.lit(None).cast("double")
    for fold, model in enumerate(models):
        if model:
            fold_prediction = sum(
                F.col("features")[i] * coef for i, coef in enumerate(model)
            )
            prediction = F.when(F.col("fold") == fold, fold_prediction).otherwise(
                prediction
            )
    return prediction


def _compute_category_offsets(
    train_df: DataFrame, models: list[list[float] | None]
) -> DataFrame:
    """Compute the smoothed mean training residual of each fold's model per category."""
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    offset = deterministic_sum(F.col("label") - _predict_log_weight(models)) / (
        F.count("*") + OFFSET_PRIOR
    )
    return (
        train_df.withColumn("fold", F.explode(other_folds))
        .groupBy("category", "fold")
        .agg(offset.alias("offset"))
    )


def _leave_one_out_mean(count: float, label_sum: float) -> Column:
    """The mean log weight of all other products, for when a single fold holds every known one."""
    other_count = float(count) - F.col("label").isNotNull().cast("int")
    return F.try_divide(float(label_sum) - F.zeroifnull("label"), other_count)
