"""Predict an order's dispatch lead time from features available when it is placed.

Lead times are long-tailed, so the model is a ridge regression on log lead time. It predicts the
typical time rather than the mean, which a few heavily delayed orders would inflate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.lines import is_goods, is_pickable
from parcelyard.functions.numbers import total
from parcelyard.functions.text import empty_if_null
from parcelyard.functions.times import truncate_to_day, timestamp_literal
from parcelyard.operators.line_details import attach_products
from parcelyard.operators.orders import placed_at
from parcelyard.sources.scratch import checkpoint

TRAIN_BEFORE = datetime(2017, 10, 1)

FEATURES = [
    "weekday",
    "hour",
    "shift",
    "zone",
    "has_pre_order",
    "log_lines",
    "log_units",
]
NUM_HASH_FEATURES = 512
RIDGE_PENALTY = 0.01


def predict_dispatch_hours(
    lines: DataFrame,
    dispatches: DataFrame,
    zones: DataFrame,
    entry_fields: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on dispatches before ``train_before`` and predict all orders placed from then on.

    The output also includes the actual lead time, if known, and the training mean as a baseline.
    """
    lead_time = (F.col("dispatched_at") - F.col("placed_at")).cast("decimal(20,6)")
    orders = checkpoint(
        _build_order_features(lines, zones, entry_fields)
        .join(dispatches, "order_id", "left")
        .withColumn("seconds", F.when(lead_time >= 0, lead_time))
        .withColumn("actual_hours", F.col("seconds").cast("double") / 3600)
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    orders = hasher.transform(orders).withColumn("label", F.log1p("actual_hours"))
    cutoff = timestamp_literal(train_before)
    train_df = orders.filter(
        F.col("seconds").isNotNull() & (F.col("dispatched_at") < cutoff)
    )
    test_df = orders.filter(F.col("placed_at") >= cutoff)

    mean_seconds, max_hours = train_df.agg(
        F.avg("seconds"), F.max("actual_hours")
    ).first()
    predicted = baseline = F.lit(None).cast("double")
    if mean_seconds is not None:
        test_df = (
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
        clamped_hours = F.least(
            F.greatest(F.expm1("prediction"), F.lit(0)), F.lit(max_hours)
        )
        predicted = F.round(clamped_hours, 2)
        baseline = F.lit(float(mean_seconds) / 3600)
    return test_df.select(
        "order_id",
        predicted.alias("predicted_hours"),
        "actual_hours",
        baseline.alias("baseline_hours"),
    )


def _build_order_features(
    lines: DataFrame, zones: DataFrame, entry_fields: DataFrame
) -> DataFrame:
    weekday = F.weekday(truncate_to_day("placed_at"))
    hour = F.hour("placed_at")
    return (
        attach_products(lines, entry_fields, "is_pre_order")
        .groupBy("order_id")
        .agg(
            placed_at(),
            F.bool_or(F.col("is_pre_order").eqNullSafe("yes")).alias("has_pre_order"),
            F.log1p(F.count_if(is_goods())).alias("log_lines"),
            F.log1p(total(F.when(is_pickable(), F.col("quantity")))).alias("log_units"),
        )
        .join(zones, "order_id", "left")
        .withColumns(
            {
                "weekday": weekday.cast("string"),
                "hour": hour.cast("string"),
                "shift": (weekday * 4 + F.floor(hour / 6)).cast("string"),
                "zone": empty_if_null("zone_code"),
            }
        )
    )
