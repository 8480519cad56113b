"""Detect stock movements that are anomalous for their SKU.

The stock change not explained by dispatches is usually zero, occasionally a delivery, and
sometimes a small loss. Two leave-one-out baselines are therefore estimated per SKU: the typical
loss between snapshots and the typical delivery size. Because each SKU has few snapshots, both are
smoothed towards the warehouse-wide mean. A movement's score is its magnitude relative to the
baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.operators.ordering import numbered
from parcelyard.sources.scratch import checkpoint

MIN_SCORE = 3.0

# Weight of the warehouse-wide mean, as an equivalent number of the SKU's own observations.
PRIOR_WEIGHT = 2

# Any stock count may be off by this many units, so the expected movement is never zero.
COUNTING_ERROR = 1

# A movement counts as reversed if the next one cancels it to within this fraction.
REVERSAL_TOLERANCE = 0.2


def detect_anomalies(movements: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return anomalous movements, ranked by ``anomaly_rank`` with losses and miscounts first.

    A ``miscount`` is reversed by the next snapshot, which is not itself reported. A ``loss`` is an
    unreversed decrease, and an ``unusual_delivery`` is an unreversed increase.
    """
    sku_window = Window.partitionBy("sku").orderBy("snapshot_at")
    change = F.col("unexplained")
    magnitude = F.abs("unexplained")
    is_reversed = (
        F.abs(change + F.lead(change).over(sku_window))
        <= magnitude * REVERSAL_TOLERANCE
    )
    flagged = checkpoint(
        movements.withColumn("is_undone", (change != 0) & is_reversed.eqNullSafe(True))
        .withColumn("is_correction", F.lag("is_undone", default=False).over(sku_window))
        .filter(~F.col("is_correction"))
        .withColumn("is_gain", change > 0)
    )
    # Safe to broadcast: one row for gains and one for all other movements.
    global_means = flagged.groupBy("is_gain").agg(
        (F.sum(magnitude) / F.count("*")).alias("usual_overall")
    )
    kind = (
        F.when(F.col("is_undone"), "miscount")
        .when(F.col("is_gain"), "unusual_delivery")
        .otherwise("loss")
    )
    anomalies = (
        flagged.join(F.broadcast(global_means), "is_gain")
        .withColumn("usual_units", _smoothed_mean_size(magnitude))
        .select(
            "sku",
            "snapshot_at",
            kind.alias("kind"),
            "stock_level",
            "dispatched_units",
            "unexplained",
            "usual_units",
            (magnitude / (F.col("usual_units") + COUNTING_ERROR)).alias("score"),
        )
        .filter(F.col("score") >= min_score)
    )
    rank_order = [
        F.col("kind") == "unusual_delivery",
        F.desc("score"),
        "sku",
        "snapshot_at",
    ]
    return numbered(anomalies, rank_order, "anomaly_rank")


def _smoothed_mean_size(magnitude: Column) -> Column:
    """Return the leave-one-out mean per SKU and ``is_gain``, smoothed towards the global mean."""
    window = Window.partitionBy("sku", "is_gain")
    smoothed_sum = (
        F.sum(magnitude).over(window)
        - magnitude
        + F.col("usual_overall") * PRIOR_WEIGHT
    )
    return smoothed_sum / (F.count("*").over(window) - 1 + PRIOR_WEIGHT)
