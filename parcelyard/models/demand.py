"""Forecast next week's unit sales for each product.

A single product's weekly sales are noisy, but its share of shop sales is stable and the shop total
is strongly seasonal, so the forecast is share times total. The share is a weighted blend of the
trailing month, quarter and year. Each week uses the weights with the lowest backtest error over
the preceding weeks.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.lines import is_pickable
from parcelyard.functions.numbers import total
from parcelyard.functions.times import truncate_to_week
from parcelyard.sources.scratch import checkpoint

TEST_WEEKS = 8
TUNING_WEEKS = 8

# Lookback windows, in weeks, for the shop total and the product shares.
LEVEL_SPAN = 2
SHARE_SPANS = (4, 13, 52)

# All weightings of the spans in 25% steps. Ties go to the first, which favours longer spans.
BLEND_WEIGHT_GRID = [
    mix for mix in product(range(5), repeat=len(SHARE_SPANS)) if sum(mix) == 4
]


def forecast_demand(lines: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Forecast the coming week and backtest the last ``test_weeks`` weeks against actual sales.

    Each forecast uses only sales from before its week.
    """
    history = checkpoint(_build_sales_history(lines, test_weeks + TUNING_WEEKS))
    span_forecasts = _with_span_forecasts(history)
    errors = _compute_blend_errors(span_forecasts)
    target_weeks = sorted(errors)[-test_weeks - 1 :]
    forecast = F.lit(None).cast("double")
    for week in target_weeks:
        blended = _blend_forecasts(_select_best_blend(errors, week))
        forecast = F.when(F.col("week_start") == week, blended).otherwise(forecast)
    return span_forecasts.filter(F.col("week_start").isin(target_weeks)).select(
        "product_id",
        "week_start",
        forecast.alias("forecast_units"),
        F.when(F.col("weeks_back") > 0, F.col("actual")).alias("actual_units"),
        F.col("last_1").alias("previous_units"),
    )


def _build_sales_history(lines: DataFrame, past_weeks: int) -> DataFrame:
    """Compute ``actual`` units and trailing totals per product for recent weeks and next week."""
    weekly_sales = checkpoint(
        lines.filter(is_pickable() & F.col("date_added").isNotNull())
        .groupBy("product_id", truncate_to_week("date_added").alias("sold_in"))
        .agg(F.sum("quantity").alias("units"))
    )
    latest_week = weekly_sales.agg(F.max("sold_in")).scalar()
    lag_weeks = F.datediff("week_start", "sold_in") / 7
    trailing_totals = [
        total(F.when(lag_weeks.between(1, span), F.col("units"))).alias(f"last_{span}")
        for span in (1, LEVEL_SPAN, *SHARE_SPANS)
    ]
    return (
        weekly_sales.repartition("product_id")
        .withColumn("weeks_back", F.explode(F.sequence(F.lit(0), F.lit(past_weeks))))
        .withColumn("week_start", F.date_add(latest_week, 7 - 7 * F.col("weeks_back")))
        .groupBy("product_id", "week_start", "weeks_back")
        .agg(
            total(F.when(lag_weeks == 0, F.col("units"))).alias("actual"),
            F.bool_or(lag_weeks > 0).alias("has_sold"),
            *trailing_totals,
        )
        .filter("has_sold")
    )


def _with_span_forecasts(history: DataFrame) -> DataFrame:
    """Add ``by_<span>``: the product's share over that span times recent mean weekly shop sales."""
    spans = (LEVEL_SPAN, *SHARE_SPANS)
    shop_totals = history.groupBy("week_start").agg(
        *[F.sum(f"last_{span}").alias(f"shop_{span}") for span in spans]
    )
    level = F.col(f"shop_{LEVEL_SPAN}") / LEVEL_SPAN
    # Safe to broadcast: one row per evaluated week, regardless of data volume.
    return history.join(F.broadcast(shop_totals), "week_start").withColumns(
        {
            f"by_{span}": level
            * F.zeroifnull(F.try_divide(f"last_{span}", f"shop_{span}"))
            for span in SHARE_SPANS
        }
    )


def _blend_forecasts(weights: tuple[int, ...]) -> Column:
    return sum(
        F.col(f"by_{span}") * weight for span, weight in zip(SHARE_SPANS, weights)
    ) / sum(weights)


def _compute_blend_errors(span_forecasts: DataFrame) -> dict[date, list[int]]:
    """Compute each blend's absolute error per week, in integer hundredths so sums are exact."""
    errors = [
        F.sum((F.abs(_blend_forecasts(weights) - F.col("actual")) * 100).cast("bigint"))
        for weights in BLEND_WEIGHT_GRID
    ]
    return dict(span_forecasts.groupBy("week_start").agg(F.array(*errors)).collect())


def _select_best_blend(errors: dict[date, list[int]], week: date) -> tuple[int, ...]:
    tuning_start = week - timedelta(weeks=TUNING_WEEKS)
    tuning_errors = [
        week_errors
        for past_week, week_errors in errors.items()
        if tuning_start <= past_week < week
    ]
    return BLEND_WEIGHT_GRID[
        min(
            range(len(BLEND_WEIGHT_GRID)),
            key=lambda i: sum(row[i] for row in tuning_errors),
        )
    ]
