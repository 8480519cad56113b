"""Service level metrics: fulfilment funnel, dispatch lead times and order backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import sum_money
from parcelyard.functions.times import (
    truncate_to_day,
    truncate_to_month,
    seconds_between,
    timestamp_literal,
)
from parcelyard.operators import orders
from parcelyard.operators.ordering import max_before, with_window_measures, sum_before
from parcelyard.operators.summaries import fill_missing_dates
from parcelyard.sources.scratch import checkpoint


def fulfilment_funnel(lines: DataFrame) -> DataFrame:
    """Aggregate orders by month placed and the furthest stage reached by any of their lines."""
    stage = orders.order_stage(orders.furthest_step()).alias("stage")
    monthly_order_count = F.sum("order_count").over(Window.partitionBy("order_month"))
    return (
        lines.groupBy("order_id")
        .agg(orders.placed_at(), stage, *orders.totals())
        .groupBy(truncate_to_month("placed_at").alias("order_month"), "stage")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("order_total").alias("order_value"),
            F.min("placed_at").alias("oldest_placed_at"),
        )
        .withColumn("month_share", F.col("order_count") / monthly_order_count)
    )


def dispatch_lead_times(
    lines: DataFrame, dispatches: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute exact percentiles of order-to-dispatch time in seconds, by month and zone.

    Percentiles come from a cumulative histogram, which avoids the skew of collecting all of the
    domestic zone's orders in one task.
    """
    group_cols = ["order_month", "zone_code"]
    histogram = (
        orders.get_order_placement_times(lines)
        .join(dispatches, "order_id")
        .filter(F.col("dispatched_at") >= F.col("placed_at"))
        .join(zones, "order_id", "left")
        .withColumn("order_month", truncate_to_month("placed_at"))
        .groupBy(
            *group_cols, seconds_between("placed_at", "dispatched_at").alias("seconds")
        )
        .agg(F.count("*").alias("orders"))
    )
    cumulative = with_window_measures(
        histogram, group_cols, ["seconds"], faster=sum_before("orders")
    )
    cumulative = cumulative.withColumn("group", F.struct(*group_cols))
    # Safe to broadcast: one row per month and zone, regardless of the number of orders.
    group_sizes = F.broadcast(
        cumulative.groupBy("group").agg(F.sum("orders").alias("order_count"))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("faster") + F.col("orders")) * 100 >= F.col(
            "order_count"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("seconds")))

    total_seconds = F.sum(
        F.col("seconds").cast("decimal(18,0)") * F.col("orders")
    ).cast("double")
    return (
        cumulative.join(group_sizes, "group")
        .groupBy(*group_cols, "order_count")
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
            (total_seconds / F.col("order_count")).alias("mean_seconds"),
        )
    )


def daily_backlog(
    lines: DataFrame, dispatches: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Count the orders placed, dispatched and still pending for each day since the cutover."""
    entry_day = truncate_to_day("placed_at")
    exit_day = F.when(
        F.col("dispatched_at").isNotNull(),
        F.greatest(entry_day, truncate_to_day("dispatched_at")),
    )
    cohorts = (
        orders.get_order_placement_times(lines)
        .filter(F.col("placed_at") > timestamp_literal(cutover))
        .join(dispatches, "order_id", "left")
        .groupBy(entry_day.alias("entered"), exit_day.alias("left"))
        .count()
    )
    is_entry = F.col("move") == 0
    daily_counts = checkpoint(
        cohorts.select(
            "*", F.posexplode(F.array("entered", "left")).alias("move", "backlog_day")
        )
        .filter(F.col("backlog_day").isNotNull())
        .groupBy("backlog_day")
        .agg(
            F.sum(F.when(is_entry, F.col("count"))).alias("placed_orders"),
            F.sum(F.when(~is_entry, F.col("count"))).alias("dispatched_orders"),
            F.max(F.when(is_entry, F.col("left"))).alias("cleared_on"),
            F.bool_or(F.col("left").isNull()).alias("never_clears"),
        )
    )
    day = F.col("backlog_day")
    last_pending_day = F.when(
        F.col("never_clears"), daily_counts.agg(F.max(day)).scalar()
    ).otherwise(F.date_sub("cleared_on", 1))
    net_change = F.col("placed_orders") - F.col("dispatched_orders")
    calendar = with_window_measures(
        fill_missing_dates(daily_counts, "backlog_day")
        .fillna(0)
        .withColumn("waits_until", last_pending_day),
        [],
        [day],
        carried=sum_before(net_change),
        older_wait_until=max_before("waits_until"),
    )
    # A day's orders are the oldest pending once all earlier ones are dispatched, until they are too.
    oldest_from = F.greatest(day, F.date_add("older_wait_until", 1))
    oldest_pending = calendar.filter(oldest_from <= F.col("waits_until")).select(
        day.alias("oldest_waiting_day"),
        F.explode(F.sequence(oldest_from, "waits_until")).alias("backlog_day"),
    )
    return calendar.join(oldest_pending, "backlog_day", "left").select(
        day,
        "placed_orders",
        "dispatched_orders",
        (F.col("carried") + net_change).alias("backlog"),
        "oldest_waiting_day",
    )
