"""Stock history derived from the series of warehouse snapshots.

The feed is first deduplicated to one level per SKU and snapshot. Each SKU's window partition then
has one row per nightly snapshot, however often that SKU was counted, so plain window functions
are safe from skew here.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelyard.operators import feeds
from parcelyard.operators.joins import lookup, materialize_with_stats
from parcelyard.operators.line_details import sum_by_sku, with_line_sku
from parcelyard.operators.ordering import (
    as_of_join,
    with_window_measures,
    next_value,
    count_before,
)
from parcelyard.operators.orders import filter_merchandise_lines
from parcelyard.operators.stock import read_stock_feed
from parcelyard.sources.scratch import materialize


def _sku_history_window() -> WindowSpec:
    return Window.partitionBy("sku").orderBy("snapshot_at")


def get_snapshot_levels(feed_lines: DataFrame) -> DataFrame:
    """Return the latest ``stock_level`` per SKU and snapshot, dropping null levels."""
    return (
        read_stock_feed(feed_lines)
        .groupBy("sku", F.col("received_at").alias("snapshot_at"))
        .agg(F.max_by("warehouse_stock", feeds.arrival_order()).alias("stock_level"))
        .filter(F.col("stock_level").isNotNull())
    )


def build_snapshot_calendar(feed_lines: DataFrame) -> DataFrame:
    """Return each snapshot time with its chronological ``snapshot_no`` and ``next_at`` time."""
    snapshot_times = feed_lines.select(
        F.col("received_at").alias("snapshot_at")
    ).distinct()
    measures = {"snapshot_no": count_before(), "next_at": next_value("snapshot_at")}
    return materialize(
        with_window_measures(snapshot_times, [], ["snapshot_at"], **measures)
    )


def stockout_spells(feed_lines: DataFrame) -> DataFrame:
    """Find each SKU's runs of consecutive out-of-stock snapshots and when it was restocked."""
    snapshot_no = F.col("snapshot_no")
    next_reading = F.lead(F.struct("snapshot_no", "snapshot_at", "stock_level")).over(
        _sku_history_window()
    )
    is_restocked = (next_reading["snapshot_no"] == snapshot_no + 1) & (
        next_reading["stock_level"] > 0
    )
    return (
        get_snapshot_levels(feed_lines)
        .join(build_snapshot_calendar(feed_lines), "snapshot_at")
        .withColumn("restocked_at", F.when(is_restocked, next_reading["snapshot_at"]))
        .filter(F.col("stock_level") <= 0)
        .withColumn("spell", snapshot_no - F.row_number().over(_sku_history_window()))
        .groupBy("sku", "spell")
        .agg(
            F.min("snapshot_at").alias("first_out_at"),
            F.max("snapshot_at").alias("last_out_at"),
            F.count("*").alias("snapshot_count"),
            F.min("stock_level").alias("lowest_level"),
            F.max("restocked_at").alias("restocked_at"),
        )
        .drop("spell")
    )


def stock_movements(
    feed_lines: DataFrame,
    dispatches: DataFrame,
    order_lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Compute the level change and units dispatched between consecutive readings of each SKU.

    ``unexplained`` is the change not accounted for by dispatches: a delivery if positive and a
    loss if negative.
    """
    # Attribute each dispatch to the snapshot following the last one strictly before it.
    as_of_time = F.col("dispatched_at") - timedelta(microseconds=1)
    events = dispatches.withColumns({"feed": F.lit(0), "just_before": as_of_time})
    calendar = build_snapshot_calendar(feed_lines).withColumn("feed", F.lit(0))
    order_snapshots = (
        as_of_join(events, calendar, "feed", "just_before", "snapshot_at")
        .select("order_id", F.col("next_at").alias("snapshot_at"))
        .dropna()
    )
    dispatched_lines = lookup(
        order_lines, materialize_with_stats(order_snapshots), "order_id", "inner"
    )
    outflows = sum_by_sku(
        dispatched_lines, entry_fields, variants, ["snapshot_at"], units="quantity"
    )
    # The running total carries dispatched units across snapshots with no reading for the SKU.
    readings = (
        get_snapshot_levels(feed_lines)
        .unionByName(outflows, allowMissingColumns=True)
        .withColumn("gone", F.zeroifnull(F.sum("units").over(_sku_history_window())))
        .filter(F.col("stock_level").isNotNull())
    )

    previous_reading = F.lag(F.struct("snapshot_at", "stock_level", "gone")).over(
        _sku_history_window()
    )
    return (
        readings.select(
            "sku",
            "snapshot_at",
            previous_reading["snapshot_at"].alias("previous_at"),
            "stock_level",
            (F.col("stock_level") - previous_reading["stock_level"]).alias(
                "level_change"
            ),
            (F.col("gone") - previous_reading["gone"]).alias("dispatched_units"),
        )
        .filter(F.col("previous_at").isNotNull())
        .withColumn("unexplained", F.col("level_change") + F.col("dispatched_units"))
    )


def stock_at_order_time(
    feed_lines: DataFrame,
    order_lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Join merchandise lines to the stock level as of ``date_added`` and flag oversold lines."""
    since_first_snapshot = order_lines.filter(
        F.col("date_added") >= feeds.first_received(feed_lines)
    )
    sku_lines = with_line_sku(
        filter_merchandise_lines(since_first_snapshot), entry_fields, variants
    ).select("line_id", "order_id", "sku", "quantity", "date_added")
    is_oversold = F.zeroifnull("quantity") > F.greatest("stock_level", F.lit(0))
    lines_with_stock = as_of_join(
        sku_lines, get_snapshot_levels(feed_lines), "sku", "date_added", "snapshot_at"
    )
    return lines_with_stock.select(
        "line_id",
        "order_id",
        "sku",
        "snapshot_at",
        "stock_level",
        is_oversold.alias("oversold"),
    )
