"""Parsing and reporting for the warehouse tracking feed, which records dispatched orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.codes import loose_order_id
from parcelyard.functions.lines import is_flag_set
from parcelyard.functions.numbers import total
from parcelyard.functions.times import (
    as_time,
    truncate_to_day,
    format_file_date,
    stamped_day,
)
from parcelyard.operators import feeds
from parcelyard.operators.joins import lookup
from parcelyard.operators.orders import filter_lines_by_orders
from parcelyard.operators.summaries import fill_missing_dates
from parcelyard.sources.scratch import checkpoint, materialize


def is_finished() -> Column:
    """Check whether ``file_name`` is a complete file. In-progress uploads do not end in ``csv``."""
    return F.col("file_name").endswith("csv")


def filter_complete_files(feed_lines: DataFrame) -> DataFrame:
    """Keep only the lines of fully uploaded files."""
    return feed_lines.filter(is_finished())


def get_covered_dates(start_date: date, end_date: date) -> Column:
    """Extract in-range ``yyyyMMdd`` dates from ``file_name`` that are on or after its arrival."""
    date_candidates = F.regexp_extract_all("file_name", F.lit("(?=([0-9]{8}))"))
    earliest = F.greatest(F.lit(start_date), truncate_to_day("received_at"))
    return F.filter(
        F.transform(date_candidates, stamped_day),
        lambda day: day.between(earliest, end_date),
    )


def read_tracking_feed(feed_lines: DataFrame) -> DataFrame:
    """Parse the complete tracking files into one typed row per record."""
    return tracking_rows(
        feeds.records(filter_complete_files(feed_lines), feeds.TRACKING_FEED)
    )


def tracking_rows(records: DataFrame) -> DataFrame:
    """Select the tracking columns and parse the dispatch date as a timestamp."""
    return records.select(
        "file_name",
        "line_no",
        "received_at",
        "client_reference",
        as_time("dispatch_date").alias("dispatched_at"),
        "courier",
        "tracking_number",
        "notes",
    )


def aggregate_tracking_by_order(tracking: DataFrame) -> DataFrame:
    """Return one row per referenced order id, with its earliest valid dispatch time, if any."""
    return (
        tracking.filter(F.col("client_reference").isNotNull())
        .groupBy(F.col("client_reference").alias("order_id"))
        .agg(
            F.min("dispatched_at").alias("dispatched_at"),
            F.count("*").alias("tracking_rows"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def read_dispatch_times(feed_lines: DataFrame) -> DataFrame:
    """Return each order's first dispatch time, as ``order_id`` and ``dispatched_at``."""
    return get_first_dispatches(read_tracking_feed(feed_lines))


def get_first_dispatches(tracking: DataFrame) -> DataFrame:
    """Like ``read_dispatch_times``, but for tracking records that are already parsed."""
    return (
        aggregate_tracking_by_order(tracking)
        .filter(F.col("dispatched_at").isNotNull())
        .select("order_id", "dispatched_at")
    )


def select_daily_feed(feed_lines: DataFrame, day: Column) -> DataFrame:
    """Return the lines of files whose name contains ``day``, regardless of arrival time."""
    return feed_lines.filter(F.col("file_name").contains(format_file_date(day)))


def summarize_daily_dispatches(
    feed_lines: DataFrame, order_lines: DataFrame, day: Column
) -> DataFrame:
    """For each reference in a day's files, count the order lines not yet flagged as dispatched."""
    tracked_orders = materialize(
        aggregate_tracking_by_order(
            read_tracking_feed(select_daily_feed(feed_lines, day))
        )
    )
    matched_lines = filter_lines_by_orders(order_lines, tracked_orders)
    line_counts = matched_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_flag_set("dispatched")).alias("lines_to_flag"),
    )
    return (
        tracked_orders.filter(F.col("order_id") != "")
        .join(line_counts, "order_id", "left")
        .select(
            F.col("order_id").alias("client_reference"),
            day.alias("feed_day"),
            "tracking_rows",
            F.zeroifnull("line_count").alias("line_count"),
            F.zeroifnull("lines_to_flag").alias("lines_to_flag"),
        )
    )


def build_tracking_calendar(feed_lines: DataFrame) -> DataFrame:
    """Classify each day from the first file to the last as ``on_time``, ``late`` or ``missing``."""
    files = (
        feeds.parse_lines(filter_complete_files(feed_lines), feeds.TRACKING_FEED)
        .groupBy("file_name")
        .agg(
            truncate_to_day(F.min("received_at")).alias("arrived_on"),
            F.count_if(F.col("kind") == "record").alias("rows"),
        )
        .withColumn("feed_day", stamped_day("file_name"))
    )
    is_late = F.col("arrived_on") > F.col("feed_day")
    counts = {
        "file_count": F.count("*"),
        "late_files": F.count_if(is_late),
        "tracking_rows": total("rows"),
        "late_rows": total(F.when(is_late, F.col("rows"))),
    }
    daily_counts = files.groupBy("feed_day").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    status = (
        F.when(F.col("file_count") == 0, "missing")
        .when(F.col("late_files") > 0, "late")
        .otherwise("on_time")
    )
    calendar = fill_missing_dates(checkpoint(daily_counts), "feed_day")
    return calendar.fillna(0, list(counts)).withColumn("status", status)


def find_unmatched_references(tracking: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Find references that match no order, suggesting one if its normalized id matches uniquely."""
    references = (
        tracking.filter(F.col("client_reference") != "")
        .groupBy("client_reference")
        .agg(
            F.count("*").alias("tracking_rows"), F.min("file_name").alias("first_file")
        )
    )
    order_ids = order_lines.select("order_id").distinct()
    candidates = order_ids.groupBy(loose_order_id("order_id").alias("loose_id")).agg(
        F.count("*").alias("orders"), F.min("order_id").alias("alike_id")
    )
    unmatched = references.join(
        order_ids, F.col("client_reference") == F.col("order_id"), "left_anti"
    ).withColumn("loose_id", loose_order_id("client_reference"))
    return lookup(unmatched, candidates, "loose_id").select(
        *references.columns,
        F.zeroifnull("orders").alias("candidate_orders"),
        F.when(F.col("orders") == 1, F.col("alike_id")).alias("suggested_order_id"),
    )
