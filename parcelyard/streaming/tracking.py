"""Streaming jobs for the warehouse's tracking files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.jobs.intake import Intake
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds, tracking
from parcelyard.sources.csv_files import with_line_numbers
from parcelyard.streaming.base import FeedClock, FeedReader, UpsertStreamingJob

DISPATCH_SLA = timedelta(hours=72)


class DispatchUpdates(UpsertStreamingJob):
    """Mark orders as dispatched as tracking files arrive.

    Rows are deduplicated, so each is counted once even if its file is redelivered.
    """

    name = "dispatch_updates"
    inputs = ("tracking_feed",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.reader = FeedReader(self, Intake(workspace, feeds.TRACKING_FEED))
        self.first_received = F.min("received_at").alias("received_at")
        self.mentions = self.table(
            "mentions",
            "order_id string, file_name string, line_no bigint, received_at timestamp_ntz",
            ("order_id", "file_name", "line_no"),
            self.first_received,
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        order_refs_df = (
            self.reader.records(batch_label, tracking.filter_complete_files(batch_df))
            .withColumnRenamed("client_reference", "order_id")
            .filter(F.col("order_id").isNotNull())
            .groupBy(*self.mentions.key)
            .agg(self.first_received)
        )
        self.workspace.mark_orders(
            batch_label, self.mentions.upsert(batch_label, order_refs_df), "dispatched"
        )

    def result(self) -> DataFrame:
        """Return every order with counts of its dispatched lines and matching tracking rows."""
        tracking_counts_df = (
            self.mentions.read()
            .groupBy("order_id")
            .agg(F.count("*").alias("tracking_rows"), self.first_received)
            .withColumnRenamed("received_at", "first_received_at")
        )
        return (
            self.workspace.order_lines()
            .groupBy("order_id")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if("is_dispatched").alias("dispatched_lines"),
            )
            .join(tracking_counts_df, "order_id", "left")
            .fillna(0, "tracking_rows")
        )


class OverdueOrders(UpsertStreamingJob):
    """Alert on sent orders that missed the dispatch SLA, using order lines and tracking files.

    Per-order state from both streams is persisted, so it does not matter which arrives first.
    An alert is stored as soon as an order is sent, becomes visible once it is due, and is withdrawn
    when a tracking file, however late, reports an on-time dispatch.
    """

    name = "overdue_orders"
    inputs = ("order_lines", "tracking_feed")

    def __init__(self, workspace: Workspace, sla: timedelta = DISPATCH_SLA):
        super().__init__(workspace)
        self.within = sla
        quarantine_path = f"streams/{self.name}/quarantine"
        self.reader = FeedReader(
            self, Intake(workspace, feeds.TRACKING_FEED, quarantine_path)
        )
        self.clock = FeedClock(self)
        self.facts = self.table(
            "facts",
            "order_id string, placed_at timestamp_ntz, is_sent boolean, "
            "dispatched_at timestamp_ntz",
            ("order_id",),
            *self._all_known(),
        )
        self.alerts = self.table(
            "alerts",
            "order_id string, due_at timestamp_ntz, dispatched_at timestamp_ntz, status string",
            ("order_id",),
        )

    @staticmethod
    def _all_known() -> list[Column]:
        return [
            F.min("placed_at").alias("placed_at"),
            F.bool_or("is_sent").alias("is_sent"),
            F.min("dispatched_at").alias("dispatched_at"),
        ]

    def prepare(
        self, order_lines_df: DataFrame, tracking_lines_df: DataFrame
    ) -> DataFrame:
        order_events_df = order_lines_df.select(
            "order_id", F.col("date_added").alias("placed_at"), "is_sent"
        )
        return order_events_df.unionByName(tracking_lines_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        order_columns = ("order_id", "placed_at", "is_sent")
        feed_lines_df = with_line_numbers(
            batch_df.filter(F.col("order_id").isNull()).drop(*order_columns)
        )
        records_df = self.reader.records(
            batch_label, tracking.filter_complete_files(feed_lines_df)
        )
        dispatches_df = tracking.get_first_dispatches(
            tracking.tracking_rows(records_df)
        )
        updates_df = (
            batch_df.filter(F.col("order_id").isNotNull())
            .select(*order_columns)
            .unionByName(dispatches_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(*self._all_known())
        )
        updated_keys_df = self.facts.upsert(batch_label, updates_df).select("order_id")
        self.alerts.upsert(batch_label, self._changed_alerts(updated_keys_df))
        self.clock.advance(batch_label, feed_lines_df)

    def _changed_alerts(self, updated_keys_df: DataFrame) -> DataFrame:
        due_at = F.col("placed_at") + self.within
        status = (
            F.when(F.col("dispatched_at").isNull(), "not_dispatched")
            .when(F.col("dispatched_at") > due_at, "dispatched_late")
            .otherwise("withdrawn")
        )
        alert = F.struct("due_at", "dispatched_at", "status")
        existing_alerts_df = self.alerts.read(updated_keys_df).select(
            "order_id", alert.alias("stored")
        )
        return (
            self.facts.read(updated_keys_df)
            .filter(F.col("is_sent") & F.col("placed_at").isNotNull())
            .select(
                "order_id",
                due_at.alias("due_at"),
                "dispatched_at",
                status.alias("status"),
            )
            .join(existing_alerts_df, "order_id", "left")
            .filter(
                F.coalesce(F.col("stored") != alert, F.col("status") != "withdrawn")
            )
            .drop("stored")
        )

    def result(self) -> DataFrame:
        """Return the alerts that are due as of the latest tracking file's arrival time."""
        is_due = F.col("due_at") < self.clock.now()
        return self.alerts.read().filter(is_due & (F.col("status") != "withdrawn"))
