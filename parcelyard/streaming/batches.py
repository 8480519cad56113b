"""Streaming job that reconciles order batch files with the warehouse's remote listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.jobs.intake import quarantine_batches
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import batches
from parcelyard.operators.joins import lookup
from parcelyard.operators.orders import filter_lines_by_orders
from parcelyard.sources.scratch import checkpoint
from parcelyard.streaming.base import UpsertStreamingJob


class SentBatches(UpsertStreamingJob):
    """Marks orders as sent once both their file and its listing have arrived, in either order."""

    name = "sent_batches"
    inputs = ("order_batches",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.contents = self.table(
            "contents", "file_name string, order_id string", ("file_name", "order_id")
        )
        self.listings = self.table(
            "listings",
            "file_name string, first_listed_at timestamp_ntz",
            ("file_name",),
            F.min("first_listed_at").alias("first_listed_at"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        parsed_df = checkpoint(
            batches.parse_batches(batches.filter_written_batches(batch_df))
        )
        quarantine_batches(self.workspace, label, parsed_df)
        file_orders_df = (
            batches.filter_orders_with_id(parsed_df)
            .select("file_name", "order_id")
            .distinct()
        )
        written_files_df = self.contents.upsert(label, file_orders_df).select(
            "file_name"
        )
        listed_files_df = self.listings.upsert(
            label, batches.get_remote_listing(batch_df)
        ).select("file_name")
        self.workspace.mark_orders(
            label, self._confirmed(written_files_df.union(listed_files_df)), "sent"
        )

    def _confirmed(self, files_df: DataFrame | None = None) -> DataFrame:
        return lookup(
            self.contents.read(files_df),
            self.listings.read(files_df),
            "file_name",
            "inner",
        )

    def result(self) -> DataFrame:
        """Return the orders in confirmed files, each with its count of lines marked as sent."""
        confirmed_df = (
            self._confirmed()
            .groupBy("order_id")
            .agg(
                F.count("*").alias("confirmed_files"),
                F.min("first_listed_at").alias("first_listed_at"),
            )
        )
        lines_df = filter_lines_by_orders(self.workspace.order_lines(), confirmed_df)
        sent_counts_df = lines_df.groupBy("order_id").agg(
            F.count_if("is_sent").alias("sent_lines")
        )
        return confirmed_df.join(sent_counts_df, "order_id", "left").fillna(
            0, "sent_lines"
        )
