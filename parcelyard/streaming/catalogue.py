"""Streaming jobs for stock lists and SKU change files.

Every stored value records its source line, and values are merged by the time their lines were
received, so an older file that is processed late cannot overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.jobs.intake import Intake
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds, sku_changes, stock
from parcelyard.sources.csv_files import with_line_numbers
from parcelyard.streaming.base import FeedClock, FeedReader, UpsertStreamingJob


class StockLevels(UpsertStreamingJob):
    """Maintain the latest warehouse stock level for every SKU that has ever been listed."""

    name = "stock_levels"
    inputs = ("stock_feed",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.reader = FeedReader(self, Intake(workspace, feeds.STOCK_FEED))
        self.clock = FeedClock(self)
        self.levels = self.table(
            "levels",
            "sku string, warehouse_stock bigint, first_seen_at timestamp_ntz, "
            "received_at timestamp_ntz, file_name string, line_no bigint",
            ("sku",),
            *self._latest(),
        )

    @staticmethod
    def _latest() -> list[Column]:
        first_seen = F.min("first_seen_at").alias("first_seen_at")
        return [
            first_seen,
            *feeds.latest_by_arrival("warehouse_stock", *feeds.ARRIVAL_ORDER_COLUMNS),
        ]

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        lines_df = with_line_numbers(batch_df)
        stock_df = stock.parse_stock_records(self.reader.records(batch_label, lines_df))
        stock_df = stock_df.withColumn("first_seen_at", F.col("received_at"))
        self.levels.upsert(batch_label, stock_df.groupBy("sku").agg(*self._latest()))
        self.clock.advance(batch_label, lines_df)

    def result(self) -> DataFrame:
        """Return each SKU's stock level and whether it comes from the latest stock list."""
        return self.levels.read().select(
            "sku",
            F.col("warehouse_stock").alias("stock_level"),
            "first_seen_at",
            F.col("received_at").alias("last_seen_at"),
            (F.col("received_at") >= self.clock.now()).alias("is_current"),
        )


class SkuUpdates(UpsertStreamingJob):
    """Apply SKU change files to the workspace's catalogue as they arrive."""

    name = "sku_updates"
    inputs = ("sku_changes",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.reader = FeedReader(self, Intake(workspace, feeds.SKU_CHANGES_FEED))

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        changes_df = sku_changes.route_sku_changes(
            self.reader.records(batch_label, batch_df)
        )
        edits_df = sku_changes.sku_edits(
            changes_df, self.workspace.source.product_variants
        )
        self.workspace.sku_edits.upsert(batch_label, edits_df)

    def result(self) -> DataFrame:
        """Return every stored row targeted by a change, with the source line that took effect."""
        return self.workspace.sku_edits.read().select(
            "target",
            F.col("stored_id").alias("target_id"),
            "sku",
            "handle",
            "file_name",
            "line_no",
        )
