"""Streaming jobs for incoming order lines.

Lines can arrive arbitrarily late, so per-order state can never be evicted. Spark's state store
would grow without bound, so each micro-batch is instead aggregated on its own and upserted into
a persisted table. A late line is matched to its order there by a key lookup that skips the data
files of other orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import sum_money, total
from parcelyard.functions.times import truncate_to_hour
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import orders
from parcelyard.sources.scratch import materialize
from parcelyard.streaming.base import UpsertStreamingJob

CHARGE_TYPE = "struct<line_id: bigint, line_amount: decimal(18,2)>"
PARTIAL_TOTALS_SCHEMA = f"""
    order_id string, goods_lines bigint, cart_total decimal(38,2), shipping {CHARGE_TYPE},
    discount {CHARGE_TYPE}, order_date timestamp_ntz
"""
EXPORT_QUEUE_SCHEMA = "order_id string, order_date timestamp_ntz, goods_lines bigint, order_total decimal(38,2)"
HOURLY_INTAKE_SCHEMA = """
    hour_start timestamp_ntz, order_count bigint, line_count bigint, units bigint,
    amount decimal(38,2)
"""


class ExportQueue(UpsertStreamingJob):
    """Maintain the orders that are ready to export, with their totals.

    Totals are stored for every order, since the line that makes it ready may be the last to arrive.
    """

    name = "export_queue"
    inputs = ("order_lines",)

    def __init__(self, workspace: Workspace, cutover: datetime = rules.CUTOVER):
        super().__init__(workspace)
        self.cutover = cutover
        merge_exprs = [
            *orders.merge_partial_totals(),
            F.max("order_date").alias("order_date"),
        ]
        self.totals = self.table(
            "totals", PARTIAL_TOTALS_SCHEMA, ("order_id",), *merge_exprs
        )
        self.rows = self.table("rows", EXPORT_QUEUE_SCHEMA, ("order_id",))

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        ready_df = orders.ready_orders(
            batch_df, self.workspace.source.entry_fields, self.cutover
        )
        updates_df = orders.compute_partial_totals(batch_df).join(
            ready_df, "order_id", "left"
        )
        totals_df = self.totals.read(
            self.totals.upsert(batch_label, updates_df).select("order_id")
        )
        queue_df = totals_df.select(
            "order_id", "order_date", "goods_lines", orders.order_total_from_partials()
        )
        self.rows.upsert(batch_label, queue_df.dropna(subset="order_date"))

    def result(self) -> DataFrame:
        return self.rows.read()


class HourlyIntake(UpsertStreamingJob):
    """Aggregate orders, lines, units and sales per hour. Late lines update their event-time hour."""

    name = "hourly_intake"
    inputs = ("order_lines",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.counted = self.table(
            "counted",
            "order_id string, hour_start timestamp_ntz",
            ("order_id", "hour_start"),
        )
        self.hours = self.table(
            "hours", HOURLY_INTAKE_SCHEMA, ("hour_start",), *self._sums()
        )

    @staticmethod
    def _sums() -> list[Column]:
        count_exprs = [
            total(name).alias(name) for name in ("order_count", "line_count", "units")
        ]
        return [*count_exprs, sum_money("amount").alias("amount")]

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        totals_df = materialize(
            orders.filter_merchandise_lines(batch_df)
            .dropna(subset="date_added")
            .groupBy("order_id", truncate_to_hour("date_added").alias("hour_start"))
            .agg(
                F.count("*").alias("line_count"),
                total("quantity").alias("units"),
                sum_money("line_amount").alias("amount"),
            )
        )
        # Count an order when it first appears in an hour, to avoid storing a set of ids per hour.
        keys_df = totals_df.select(*self.counted.key)
        new_keys_df = keys_df.join(
            self.counted.read(keys_df), self.counted.key, "left_anti"
        )
        new_orders_df = self.counted.upsert(batch_label, new_keys_df).withColumn(
            "order_count", F.lit(1)
        )
        updates_df = totals_df.unionByName(new_orders_df, allowMissingColumns=True)
        self.hours.upsert(
            batch_label, updates_df.groupBy("hour_start").agg(*self._sums())
        )

    def result(self) -> DataFrame:
        return self.hours.read()
