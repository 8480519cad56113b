"""Reports on job results in a workspace. They only read data that has been published there."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.jobs.exports import read_all_manifests
from parcelyard.jobs.ledger import BatchLedger
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import batches, orders
from parcelyard.operators.joins import mark_matches


def order_status(workspace: Workspace, cutover: datetime = rules.CUTOVER) -> DataFrame:
    """Return each order's source stage, current stage, pending flag and batch counts.

    Batch data comes from the ledger. Only files not yet recorded in the ledger are parsed.
    """
    shop = workspace.shop()
    ledger = BatchLedger(workspace)
    listing = ledger.listing()
    exported_df = batches.with_stored_ids(
        ledger.orders_now(listing), read_all_manifests(workspace)
    )
    batch_counts_df = (
        batches.map_ledger_orders_to_files(exported_df, listing)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("batch_count"),
            F.count_if("is_delivered").alias("delivered_batches"),
        )
    )
    pending_df = orders.get_pending_orders(shop.order_lines, shop.entry_fields, cutover)
    stage = orders.order_stage(orders.furthest_step())
    source_df = workspace.source.order_lines.groupBy("order_id").agg(
        stage.alias("stage_before")
    )
    current_df = shop.order_lines.groupBy("order_id").agg(stage.alias("stage"))
    return (
        source_df.join(current_df, "order_id", "right")
        .transform(mark_matches, pending_df, "order_id", "is_pending")
        .join(batch_counts_df, "order_id", "left")
        .fillna(0, ["batch_count", "delivered_batches"])
    )


def order_accounts(workspace: Workspace) -> DataFrame:
    """Return each order's stage, total and payment details. Needs no shuffle on stored tables."""
    shop = workspace.shop()
    stage = orders.order_stage(orders.furthest_step()).alias("stage")
    return (
        shop.order_lines.groupBy("order_id")
        .agg(orders.placed_at(), stage, *orders.totals())
        .join(shop.order_contacts, "order_id", "left")
        .select(
            "order_id",
            "placed_at",
            "stage",
            "order_total",
            "payment_method",
            "transaction_id",
        )
    )
