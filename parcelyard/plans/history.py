"""Queries that persist the order history and then process it the same way as the daily jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.times import truncate_to_day
from parcelyard.jobs import history, reports, warehouse_updates
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import orders
from parcelyard.sources.shop import ShopSource


def _create_workspace_with_history(spark: SparkSession, data: ShopSource) -> Workspace:
    workspace = Workspace.scratch(spark, data)
    history.sync_order_history(workspace)
    return workspace


def stored_ready_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return ready orders from the stored history, pruning month partitions that cannot match."""
    shop = _create_workspace_with_history(spark, data).shop()
    return orders.ready_orders(shop.order_lines, shop.entry_fields)


def stored_order_accounts(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Apply tracking and return each order's stage, total and payment from co-bucketed tables."""
    workspace = _create_workspace_with_history(spark, data)
    history.sync_order_contacts(workspace)
    warehouse_updates.mark_dispatched_orders(workspace)
    return reports.order_accounts(workspace)


def months_dispatched_today(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Flag the latest day's dispatches in the history; return control totals for changed months."""
    workspace = _create_workspace_with_history(spark, data)
    (latest_day,) = workspace.source.tracking_feed.agg(
        truncate_to_day(F.max("received_at"))
    ).first()
    changed_df = warehouse_updates.mark_dispatched_orders(workspace, day=latest_day)
    return history.control_totals_for_changed_months(workspace, changed_df)
