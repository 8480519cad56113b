"""Queries that run each streaming job until it has processed all data in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.jobs.workspace import Workspace
from parcelyard.sources.shop import ShopSource
from parcelyard.streaming.base import StreamingJob
from parcelyard.streaming.batches import SentBatches
from parcelyard.streaming.catalogue import SkuUpdates, StockLevels
from parcelyard.streaming.orders import ExportQueue, HourlyIntake
from parcelyard.streaming.quotes import ShipmentQuotes
from parcelyard.streaming.tracking import DispatchUpdates, OverdueOrders


def _run_stream_to_completion(
    kind: type[StreamingJob], spark: SparkSession, data: ShopSource
) -> DataFrame:
    workspace = Workspace.scratch(spark, data)
    return kind(workspace).catch_up(*map(workspace.source.stream, kind.inputs))


def stream_export_queue(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Maintain the queue of ready orders and their totals as order lines arrive."""
    return _run_stream_to_completion(ExportQueue, spark, data)


def stream_hourly_order_intake(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Aggregate orders, units and sales per hour as order lines arrive."""
    return _run_stream_to_completion(HourlyIntake, spark, data)


def stream_sent_batches(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Flag orders as sent as batch files and their warehouse listings arrive."""
    return _run_stream_to_completion(SentBatches, spark, data)


def stream_dispatch_updates(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Update each order's dispatch state as tracking files arrive."""
    return _run_stream_to_completion(DispatchUpdates, spark, data)


def stream_overdue_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Detect sent orders that were not dispatched within three days."""
    return _run_stream_to_completion(OverdueOrders, spark, data)


def stream_stock_levels(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Maintain the latest warehouse stock level per SKU as stock files arrive."""
    return _run_stream_to_completion(StockLevels, spark, data)


def stream_sku_updates(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Apply SKU change files as they arrive and return the updated catalogue rows."""
    return _run_stream_to_completion(SkuUpdates, spark, data)


def stream_shipment_quotes(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Write one response per quote request as requests arrive."""
    return _run_stream_to_completion(ShipmentQuotes, spark, data)
