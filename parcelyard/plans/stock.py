"""Stock queries: shop-to-warehouse reconciliation, stock movements and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.jobs import loads, warehouse_updates
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import (
    allocation,
    orders,
    skus,
    stock,
    stock_history,
    tracking,
    typos,
)
from parcelyard.operators.catalogue import build_stocked_items
from parcelyard.sources.scratch import checkpoint
from parcelyard.sources.shop import ShopSource, Shop


def read_stock_feed(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Parse all stock feed files and return the valid rows with typed columns."""
    return stock.read_stock_feed(Shop.of(spark, data).stock_feed)


def read_stock_snapshot(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Load the latest warehouse stock snapshot, with one row per SKU."""
    return loads.load_stock_snapshot(Workspace.scratch(spark, data))


def catalogue_stock(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return items that match the warehouse snapshot on their own SKU or their product's SKU."""
    shop = Shop.of(spark, data)
    stocked_items_df = build_stocked_items(shop.entry_fields, shop.product_variants)
    return stock.match_catalogue_stock(
        stocked_items_df, checkpoint(stock.get_current_snapshot(shop.stock_feed))
    )


def stock_manifest(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return each SKU's warehouse stock, shop stock, pending demand and reconciliation status."""
    shop = Shop.of(spark, data)
    return stock.build_stock_manifest(
        stock.get_current_snapshot(shop.stock_feed),
        build_stocked_items(shop.entry_fields, shop.product_variants),
        orders.sum_pending_quantities(shop.order_lines, shop.entry_fields),
    )


def stock_discrepancy_summary(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Summarize the stock reconciliation in a single row."""
    return stock.summarize_discrepancies(stock_manifest(spark, data))


def check_updates(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Apply the tracking files, reconcile stock and return the discrepancy report."""
    return warehouse_updates.check_updates(Workspace.scratch(spark, data)).report


def stock_reconciliation_by_sku(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Reconcile stock with pending demand aggregated per SKU rather than per product."""
    shop = Shop.of(spark, data)
    snapshot_df = stock.get_current_snapshot(shop.stock_feed)
    return stock.reconcile_by_sku(
        snapshot_df, shop.order_lines, shop.entry_fields, shop.product_variants
    ).drop("variant_row_id", "item_count")


def correct_shop_stock(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Correct shop stock levels and return each mismatched SKU with its old and new stock."""
    workspace = Workspace.scratch(spark, data)
    corrections_df = warehouse_updates.correct_shop_stock(workspace)
    shop = workspace.shop()
    updated_stock_df = stock.resolve_sku_items(shop.entry_fields, shop.product_variants)
    return corrections_df.join(
        updated_stock_df.select("sku", "shop_stock"), "sku", "left"
    ).select(
        "sku",
        "product_id",
        "old_stock",
        F.col("shop_stock").alias("new_stock"),
        "outcome",
    )


def unknown_sku_suggestions(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Suggest the most likely match for each warehouse SKU missing from the catalogue."""
    shop = Shop.of(spark, data)
    catalogue_skus_df = skus.get_catalogue_skus(
        shop.entry_fields, shop.product_variants
    )
    return typos.suggest_skus(
        stock.get_current_snapshot(shop.stock_feed), catalogue_skus_df
    )


def stock_valuation(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute the value of warehouse stock by category and brand."""
    shop = Shop.of(spark, data)
    snapshot_df = stock.get_current_snapshot(shop.stock_feed)
    return stock.stock_valuation(
        snapshot_df, shop.entry_fields, shop.product_variants, shop.lookup_entries
    )


def days_of_cover(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute the days of cover from available stock and the reorder quantity for each SKU."""
    shop = Shop.of(spark, data)
    return stock.days_of_cover(
        shop.stock_feed, shop.order_lines, shop.entry_fields, shop.product_variants
    )


def stock_movements(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute each SKU's stock delta between snapshots and the portion explained by dispatches."""
    shop = Shop.of(spark, data)
    dispatches_df = tracking.read_dispatch_times(shop.tracking_feed)
    return stock_history.stock_movements(
        shop.stock_feed,
        dispatches_df,
        shop.order_lines,
        shop.entry_fields,
        shop.product_variants,
    )


def stockout_spells(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find periods of consecutive snapshots in which a SKU was out of stock."""
    return stock_history.stockout_spells(Shop.of(spark, data).stock_feed)


def stock_at_order_time(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Join each order line to the last known warehouse stock as of its entry time."""
    shop = Shop.of(spark, data)
    return stock_history.stock_at_order_time(
        shop.stock_feed, shop.order_lines, shop.entry_fields, shop.product_variants
    )


def _claims(shop: Shop, orders_df: DataFrame) -> DataFrame:
    return allocation.stock_claims(
        shop.order_lines, orders_df, shop.entry_fields, shop.product_variants
    )


def allocate_stock_to_lines(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Allocate warehouse stock to pending order lines and report backordered quantities."""
    shop = Shop.of(spark, data)
    demand_df = _claims(
        shop, orders.get_pending_orders(shop.order_lines, shop.entry_fields)
    )
    return allocation.allocate_to_lines(
        demand_df, stock.get_current_snapshot(shop.stock_feed)
    )


def allocate_whole_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Determine which ready orders can ship in full from warehouse stock, allocating oldest first."""
    shop = Shop.of(spark, data)
    ready_orders_df = checkpoint(
        orders.ready_orders(shop.order_lines, shop.entry_fields)
    )
    snapshot_df = stock.get_current_snapshot(shop.stock_feed)
    return allocation.allocate_whole_orders(
        ready_orders_df, _claims(shop, ready_orders_df), snapshot_df
    )
