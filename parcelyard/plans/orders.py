"""Order queries: the shipping queue, order details and export to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.numbers import money_text
from parcelyard.jobs import order_export, order_history
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import (
    batches,
    documents,
    flags,
    line_details,
    orders,
    tracking,
)
from parcelyard.sources.named_files import list_files, spread
from parcelyard.sources.order_xml import parse_files
from parcelyard.sources.shop import ShopSource, Shop

QUEUE_LENGTH = 10


def open_order_lines(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return open order lines for physical products since the cutover, regardless of flags."""
    shop = Shop.of(spark, data)
    return orders.filter_warehouse_lines(shop.order_lines, shop.entry_fields)


def ready_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return approved orders that are awaiting export."""
    shop = Shop.of(spark, data)
    return orders.ready_orders(shop.order_lines, shop.entry_fields)


def next_orders_to_ship(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return the ten most recent ready orders with their totals."""
    shop = Shop.of(spark, data)
    queue_df = orders.build_shipping_queue(
        shop.order_lines, ready_orders(spark, data), QUEUE_LENGTH
    )
    return queue_df.drop("goods_lines")


def open_orders_by_flags(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Count the open lines and orders that match each combination of flag filters."""
    shop = Shop.of(spark, data)
    return flags.count_by_flag_filter(
        orders.filter_warehouse_lines(shop.order_lines, shop.entry_fields)
    )


def order_totals(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute each order's goods, shipping, discount and total amounts, plus a formatted total."""
    totals_df = orders.compute_order_totals(Shop.of(spark, data).order_lines)
    return totals_df.withColumn("total_text", money_text("order_total"))


def order_headers(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Build the header for each order, with full names and country names."""
    shop = Shop.of(spark, data)
    return documents.order_headers(shop.order_contacts, shop.shipping_countries)


def enriched_order_lines(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Enrich merchandise lines with prices, title, attributes, SKU, barcode and shippability."""
    shop = Shop.of(spark, data)
    merchandise_df = orders.filter_merchandise_lines(shop.order_lines)
    return line_details.enrich_lines(
        merchandise_df, shop.entry_fields, shop.product_variants
    ).select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "line_total",
        "unit_price",
        "title",
        "attribute1",
        "attribute2",
        "sku",
        "barcode",
        "is_shippable",
    )


def order_documents(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Build the warehouse XML document for each ready order, with its main fields as columns."""
    documents_df = order_export.build_documents(
        Shop.of(spark, data), ready_orders(spark, data)
    )
    return documents.nest_order_lines(documents_df)


def order_document_previews(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Write preview files for the ready orders and return the products parsed back from them."""
    workspace = Workspace.scratch(spark, data)
    folder = workspace.folder(order_export.write_previews(workspace))
    preview_fields = [
        "line",
        "reference",
        "barcode",
        "title",
        "price_inc",
        "attribute_summary",
    ]
    return (
        parse_files(
            spread(list_files(spark, folder)), folder, product_fields=preview_fields
        )
        .select("order_id", F.posexplode("products").alias("index", "product"))
        .select("order_id", (F.col("index") + 1).alias("product_position"), "product.*")
        .withColumnsRenamed({"line": "line_text", "reference": "sku"})
    )


def export_blockers(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find issues that would prevent the warehouse from shipping each ready order."""
    shop = Shop.of(spark, data)
    return documents.export_blockers(
        orders.filter_lines_by_orders(shop.order_lines, ready_orders(spark, data)),
        shop.order_contacts,
        shop.entry_fields,
        shop.product_variants,
        shop.shipping_countries,
    )


def send_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Export all ready orders and return the orders the warehouse received, with their flags."""
    return order_export.build_delivery_receipt(
        order_export.send_orders(Workspace.scratch(spark, data))
    )


def resend_lost_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Re-export orders that never reached the warehouse and return them with the reason."""
    export_result = order_export.resend_lost_orders(Workspace.scratch(spark, data))
    return export_result.orders.join(
        order_export.build_delivery_receipt(export_result), "order_id"
    ).select("order_id", "reason", "grand_total_inc", "product_count", "lines_flagged")


def mark_exported(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Preview the order lines with every ready order flagged as exported."""
    lines_df = Shop.of(spark, data).order_lines
    return flags.mark_orders(lines_df, ready_orders(spark, data), "exported")


def mark_sent(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Preview the order lines with every order in the outbox flagged as sent."""
    shop = Shop.of(spark, data)
    return flags.mark_orders(
        shop.order_lines, batches.get_outbox_orders(shop.order_batches), "sent"
    )


def pending_demand(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Sum the units sold but not yet dispatched for each product."""
    shop = Shop.of(spark, data)
    return orders.sum_pending_quantities(shop.order_lines, shop.entry_fields)


def flag_change_audit(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Count the lines that the next export, outbox delivery and tracking update would each change."""
    shop = Shop.of(spark, data)
    orders_by_step = {
        "exported": ready_orders(spark, data),
        "sent": batches.get_outbox_orders(shop.order_batches),
        "dispatched": tracking.aggregate_tracking_by_order(
            tracking.read_tracking_feed(shop.tracking_feed)
        ),
    }
    return flags.count_flag_changes(shop.order_lines, orders_by_step)


def order_state_anomalies(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find orders whose flags skip a fulfilment step or are inconsistent across lines."""
    return flags.find_state_anomalies(Shop.of(spark, data).order_lines)


def load_order_history(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Write the order lines partitioned by month and return control totals for the stored data."""
    return order_history.load_order_history(Workspace.scratch(spark, data))
