"""Reconciliation of the current warehouse snapshot against shop stock and pending orders.

Warehouse stock still includes goods that have been sold but not yet dispatched, so the two sides
reconcile when shop stock plus pending demand equals warehouse stock.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import as_count, sum_money, total
from parcelyard.functions.text import is_blank
from parcelyard.operators import catalogue, feeds, orders
from parcelyard.operators.joins import lookup, mark_matches, materialize_with_stats
from parcelyard.operators.line_details import sum_by_sku
from parcelyard.operators.summaries import with_subtotals
from parcelyard.sources.scratch import checkpoint

COVER_DAYS = 28


def read_stock_feed(feed_lines: DataFrame) -> DataFrame:
    """Parse the stock feed into one typed row per record with a non-blank SKU."""
    return parse_stock_records(feeds.records(feed_lines, feeds.STOCK_FEED))


def parse_stock_records(records: DataFrame) -> DataFrame:
    """Drop records with a blank SKU and cast the stock levels. Non-numeric levels become null."""
    return records.filter(~is_blank("sku")).select(
        "file_name",
        "line_no",
        "received_at",
        "sku",
        as_count("available").alias("warehouse_stock"),
        as_count("physical").alias("physical_stock"),
    )


def get_latest_stock(stock_records: DataFrame) -> DataFrame:
    """Deduplicate by SKU, keeping the latest record even if its levels could not be parsed."""
    return stock_records.groupBy("sku").agg(
        *feeds.latest_by_arrival("warehouse_stock", "physical_stock"),
        F.count("*").alias("row_count"),
    )


def get_stock_list_lines(feed_lines: DataFrame, received_at: Column) -> DataFrame:
    """Return one snapshot's lines plus all header lines, which may have arrived separately."""
    return feed_lines.filter(
        (F.col("received_at") == received_at) | (F.col("line_no") == 1)
    )


def get_current_snapshot(feed_lines: DataFrame) -> DataFrame:
    """Return the latest stock snapshot, one row per SKU. It supersedes all earlier snapshots."""
    is_current = F.col("received_at") == feeds.latest_received_at(feed_lines)
    return get_latest_stock(read_stock_feed(feed_lines).filter(is_current))


def diff_stock_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` SKUs with their old and new levels."""
    old, new = (
        snapshot.select("sku", F.struct("warehouse_stock").alias(name))
        for name, snapshot in (("old", old_snapshot), ("new", new_snapshot))
    )
    levels = [F.col(name)["warehouse_stock"] for name in ("old", "new")]
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(~levels[0].eqNullSafe(levels[1]), "updated")
    )
    changes = old.join(new, "sku", "full").select("sku", action, *levels)
    return changes.toDF("sku", "action", "old_level", "new_level").dropna(
        subset="action"
    )


def match_catalogue_stock(stocked_items: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the stocked items whose own SKU or parent product's SKU is in the snapshot."""
    parent_skus = snapshot.select(F.col("sku").alias("product_sku"))
    return (
        stocked_items.transform(mark_matches, snapshot, "sku", "is_listed")
        .transform(mark_matches, parent_skus, "product_sku", "parent_is_listed")
        .filter(F.col("is_listed") | F.col("parent_is_listed"))
        .select(*stocked_items.columns)
    )


def stock_gap() -> Column:
    """Return warehouse stock minus shop stock and pending demand, treating nulls as 0."""
    return (
        F.zeroifnull("warehouse_stock")
        - F.zeroifnull("shop_stock")
        - F.zeroifnull("pending")
    )


def classify_stock(manifest: DataFrame) -> DataFrame:
    """Add a ``status``: ``unknown_sku``, ``mismatch`` or ``ok``."""
    status = (
        F.when(F.col("product_id").isNull(), "unknown_sku")
        .when(stock_gap() != 0, "mismatch")
        .otherwise("ok")
    )
    return manifest.withColumn("status", status)


def build_stock_manifest(
    snapshot: DataFrame, stocked_items: DataFrame, pending: DataFrame
) -> DataFrame:
    """Full outer join warehouse and shop stock on SKU, adding pending units and a status.

    Pending demand is aggregated per product, so each variant shows its product's total. Use
    ``reconcile_by_sku`` for SKU-level demand.
    """
    warehouse = checkpoint(snapshot.select("sku", "warehouse_stock"))
    shop = catalogue.deduplicate_items_by_sku(
        match_catalogue_stock(stocked_items, warehouse), "product_id", "shop_stock"
    )
    demand = pending.select("product_id", F.col("quantity").alias("pending"))
    manifest = lookup(warehouse.join(shop, "sku", "full"), demand, "product_id")
    return classify_stock(
        manifest.select("sku", "product_id", "warehouse_stock", "shop_stock", "pending")
    )


def summarize_discrepancies(manifest: DataFrame) -> DataFrame:
    """Aggregate the manifest into one summary row with a ``status`` of ``warning`` or ``good``."""
    status = F.col("status")
    gap = F.when(status == "mismatch", stock_gap())
    discrepancy_count = F.count_if(status != "ok")
    return manifest.agg(
        F.count("*").alias("sku_count"),
        F.count_if(status == "ok").alias("ok_count"),
        F.count_if(status == "mismatch").alias("mismatch_count"),
        F.count_if(status == "unknown_sku").alias("unknown_count"),
        discrepancy_count.alias("discrepancy_count"),
        total(F.when(gap > 0, gap)).alias("surplus_units"),
        total(F.when(gap < 0, -gap)).alias("short_units"),
        alert_status(discrepancy_count).alias("status"),
    )


def alert_status(discrepancy_count: Column) -> Column:
    """Return ``warning`` if there are any discrepancies, otherwise ``good``."""
    return F.when(discrepancy_count > 0, "warning").otherwise("good")


def build_discrepancy_report(
    manifest: DataFrame, link_prefix: str = rules.PRODUCT_LINK_PREFIX
) -> DataFrame:
    """Report the SKUs with discrepancies. Mismatches include stock figures and a product link."""
    details = {
        "warehouse_stock": F.col("warehouse_stock"),
        "shop_stock": F.col("shop_stock"),
        "pending": F.col("pending"),
        "product_link": F.concat(F.lit(link_prefix), "product_id", F.lit("/")),
    }
    is_mismatch = F.col("status") == "mismatch"
    return manifest.filter(F.col("status") != "ok").select(
        "sku",
        F.col("status").alias("reason"),
        *[F.when(is_mismatch, detail).alias(name) for name, detail in details.items()],
    )


def resolve_sku_items(entry_fields: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one representative item for each SKU that requires warehouse stock."""
    stocked_items = catalogue.build_stocked_items(entry_fields, variants, "is_digital")
    return catalogue.deduplicate_items_by_sku(
        stocked_items.filter(catalogue.requires_stock()),
        "product_id",
        "variant_row_id",
        "shop_stock",
    )


def reconcile_by_sku(
    snapshot: DataFrame,
    order_lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    cutover: datetime = rules.CUTOVER,
) -> DataFrame:
    """Reconcile stock using SKU-level demand, including SKUs missing from the snapshot.

    ``product_id`` and ``variant_row_id`` together identify the item, and ``item_count`` is the
    number of items sharing its SKU.
    """
    shop = resolve_sku_items(entry_fields, variants)
    pending_lines = orders.filter_lines_by_orders(
        order_lines, orders.get_pending_orders(order_lines, entry_fields, cutover)
    )
    demand = sum_by_sku(pending_lines, entry_fields, variants, pending="quantity")
    status = (
        F.when(F.col("product_id").isNull(), "unknown_sku")
        .when(F.col("row_count").isNull(), "not_at_warehouse")
        .when(stock_gap() < 0, "short")
        .when(stock_gap() > 0, "surplus")
        .otherwise("ok")
    )
    return (
        snapshot.join(shop, "sku", "full")
        .join(demand, "sku", "left")
        .select(
            "sku",
            "product_id",
            "warehouse_stock",
            "shop_stock",
            F.zeroifnull("pending").alias("pending"),
            stock_gap().alias("gap"),
            status.alias("status"),
            "variant_row_id",
            "item_count",
        )
    )


def days_of_cover(
    feed_lines: DataFrame,
    order_lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    days: int = COVER_DAYS,
    cutover: datetime = rules.CUTOVER,
) -> DataFrame:
    """Compute days of cover and reorder units per snapshot SKU from free stock and recent sales."""
    age = feeds.latest_received_at(feed_lines) - F.col("date_added")
    is_recent_sale = (
        (age >= timedelta(0)) & (age < timedelta(days)) & (F.col("quantity") > 0)
    )
    pending_orders = materialize_with_stats(
        orders.get_pending_orders(order_lines, entry_fields, cutover).select("order_id")
    )
    flagged_lines = mark_matches(
        order_lines, pending_orders, "order_id", "is_pending"
    ).withColumn("is_recent_sale", is_recent_sale)
    demand = sum_by_sku(
        flagged_lines.filter(F.col("is_pending") | F.col("is_recent_sale")),
        entry_fields,
        variants,
        pending=F.when(F.col("is_pending"), F.col("quantity")),
        sold=F.when(F.col("is_recent_sale"), F.col("quantity")),
    )
    free_stock = F.zeroifnull("warehouse_stock") - F.zeroifnull("pending")
    units_sold = F.zeroifnull("sold")
    return (
        get_current_snapshot(feed_lines)
        .join(demand, "sku", "left")
        .select(
            "sku",
            free_stock.alias("free_stock"),
            units_sold.alias("units_sold"),
            F.try_divide(F.greatest(free_stock, F.lit(0)) * days, units_sold).alias(
                "cover_days"
            ),
            F.greatest(units_sold - free_stock, F.lit(0)).alias("reorder_units"),
        )
    )


def stock_valuation(
    snapshot: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    lookup_entries: DataFrame,
) -> DataFrame:
    """Value the stock on hand at cost and retail price, by category and brand, with subtotals."""
    fields = ("category_id", "brand_id", "cost_price", "price")
    stocked_items = catalogue.build_stocked_items(entry_fields, variants, *fields)
    units = F.col("warehouse_stock")
    on_hand = snapshot.filter(units > 0).join(
        catalogue.deduplicate_items_by_sku(stocked_items, *fields), "sku", "left"
    )
    return with_subtotals(
        catalogue.resolve_relations(on_hand, lookup_entries),
        {"category": "category", "brand": "brand"},
        sku_count=F.count("*"),
        units=total(units),
        cost_value=sum_money(units * F.col("cost_price")),
        retail_value=sum_money(units * F.col("price")),
        uncosted_units=total(F.when(F.col("cost_price").isNull(), units)),
    )
