"""Catalogue queries: products, sellable items, the product feed, SKUs and SKU changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.jobs import product_export, sku_updates
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import catalogue, product_feed, sku_changes, skus, stock
from parcelyard.sources.scratch import checkpoint
from parcelyard.sources.shop import ShopSource, Shop


def _items(shop: Shop, *extra_fields: str) -> DataFrame:
    base_fields = ("product_name", "sku", "isbn", "stock_level")
    products_df = catalogue.assemble_products(
        shop.entry_fields, *base_fields, *extra_fields
    )
    return catalogue.build_sellable_items(products_df, shop.product_variants)


def _get_items_with_lookups(shop: Shop) -> DataFrame:
    return catalogue.resolve_relations(
        _items(shop, "brand_id", "category_id"), shop.lookup_entries
    )


def _get_sku_edits(shop: Shop) -> DataFrame:
    changes_df = sku_changes.read_sku_changes(shop.sku_changes)
    return sku_changes.sku_edits(changes_df, shop.product_variants)


def _preview_sku_changes(shop: Shop) -> DataFrame:
    return sku_changes.preview_update(
        shop.sku_changes, shop.product_variants, shop.entry_fields
    )


def assemble_catalogue(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Build one typed row per product, including its brand and category."""
    return product_export.write_products(Workspace.scratch(spark, data))


def catalogue_items(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return one row per sellable item, with its description, codes and stock."""
    return _items(Shop.of(spark, data)).select(
        "product_id",
        "variant_row_id",
        "option_id",
        "description",
        "product_code",
        "ean",
        "stock",
    )


def export_product_feed(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Write the warehouse product feed to CSV and return the rows read back from the files."""
    return product_export.export_product_feed(Workspace.scratch(spark, data))


def feed_exclusions(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return the items excluded from the product feed, with the exclusion reason."""
    return product_feed.feed_exclusions(_items(Shop.of(spark, data), "available_from"))


def brand_and_class_codes(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Summarize the brand and classification codes in use, including collisions between names."""
    shop = Shop.of(spark, data)
    products_df = catalogue.assemble_products(
        shop.entry_fields, "brand_id", "category_id"
    )
    return product_feed.summarize_code_usage(
        catalogue.resolve_relations(products_df, shop.lookup_entries)
    )


def generate_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Generate a candidate SKU for each item from its brand, category and description."""
    return skus.generate_skus(_get_items_with_lookups(Shop.of(spark, data)))


def assign_missing_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Assign a new, unused SKU to each item that has none."""
    shop = Shop.of(spark, data)
    existing_skus_df = skus.get_skus_in_use(shop.entry_fields, shop.product_variants)
    return skus.assign_missing_skus(_get_items_with_lookups(shop), existing_skus_df)


def sku_collisions(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find SKUs shared by multiple items. Stock reconciliation sees only one item per SKU."""
    shop = Shop.of(spark, data)
    return skus.sku_collisions(
        catalogue.build_stocked_items(shop.entry_fields, shop.product_variants)
    )


def barcode_validation(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Validate each ISBN and variant EAN, and count the items that share each barcode."""
    shop = Shop.of(spark, data)
    return skus.validate_barcodes(shop.entry_fields, shop.product_variants)


def sku_change_dry_run(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Dry-run the SKU change files and return the outcome of each line."""
    shop = Shop.of(spark, data)
    return sku_changes.dry_run_changes(
        sku_changes.read_sku_changes(shop.sku_changes),
        sku_changes.get_stored_skus(shop.product_variants, shop.entry_fields),
    )


def update_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Apply the SKU change files and return every SKU row with its before and after values."""
    return sku_updates.update_skus(Workspace.scratch(spark, data))


def update_variant_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Preview the variants table with the SKU changes applied."""
    shop = Shop.of(spark, data)
    edits_df = _get_sku_edits(shop)
    return sku_changes.update_variant_skus(shop.product_variants, edits_df)


def upsert_product_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Preview the entry fields table with the SKU changes upserted."""
    shop = Shop.of(spark, data)
    edits_df = _get_sku_edits(shop)
    return sku_changes.upsert_product_skus(shop.entry_fields, checkpoint(edits_df))


def sku_history(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Build the effective-dated SKU history of each changed product or variant."""
    return sku_updates.write_sku_history(Workspace.scratch(spark, data))


def sku_change_impact(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Report which new SKUs would collide and how much warehouse stock would become unmatched."""
    shop = Shop.of(spark, data)
    snapshot_df = stock.get_current_snapshot(shop.stock_feed)
    return sku_changes.assess_change_impact(_preview_sku_changes(shop), snapshot_df)


def sku_relabel_groups(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Group SKUs that are connected by chains of renames in the change files."""
    return sku_changes.find_relabel_groups(_preview_sku_changes(Shop.of(spark, data)))
