"""Corrections that set shop stock to warehouse stock minus units sold but not yet dispatched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import as_count
from parcelyard.operators.catalogue import field_id, is_field

# A stock level of more than nine digits would be read back as null.
MAX_STOCK_LEVEL = 999_999_999


def plan_corrections(reconciled: DataFrame) -> DataFrame:
    """Compute the ``new_stock`` and ``outcome`` for each SKU that is short or in surplus.

    A SKU is left unchanged for manual review if the warehouse reports no usable level
    (``no_level``) or if multiple items share it (``shared_sku``).
    """
    expected_stock = F.col("warehouse_stock") - F.col("pending")
    outcome = (
        F.when(
            expected_stock.isNull() | (F.abs(expected_stock) > MAX_STOCK_LEVEL),
            "no_level",
        )
        .when(F.col("item_count") > 1, "shared_sku")
        .otherwise("corrected")
    )
    return reconciled.filter(F.col("status").isin("short", "surplus")).select(
        "sku",
        "product_id",
        "variant_row_id",
        F.col("shop_stock").alias("old_stock"),
        F.when(outcome == "corrected", expected_stock)
        .otherwise(F.col("shop_stock"))
        .alias("new_stock"),
        outcome.alias("outcome"),
    )


def stock_edits(
    corrections: DataFrame, variants: DataFrame, entry_fields: DataFrame
) -> DataFrame:
    """Return the ``level`` to store for each corrected item and the source level it replaces.

    An edit applies only while the source level is unchanged. Once the shop records a sale or a
    delivery, the source level takes precedence again.
    """
    return _with_source_level(corrections, variants, entry_fields).select(
        "product_id",
        "variant_row_id",
        F.col("new_stock").cast("string").alias("level"),
        F.col("source_level").alias("replaces"),
    )


def find_stale_edits(
    edits: DataFrame, variants: DataFrame, entry_fields: DataFrame
) -> DataFrame:
    """Return the edits whose source level has changed, with a null ``level`` as a tombstone."""
    return (
        _with_source_level(edits, variants, entry_fields)
        .filter(~F.col("source_level").eqNullSafe(F.col("replaces")))
        .withColumn("level", F.lit(None).cast("string"))
        .select(*edits.columns)
    )


def _with_source_level(
    items: DataFrame, variants: DataFrame, entry_fields: DataFrame
) -> DataFrame:
    variant_levels = variants.select(
        F.col("row_id").alias("variant_row_id"),
        as_count("stock_level").alias("source_level"),
    )
    product_levels = entry_fields.filter(is_field("stock_level")).select(
        F.col("entry_id").alias("product_id"),
        as_count("field_value").alias("source_level"),
    )
    is_variant = F.col("variant_row_id").isNotNull()
    return (
        items.filter(is_variant)
        .join(variant_levels, "variant_row_id", "left")
        .unionByName(
            items.filter(~is_variant).join(product_levels, "product_id", "left")
        )
    )


def update_variant_stock(variants: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply stock edits to the variants table."""
    variant_edits = edits.select(
        F.col("variant_row_id").alias("row_id"), "level", "replaces"
    )
    new_level = F.when(
        as_count("stock_level").eqNullSafe(F.col("replaces")), F.col("level")
    )
    return (
        variants.join(variant_edits, "row_id", "left")
        .withColumn("stock_level", F.coalesce(new_level, "stock_level"))
        .select(*variants.columns)
    )


def upsert_product_stock(entry_fields: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply stock edits to the entry fields table, inserting a stock row if a product has none."""
    product_edits = edits.filter(F.col("variant_row_id").isNull()).withColumnRenamed(
        "product_id", "entry_id"
    )
    new_level = F.when(
        as_count("field_value").eqNullSafe(F.col("replaces")), F.col("level")
    )
    levels = (
        entry_fields.filter(is_field("stock_level"))
        .join(product_edits, "entry_id", "full")
        .withColumn("field_value", F.coalesce(new_level, "field_value"))
        .withColumn("field_id", F.lit(field_id("stock_level")))
    )
    return entry_fields.filter(~is_field("stock_level")).union(
        levels.select(*entry_fields.columns)
    )
