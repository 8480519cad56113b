"""Enrich order lines with their product, option, SKU, barcode and unit price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import round_money, total
from parcelyard.functions.text import is_blank, null_if_blank
from parcelyard.operators.catalogue import (
    get_latest_options,
    is_shippable,
    get_product_fields,
)
from parcelyard.operators.joins import hint_hash_join_if_fits, lookup
from parcelyard.operators.orders import filter_merchandise_lines


def attach_products(
    lines: DataFrame, entry_fields: DataFrame, *fields: str
) -> DataFrame:
    """Add the given product fields to each line. They are null for unknown products."""
    return lookup(
        lines,
        hint_hash_join_if_fits(get_product_fields(entry_fields, *fields)),
        "product_id",
    )


def attach_variants(lines: DataFrame, variants: DataFrame, *columns: str) -> DataFrame:
    """Add the given option columns to each line as ``option_*``, joining on ``option_id`` only."""
    has_option = ~is_blank("option_id")
    options = hint_hash_join_if_fits(get_latest_options(variants, *columns))
    joined = lookup(lines.filter(has_option), options, "option_id")
    return joined.unionByName(lines.filter(~has_option), allowMissingColumns=True)


def with_line_details(
    lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    product: Sequence[str] = (),
    option: Sequence[str] = (),
) -> DataFrame:
    """Add each line's ``sku`` and the requested product fields and option columns.

    A line with an option never falls back to the product's SKU, which could ship the wrong size.
    """
    sku = F.when(is_blank("option_id"), F.col("sku")).otherwise(F.col("option_sku"))
    return (
        lines.transform(attach_variants, variants, "sku", *option)
        .transform(attach_products, entry_fields, "sku", *product)
        .withColumn("sku", sku)
        .drop("option_sku")
    )


def with_line_sku(
    lines: DataFrame, entry_fields: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add only ``sku``. It comes from either the product or the option, so one join is enough."""
    product_key = F.concat(F.lit("product "), "product_id")
    option_key = F.concat(F.lit("option "), "option_id")
    skus = (
        get_product_fields(entry_fields, "sku")
        .select(product_key.alias("article"), "sku")
        .union(get_latest_options(variants, "sku").select(option_key, "option_sku"))
    )
    join_key = F.when(is_blank("option_id"), product_key).otherwise(option_key)
    return lookup(lines.withColumn("article", join_key), skus, "article").drop(
        "article"
    )


def sum_by_sku(
    lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    by: Sequence[str] = (),
    **values: Column | str,
) -> DataFrame:
    """Sum ``values`` over merchandise lines, grouped by SKU and any additional ``by`` columns.

    Lines are pre-aggregated by product and option before the SKU lookup, so the joins process one
    row per item instead of one per line. Lines without a SKU are excluded.
    """
    item_totals = (
        filter_merchandise_lines(lines)
        .groupBy("product_id", "option_id", *by)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
    )
    return (
        with_line_sku(item_totals, entry_fields, variants)
        .filter(~is_blank("sku"))
        .groupBy("sku", *by)
        .agg(*[total(name).alias(name) for name in values])
    )


def with_line_prices(lines: DataFrame) -> DataFrame:
    """Add ``line_total`` and ``unit_price``. The latter is null if the quantity is null or zero."""
    unit_price = round_money(F.try_divide("line_amount", "quantity"))
    return lines.withColumns(
        {"line_total": F.col("line_amount"), "unit_price": unit_price}
    )


def resolve_line_identifiers(
    lines: DataFrame, entry_fields: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add the columns needed for picking: title, attributes, SKU, barcode and ``is_shippable``."""
    enriched_lines = with_line_details(
        lines,
        entry_fields,
        variants,
        product=("product_name", "isbn", "is_digital", "is_pre_order"),
        option=("attribute1", "attribute2", "ean"),
    )
    return enriched_lines.select(
        *lines.columns,
        F.col("product_name").alias("title"),
        F.col("option_attribute1").alias("attribute1"),
        F.col("option_attribute2").alias("attribute2"),
        "sku",
        F.coalesce(null_if_blank("option_ean"), null_if_blank("isbn"), F.lit("")).alias(
            "barcode"
        ),
        is_shippable().alias("is_shippable"),
    )


def enrich_lines(
    lines: DataFrame, entry_fields: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add prices and identifiers to order lines."""
    return with_line_prices(resolve_line_identifiers(lines, entry_fields, variants))
