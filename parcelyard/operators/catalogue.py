"""Assemble products and their variants from the entity-attribute-value (EAV) field store."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.codes import DESCRIPTION_SEPARATOR
from parcelyard.functions.numbers import as_count, as_money, as_number
from parcelyard.functions.text import column, is_blank, empty_if_null, null_if_blank
from parcelyard.functions.times import as_time
from parcelyard.operators.joins import broadcast_if_small, lookup
from parcelyard.sources.scratch import materialize

# Maps each product field to its id in the field store and the parser for its text value.
FIELDS = {
    "product_name": (75, column),
    "sku": (1849, column),
    "isbn": (1693, column),
    "is_digital": (1675, column),
    "is_pre_order": (1191, column),
    "is_vat_free": (964, column),
    "price": (761, as_money),
    "cost_price": (1287, as_money),
    "stock_level": (764, as_count),
    "weight": (815, as_number),
    "width": (1851, as_number),
    "height": (1852, as_number),
    "depth": (1853, as_number),
    "available_from": (619, as_time),
    "brand_id": (1695, column),
    "category_id": (642, column),
}


def field_id(name: str) -> int:
    """Return the id of a product field in the field store."""
    return FIELDS[name][0]


def is_field(name: str) -> Column:
    """Return whether a field store row holds the named field."""
    return F.col("field_id") == field_id(name)


@cache
def _aggregate_field_text(name: str) -> Column:
    return F.max(F.when(is_field(name), F.col("field_value"))).alias(name)


@cache
def _cast_field(name: str, text: str) -> Column:
    _, parse = FIELDS[name]
    return parse(text).alias(name)


def _pivot_fields(
    entry_fields: DataFrame, names: list[str], *extra_aggs: Column
) -> DataFrame:
    return (
        entry_fields.filter(F.col("field_id").isin([field_id(name) for name in names]))
        .groupBy(F.col("entry_id").alias("product_id"))
        .agg(*map(_aggregate_field_text, names), *extra_aggs)
        .withColumns({name: _cast_field(name, name) for name in names})
    )


def get_product_fields(entry_fields: DataFrame, *names: str) -> DataFrame:
    """Return the named fields, typed, for every entry with any of them, in the catalogue or not."""
    if len(names) > 1:
        return _pivot_fields(entry_fields, list(names))
    # An entry has one row per field, so a single field needs no shuffle.
    return entry_fields.filter(is_field(names[0])).select(
        F.col("entry_id").alias("product_id"), _cast_field(names[0], "field_value")
    )


def get_physical_product_ids(entry_fields: DataFrame) -> DataFrame:
    """Return the ids of products explicitly marked non-digital. A missing flag does not count."""
    products = get_product_fields(entry_fields, "is_digital")
    return products.filter(F.col("is_digital") == "no").select("product_id")


def assemble_products(entry_fields: DataFrame, *names: str) -> DataFrame:
    """Return one row per entry with a ``product_name`` row, with the named fields (default all)."""
    selected_fields = list(names or FIELDS)
    is_listed = F.bool_or(is_field("product_name")).alias("is_listed")
    products = _pivot_fields(
        entry_fields, list(dict.fromkeys(["product_name", *selected_fields])), is_listed
    )
    return products.filter("is_listed").select("product_id", *selected_fields)


def get_lookup_names(lookup_entries: DataFrame, kind: str) -> DataFrame:
    """Return the named lookup entries of one kind, as columns ``<kind>_id`` and ``<kind>``."""
    return lookup_entries.filter(
        (F.col("entry_kind") == kind) & F.col("entry_name").isNotNull()
    ).select(F.col("entry_id").alias(f"{kind}_id"), F.col("entry_name").alias(kind))


def resolve_relations(products: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Replace the ``brand_id`` and ``category_id`` foreign keys, if present, with their names."""
    for kind in ("brand", "category"):
        if f"{kind}_id" in products.columns:
            names = broadcast_if_small(get_lookup_names(lookup_entries, kind))
            products = lookup(products, names, f"{kind}_id").drop(f"{kind}_id")
    return products


def is_shippable() -> Column:
    """Return true unless the product is marked digital or pre-order. Null flags count as unset."""
    return ~(
        F.col("is_digital").eqNullSafe("yes") | F.col("is_pre_order").eqNullSafe("yes")
    )


def requires_stock() -> Column:
    """Return true unless the product is marked digital."""
    return ~F.col("is_digital").eqNullSafe("yes")


def classify_products(products: DataFrame) -> DataFrame:
    """Add the warehouse's ``stock_control_group``."""
    group = F.when(is_shippable(), "STOCK").otherwise("NON-STOCK")
    return products.withColumn("stock_control_group", group)


def assemble_catalogue(entry_fields: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Return one wide, typed row per catalogue product, with brand and category names."""
    return classify_products(
        resolve_relations(assemble_products(entry_fields), lookup_entries)
    )


def expand_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one item row per product variant, and one per product without variants."""
    variant_items = variants.select(
        "product_id",
        F.col("row_id").alias("variant_row_id"),
        "option_id",
        "attribute1",
        "attribute2",
        F.col("sku").alias("variant_sku"),
        as_count("stock_level").alias("variant_stock"),
    )
    # An inner join can split a skewed product with many variants; a single outer join cannot.
    # This reads the products twice, so materialize them to avoid recomputation.
    products = materialize(products)
    without_variants = products.select("product_id").join(
        variants.select("product_id").distinct(), "product_id", "left_anti"
    )
    return lookup(
        variant_items.unionByName(without_variants, allowMissingColumns=True),
        products,
        "product_id",
        "inner",
    )


def with_item_details(items: DataFrame) -> DataFrame:
    """Add each item's ``description``, ``product_code``, ``ean`` and ``stock``.

    A variant is a standalone item only if ``attribute1`` is not blank. Otherwise it uses the
    parent product's code and stock, and its ``option_id`` is set to null.
    """
    is_standalone = ~is_blank("attribute1")
    product_code = F.when(is_standalone, F.col("variant_sku")).otherwise(F.col("sku"))
    parts = [
        empty_if_null("product_name"),
        null_if_blank("attribute1"),
        null_if_blank("attribute2"),
    ]
    return items.withColumns(
        {
            "option_id": F.when(is_standalone, F.col("option_id")),
            "description": F.concat_ws(DESCRIPTION_SEPARATOR, *parts),
            "product_code": product_code,
            "ean": F.coalesce(null_if_blank("isbn"), product_code),
            "stock": F.when(is_standalone, F.col("variant_stock")).otherwise(
                F.col("stock_level")
            ),
        }
    )


def build_sellable_items(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Return every item with its product's columns and its item details."""
    return with_item_details(expand_variants(products, variants))


def build_stocked_items(
    entry_fields: DataFrame,
    variants: DataFrame,
    *fields: str,
    zero_falls_back: bool = False,
) -> DataFrame:
    """Return every item with a non-blank ``sku``, along with its ``shop_stock``.

    Both columns use the variant's value if present and fall back to the product's. A variant stock
    of 0 is treated as missing only if ``zero_falls_back`` is set. The result also includes
    ``product_sku`` and the named product fields.
    """
    variant_stock = (
        F.nullifzero("variant_stock") if zero_falls_back else F.col("variant_stock")
    )
    products = assemble_products(entry_fields, "sku", "stock_level", *fields)
    items = expand_variants(products, variants).select(
        "product_id",
        "variant_row_id",
        F.col("sku").alias("product_sku"),
        F.coalesce(null_if_blank("variant_sku"), "sku").alias("sku"),
        F.coalesce(variant_stock, "stock_level").alias("shop_stock"),
        *fields,
    )
    return items.filter(~is_blank("sku"))


def deduplicate_items_by_sku(items: DataFrame, *columns: str) -> DataFrame:
    """Keep each SKU's last item by product id and variant row id, and add its ``item_count``."""
    last_item = F.max(
        F.struct("product_id", "variant_row_id", F.struct(*columns).alias("item"))
    )
    per_sku = items.groupBy("sku").agg(
        last_item["item"].alias("item"), F.count("*").alias("item_count")
    )
    return per_sku.select("sku", "item.*", "item_count")


def get_latest_options(variants: DataFrame, *columns: str) -> DataFrame:
    """Return the named columns of the latest variant row for each option id, as ``option_*``."""
    return (
        variants.filter(~is_blank("option_id"))
        .groupBy("option_id")
        .agg(*[F.max_by(name, "row_id").alias(f"option_{name}") for name in columns])
    )
