"""Build the product feed: the catalogue in the warehouse system's import format."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.codes import brand_code, classification_code
from parcelyard.functions.numbers import net_of_vat, to_grams
from parcelyard.functions.text import empty_if_null, null_if_blank
from parcelyard.functions.times import timestamp_literal
from parcelyard.operators.ordering import numbered

# Sort by the parent product's name so that its variants stay together.
CATALOGUE_ORDER = ("product_name", "product_id", "variant_row_id")

# Feed columns in output order, mapped to the headers that the warehouse import expects.
HEADINGS = {
    "counter": "Counter",
    "product_id": "Symphony ID [Internal only]",
    "option_id": "Symphony Attribute ID [Internal only]",
    "product_code": "Product Code",
    "description": "Product Description",
    "stock_control_group": "Stock Control Group",
    "vat_code": "VAT Code",
    "price_ex_vat": "VatExclusivePrice",
    "price_inc_vat": "VatInclusivePrice",
    "supplier_code": "Supplier Code",
    "supplier_name": "Supplier Name",
    "cost_price": "Cost (Buying)Price",
    "supplier_currency": "Supplier Currency",
    "supplier_product_code": "Supplier Product Code",
    "ean": "EAN",
    "carton_quantity": "StandardCartonQuantity",
    "weight_grams": "Weight",
    "height": "Height",
    "width": "Width",
    "depth": "Depth",
    "classification_code": "Classification Code",
    "classification_name": "Classification Description",
    "brand_code": "Brand Code",
    "brand_name": "Brand Description",
    "manufacturer_code": "Manufacturer Code",
    "manufacturer_name": "Manufacturer Description",
}


def _is_available(as_of: datetime) -> Column:
    return F.col("available_from") < timestamp_literal(as_of)


def filter_available_products(products: DataFrame, as_of: datetime) -> DataFrame:
    """Keep products that went on sale before ``as_of``, dropping those without a valid date."""
    return products.filter(_is_available(as_of))


def filter_in_stock_items(items: DataFrame) -> DataFrame:
    """Keep items with non-null, non-zero stock, so the warehouse also sees oversold items."""
    return items.filter(F.col("stock") != 0)


def price_items(items: DataFrame, net_factor: Decimal = rules.NET_FACTOR) -> DataFrame:
    """Add prices with and without VAT and the weight in grams, defaulting nulls to 0."""
    numeric_columns = {
        "price_ex_vat": net_of_vat("price", "is_vat_free", net_factor),
        "price_inc_vat": F.col("price"),
        "cost_price": F.col("cost_price"),
        "weight_grams": to_grams("weight"),
    }
    return items.withColumns(
        {name: F.zeroifnull(expr) for name, expr in numeric_columns.items()}
    )


def assign_brand_codes(
    items: DataFrame, house_brand: str = rules.HOUSE_BRAND
) -> DataFrame:
    """Add ``brand_name`` and ``brand_code``, defaulting blank brands to ``house_brand``."""
    brand_name = F.coalesce(null_if_blank("brand"), F.lit(house_brand))
    return items.withColumns(
        {"brand_name": brand_name, "brand_code": brand_code(brand_name)}
    )


def assign_classification_codes(items: DataFrame) -> DataFrame:
    """Add ``classification_name`` and ``classification_code``, both derived from the category."""
    return items.withColumns(
        {
            "classification_name": empty_if_null("category"),
            "classification_code": classification_code("category"),
        }
    )


def number_feed_rows(items: DataFrame) -> DataFrame:
    """Sort items in catalogue order and add the row number as ``counter``."""
    return numbered(items, CATALOGUE_ORDER, "counter")


def product_feed(
    items: DataFrame,
    as_of: datetime = rules.FEED_AS_OF,
    house_brand: str = rules.HOUSE_BRAND,
    net_factor: Decimal = rules.NET_FACTOR,
) -> DataFrame:
    """Return one numbered row per available, in-stock sellable item, ordered by ``counter``."""
    feed_items = number_feed_rows(
        filter_in_stock_items(filter_available_products(items, as_of))
    )
    return (
        feed_items.transform(price_items, net_factor)
        .transform(assign_brand_codes, house_brand)
        .transform(assign_classification_codes)
        .withColumns(
            {
                "vat_code": F.lit(rules.VAT_CODE),
                "supplier_code": F.col("brand_code"),
                "supplier_name": F.col("brand_name"),
                "supplier_currency": F.lit(rules.CURRENCY),
                "supplier_product_code": F.lit(""),
                "carton_quantity": F.lit(0),
                "manufacturer_code": F.col("brand_code"),
                "manufacturer_name": F.col("brand_name"),
            }
        )
        .select(*HEADINGS)
    )


def feed_exclusions(items: DataFrame, as_of: datetime = rules.FEED_AS_OF) -> DataFrame:
    """Return the items excluded from the feed, each with the first ``reason`` that applies."""
    reason = (
        F.when(F.col("available_from").isNull(), "no_date")
        .when(~_is_available(as_of), "not_yet_available")
        .when(F.col("stock").isNull(), "no_stock_figure")
        .when(F.col("stock") == 0, "sold_out")
    )
    return items.select(
        "product_id", "variant_row_id", "product_code", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def summarize_code_usage(
    products: DataFrame, house_brand: str = rules.HOUSE_BRAND
) -> DataFrame:
    """List each brand and category in use with its code and the number of names sharing it."""
    products_with_codes = assign_classification_codes(
        assign_brand_codes(products, house_brand)
    )
    code_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{prefix}_name").alias("full_name"),
            F.col(f"{prefix}_code").alias("short_code"),
        )
        for kind, prefix in (("brand", "brand"), ("category", "classification"))
    ]
    # The window runs after aggregation, on one row per name, so its input stays small.
    code_window = Window.partitionBy("kind", "short_code")
    return (
        products_with_codes.select(F.inline(F.array(*code_structs)))
        .groupBy("kind", "full_name", "short_code")
        .agg(F.count("*").alias("product_count"))
        .withColumn("names_sharing_code", F.count("*").over(code_window))
    )
