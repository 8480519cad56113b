"""Data quality for catalogue codes: SKU generation, collision detection and barcode validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.codes import normalize_barcode, barcode_status, generate_sku
from parcelyard.functions.numbers import total
from parcelyard.functions.text import is_blank, trim_upper
from parcelyard.operators.catalogue import get_product_fields
from parcelyard.operators.joins import lookup
from parcelyard.operators.ordering import with_window_measures, count_before, sum_before
from parcelyard.operators.summaries import with_group_size
from parcelyard.sources.scratch import checkpoint

ITEM_KEY = ("product_id", "variant_row_id")

# Matches a SKU ending in a hyphen and a positive integer; captures the prefix and the number.
NUMBERED_SKU_PATTERN = r"(?s)\A(.*)-([1-9][0-9]{0,17})\z"


def _propose_skus(items: DataFrame) -> DataFrame:
    proposed_sku = generate_sku("description", "brand", "category")
    return checkpoint(items.select(*ITEM_KEY, proposed_sku.alias("proposed_sku")))


def generate_skus(items: DataFrame) -> DataFrame:
    """Generate a ``proposed_sku`` for every sellable item and count the items that share it."""
    return with_group_size(_propose_skus(items), "proposed_sku", "shared_by")


def get_skus_in_use(entry_fields: DataFrame, variants: DataFrame) -> DataFrame:
    """Return every stored ``sku`` and its ``product_id``, catalogued or not, keeping duplicates."""
    return get_product_fields(entry_fields, "sku").unionByName(
        variants.select("product_id", "sku")
    )


def get_catalogue_skus(entry_fields: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the distinct SKUs of catalogue products and their variants."""
    skus = get_skus_in_use(entry_fields, variants).filter(~is_blank("sku"))
    catalogue_products = get_product_fields(entry_fields, "product_name")
    return (
        lookup(skus, catalogue_products, "product_id", "left_semi")
        .select("sku")
        .distinct()
    )


def assign_missing_skus(items: DataFrame, used_skus: DataFrame) -> DataFrame:
    """Assign each item without a code its proposed SKU plus the lowest suffix not in ``used_skus``.

    Suffixes are computed without iteration. The n-th item with a given proposed SKU gets the n-th
    free suffix, which is n plus the count of used suffixes with fewer than n free ones below them.
    """
    unassigned = _propose_skus(items.filter(is_blank("product_code")))
    used_suffixes = used_skus.filter(F.col("sku").rlike(NUMBERED_SKU_PATTERN)).select(
        F.regexp_extract("sku", NUMBERED_SKU_PATTERN, 1).alias("proposed_sku"),
        F.regexp_extract("sku", NUMBERED_SKU_PATTERN, 2)
        .try_cast("bigint")
        .alias("number"),
    )
    used_suffixes = lookup(
        used_suffixes,
        unassigned.select("proposed_sku").distinct(),
        "proposed_sku",
        "left_semi",
    )
    combined = unassigned.unionByName(
        used_suffixes.distinct(), allowMissingColumns=True
    ).withColumn("is_taken", F.col("number").isNotNull())
    ranked = with_window_measures(
        combined,
        ["proposed_sku", "is_taken"],
        ["number", *ITEM_KEY],
        ahead=count_before(),
    )
    free_suffixes_below = F.coalesce(F.col("number") - 1 - F.col("ahead"), "ahead")
    with_offsets = with_window_measures(
        ranked,
        ["proposed_sku"],
        [free_suffixes_below, F.desc("is_taken")],
        passed=sum_before(F.col("is_taken").cast("int")),
    )
    suffix = F.col("ahead") + F.col("passed") + 1
    return with_offsets.filter(~F.col("is_taken")).select(
        *unassigned.columns,
        F.concat_ws("-", "proposed_sku", suffix.cast("string")).alias("new_sku"),
    )


def sku_collisions(stocked_items: DataFrame) -> DataFrame:
    """Find SKUs shared by multiple stocked items, ignoring case and surrounding whitespace."""
    return (
        stocked_items.groupBy(trim_upper("sku").alias("sku_key"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("sku").alias("spelling_count"),
            F.min("product_id").alias("first_product_id"),
            total("shop_stock").alias("total_shop_stock"),
        )
        .filter(F.col("item_count") > 1)
    )


def validate_barcodes(entry_fields: DataFrame, variants: DataFrame) -> DataFrame:
    """Return every ISBN and variant EAN with its ``status`` and the number of owners sharing it."""
    isbns = get_product_fields(entry_fields, "isbn").select(
        F.lit("product"), "product_id", "isbn"
    )
    eans = variants.select(F.lit("variant"), F.col("row_id").cast("string"), "ean")
    barcodes = (
        isbns.union(eans)
        .toDF("origin", "owner_id", "barcode")
        .filter(~is_blank("barcode"))
        .withColumn("barcode", normalize_barcode("barcode"))
        .withColumn("status", barcode_status("barcode"))
    )
    return with_group_size(barcodes, "barcode", "shared_by")
