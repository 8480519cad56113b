"""Column expressions for warehouse codes: brands, classifications, SKUs and barcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.text import (
    column,
    empty_if_null,
    null_if_blank,
    null_if_empty,
    trim_upper,
)

# Separates the product name and each attribute in an item description.
DESCRIPTION_SEPARATOR = " - "

# Magazines use a different SKU format.
MAGAZINE_CATEGORY = "Magazine"
MAGAZINE_PREFIX = "MON-"


def abbreviate_words(text: Column | str) -> Column:
    """Concatenate the first three characters of each space-separated word."""
    return F.regexp_replace(text, "([^ ]{0,3})[^ ]* *", "$1")


def brand_code(brand: Column | str) -> Column:
    """``Orla & Daughters`` gives ``ORL&DAU``."""
    return F.upper(abbreviate_words(brand))


def classification_code(category: Column | str) -> Column:
    """``Home and Living`` gives ``HOME``."""
    return F.upper(F.substring_index(empty_if_null(category), " ", 1))


def generate_sku(
    description: Column | str, brand: Column | str, category: Column | str
) -> Column:
    """Build a readable SKU, e.g. ``ORL-FIEBAG-DEEPBLUE`` from ``Orla`` and ``Field Bag - Deep Blue``.

    Magazine SKUs use the full description instead, with spaces replaced by hyphens.
    """
    parts = F.split(description, DESCRIPTION_SEPARATOR)
    name = F.replace(F.replace(F.get(parts, 0), F.lit("& ")), F.lit("."))
    attributes = [F.translate(F.get(parts, index), " ", "") for index in (1, 2)]
    default_sku = F.concat_ws(
        "-", null_if_blank(brand).substr(1, 3), abbreviate_words(name), *attributes
    )
    magazine_sku = F.concat(F.lit(MAGAZINE_PREFIX), F.translate(description, " ", "-"))
    return F.upper(
        F.when(column(category) == MAGAZINE_CATEGORY, magazine_sku).otherwise(
            default_sku
        )
    )


def normalize_barcode(text: Column | str) -> Column:
    """Remove spaces and hyphens from a manually entered barcode."""
    return F.translate(text, " -", "")


def barcode_status(barcode: Column | str) -> Column:
    """Validate an EAN-13 barcode, returning ``valid``, ``bad_check_digit`` or ``bad_format``."""
    digits = column(barcode)
    checksum = sum(
        digits.substr(position, 1).try_cast("int") * (1 if position % 2 else 3)
        for position in range(1, 14)
    )
    return (
        F.when(~digits.rlike(r"\A[0-9]{13}\z"), "bad_format")
        .when(checksum % 10 == 0, "valid")
        .otherwise("bad_check_digit")
    )


def loose_order_id(text: Column | str) -> Column:
    """Normalize a possibly retyped order id: trim, uppercase and strip leading zeros."""
    return null_if_empty(F.ltrim(trim_upper(text), F.lit("0")))
