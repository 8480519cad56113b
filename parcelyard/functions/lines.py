"""Predicates for filtering order lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.times import timestamp_literal


def is_goods() -> Column:
    """Match all lines except shipping charges and discounts, including those with no product id."""
    product_id = F.col("product_id")
    return product_id.isNull() | ~product_id.isin(rules.SHIPPING, rules.DISCOUNT)


def has_product_id() -> Column:
    """Match lines that reference a product, even one that is no longer in the catalogue."""
    product_id = F.col("product_id")
    return product_id.isNotNull() & ~product_id.isin(*rules.PSEUDO_PRODUCTS)


def is_pickable() -> Column:
    """Match product lines with a positive quantity."""
    return has_product_id() & (F.col("quantity") > 0)


def is_pending_fulfillment(cutover: datetime) -> Column:
    """Match open product lines added after the warehouse cutover."""
    return (
        (F.col("date_added") > timestamp_literal(cutover))
        & (F.col("fulfilment_status") == rules.OPEN_STATUS)
        & has_product_id()
    )


def has_flags(
    approved: bool | None = None,
    exported: bool | None = None,
    sent: bool | None = None,
    dispatched: bool | None = None,
) -> Column:
    """Match the given flag values. ``None`` skips a flag; a null flag matches neither boolean."""
    condition = F.lit(True)
    for step, expected in zip(
        rules.FULFILMENT_STEPS, (approved, exported, sent, dispatched)
    ):
        if expected is not None:
            condition &= F.col(f"is_{step}") == expected
    return condition


def is_pending_export() -> Column:
    """Match lines that are approved but not yet exported, sent or dispatched."""
    return has_flags(approved=True, exported=False, sent=False, dispatched=False)


def is_flag_set(step: str) -> Column:
    """Match lines whose flag for ``step`` is true, treating null as false."""
    return F.col(f"is_{step}").eqNullSafe(True)
