"""Customer identity resolution and duplicate order detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.fingerprints import multiset_fingerprint
from parcelyard.functions.lines import is_goods
from parcelyard.functions.text import trim_lower, null_if_blank
from parcelyard.functions.times import seconds_between
from parcelyard.operators.components import connected_groups
from parcelyard.operators.joins import lookup
from parcelyard.operators.ordering import with_window_measures, last_before
from parcelyard.operators.orders import placed_at
from parcelyard.sources.scratch import checkpoint

RESUBMISSION_WINDOW = timedelta(minutes=30)

# Shorter phone numbers and all-zero numbers are treated as placeholders.
MIN_PHONE_DIGITS = 7


def get_order_buyers(contacts: DataFrame) -> DataFrame:
    """Return the ``buyer`` (trimmed, lowercased email) of each order that has an email."""
    buyers = contacts.select("order_id", trim_lower("email").alias("buyer"))
    return buyers.filter(F.col("buyer") != "")


def find_duplicate_orders(
    lines: DataFrame, contacts: DataFrame, max_gap: timedelta = RESUBMISSION_WINDOW
) -> DataFrame:
    """Return orders placed within ``max_gap`` of a previous one with the same buyer and basket."""
    basket_fingerprint = multiset_fingerprint(
        "product_id", null_if_blank("option_id"), "quantity", where=is_goods()
    )
    baskets = (
        lines.groupBy("order_id")
        .agg(
            placed_at(),
            F.count_if(is_goods()).alias("goods_lines"),
            basket_fingerprint.alias("basket"),
        )
        .filter(F.col("placed_at").isNotNull() & (F.col("goods_lines") > 0))
        .join(get_order_buyers(contacts), "order_id")
    )
    sort_keys = ["placed_at", "order_id"]
    return (
        with_window_measures(
            baskets,
            ["buyer", "basket"],
            sort_keys,
            previous=last_before(F.struct(*sort_keys)),
        )
        .filter(F.col("placed_at") - F.col("previous.placed_at") <= max_gap)
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            seconds_between("previous.placed_at", "placed_at").alias("gap_seconds"),
            "goods_lines",
        )
    )


def resolve_customer_identities(contacts: DataFrame) -> DataFrame:
    """Assign each order a customer, transitively linking orders by email or billing phone."""
    email = trim_lower("email")
    phone_digits = F.regexp_replace("billing_phone", "[^0-9]", "")
    is_valid_phone = (F.length(phone_digits) >= MIN_PHONE_DIGITS) & phone_digits.rlike(
        "[1-9]"
    )
    # Emails contain "@" and phone numbers do not, so the two key types cannot collide.
    match_keys = contacts.select(
        "order_id",
        F.when(email.contains("@"), email).alias("email"),
        F.when(is_valid_phone, phone_digits).alias("phone"),
    )
    # Nodes are keys, not orders, so a repeat customer adds one edge regardless of order count.
    components = connected_groups(
        match_keys.select(F.col("email").alias("a"), F.col("phone").alias("b"))
    )
    order_components = checkpoint(
        lookup(
            match_keys.withColumn("node", F.coalesce("email", "phone")),
            components,
            "node",
        ).select("order_id", "email", F.coalesce("group", "node").alias("group"))
    )
    customers = order_components.groupBy("group").agg(
        F.min("order_id").alias("first_order"),
        F.count("*").alias("orders"),
        F.count_distinct("email").alias("emails"),
    )
    return lookup(order_components, customers, "group").select(
        "order_id",
        F.coalesce("first_order", "order_id").alias("customer_key"),
        F.coalesce("orders", F.lit(1)).alias("group_orders"),
        F.zeroifnull("emails").alias("group_emails"),
    )
