"""Build the rate card and look up shipping offers by zone and weight.

Offers change only at the upper bound of a weight band, so they are precomputed for each bracket
between consecutive bounds. This step reads only the rate card, whose size is independent of order
volume. Each parcel is then matched to its bracket with a broadcast range join, avoiding a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.functions.text import column
from parcelyard.operators.catalogue import get_lookup_names
from parcelyard.operators.joins import broadcast_if_small, lookup, opaque_join_key

OFFER_FIELDS = (
    "tier_key",
    "price_rank",
    "rate_id",
    "tier",
    "max_weight",
    "price",
    "delivery",
)


def rate_card(rates: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Drop rates with null fields and add ``tier``, lower-case ``tier_key`` and ``delivery``."""
    return (
        rates.dropna()
        .join(broadcast_if_small(get_lookup_names(lookup_entries, "tier")), "tier_id")
        .join(
            broadcast_if_small(get_lookup_names(lookup_entries, "estimate")),
            "estimate_id",
        )
        .select(
            "rate_id",
            "zone_code",
            "tier",
            F.lower("tier").alias("tier_key"),
            "max_weight",
            "price",
            F.col("estimate").alias("delivery"),
        )
    )


def audit_rate_card(rate_card: DataFrame) -> DataFrame:
    """Add each band's exclusive lower bound (``above_weight``) and a ``status``.

    A rate is ``shadowed`` if another rate for the same band always takes precedence, and
    ``undercut`` if a heavier band in the same tier costs less.
    """
    tier_window = Window.partitionBy("zone_code", "tier_key")
    weight_asc_window = tier_window.orderBy("max_weight", "price", "rate_id")
    weight_desc_window = tier_window.orderBy(F.desc("max_weight"), "price", "rate_id")
    is_shadowed = F.col("previous_weight").eqNullSafe(F.col("max_weight"))
    status = (
        F.when(is_shadowed, "shadowed")
        .when(F.min("price").over(weight_desc_window) < F.col("price"), "undercut")
        .otherwise("ok")
    )
    lower_bound = F.max(F.when(~is_shadowed, F.col("previous_weight"))).over(
        weight_asc_window
    )
    return rate_card.withColumn(
        "previous_weight", F.lag("max_weight").over(weight_asc_window)
    ).select(
        "rate_id",
        "zone_code",
        "tier",
        "tier_key",
        lower_bound.alias("above_weight"),
        "max_weight",
        "price",
        "delivery",
        status.alias("status"),
    )


def with_heaviest_band(df: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add ``heaviest_band``, the highest ``max_weight`` of any rate in the row's zone."""
    zone_limits = rate_card.groupBy("zone_code").agg(
        F.max("max_weight").alias("heaviest_band")
    )
    return lookup(df, broadcast_if_small(zone_limits), "zone_code")


def filter_rates_by_weight(rates: Column, weight: Column) -> Column:
    """Filter an array of rates to those whose ``max_weight`` is at least ``weight``."""
    return F.filter(rates, lambda rate: weight <= rate["max_weight"])


def first_rate_per_tier(candidates: Column) -> Column:
    """Deduplicate an array of rates sorted by preference, keeping the first of each tier."""
    tier_keys = candidates["tier_key"]
    return F.filter(
        candidates,
        lambda rate, i: F.array_position(tier_keys, rate["tier_key"]) == i + 1,
    )


def rank_rates(rates: Column) -> Column:
    """Convert rates to offers sorted by ascending price, with a 1-based ``price_rank``."""
    sorted_by_price = F.sort_array(
        F.transform(
            rates, lambda r: F.struct(r["price"], r["tier_key"], r.alias("rate"))
        )
    )

    def to_offer(entry: Column, index: Column) -> Column:
        rate = entry["rate"].withField("price_rank", index + 1)
        return F.struct(*[rate[name].alias(name) for name in OFFER_FIELDS])

    return F.transform(sorted_by_price, to_offer)


def build_weight_brackets(rate_card: DataFrame) -> DataFrame:
    """Return one row per zone and weight range ``(above, up_to]`` with its ``offers``.

    Each tier offers its lowest band that covers the range, with ties broken by lowest price.
    """
    rate_struct = F.struct(
        "max_weight", "price", "rate_id", "tier_key", "tier", "delivery"
    )
    return (
        rate_card.groupBy("zone_code")
        .agg(F.sort_array(F.collect_list(rate_struct)).alias("rates"))
        .withColumn("edges", F.array_distinct("rates.max_weight"))
        .select("*", F.posexplode("edges").alias("at", "up_to"))
        .withColumn(
            "candidates", filter_rates_by_weight(F.col("rates"), F.col("up_to"))
        )
        .select(
            "zone_code",
            F.get("edges", F.col("at") - 1).alias("above"),
            "up_to",
            F.col("candidates.rate_id").alias("fitting_rates"),
            rank_rates(first_rate_per_tier(F.col("candidates"))).alias("offers"),
        )
    )


def with_offers(
    parcels: DataFrame, rate_card: DataFrame, weight: Column | str
) -> DataFrame:
    """Add ``offers`` and ``fitting_rates`` for each row's zone and weight; null if none match."""
    zone_key = opaque_join_key("zone_code")
    brackets = (
        build_weight_brackets(rate_card)
        .withColumn("bracket_zone", zone_key)
        .drop("zone_code")
    )
    join_condition = (
        (F.col("zone_code") == F.col("bracket_zone"))
        & (column(weight) <= F.col("up_to"))
        & (F.col("above").isNull() | (column(weight) > F.col("above")))
    )
    return parcels.join(broadcast_if_small(brackets), join_condition, "left").select(
        *parcels.columns, "offers", "fitting_rates"
    )


def lowest_offer(offers: Column | str = "offers") -> Column:
    """Return the cheapest offer, which is the first in rank order."""
    return F.get(offers, 0)


def offer_for_tier(tier: Column | str, offers: Column | str = "offers") -> Column:
    """Return the offer for ``tier`` (case-insensitive), or null if there is none."""
    return F.get(
        offers, F.array_position(column(offers)["tier_key"], F.lower(tier)) - 1
    )


def add_free_tier(offers: Column | str = "offers") -> Column:
    """Prepend a free shipping offer with the same delivery estimate as the cheapest offer.

    Requires at least one existing offer. Replaces any paid tier that is also named "free".
    """
    free_fields = {
        "tier_key": F.lit("free"),
        "price_rank": F.lit(0),
        "tier": F.lit("Free Shipping"),
        "price": F.lit(0),
        "delivery": lowest_offer(offers)["delivery"],
    }
    free_offer = F.struct(
        *[free_fields.get(name, F.lit(None)).alias(name) for name in OFFER_FIELDS]
    )
    return F.concat(
        F.array(free_offer), F.filter(offers, lambda offer: offer["tier_key"] != "free")
    )
