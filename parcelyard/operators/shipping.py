"""Quotes for shipment requests, and reports on rate card coverage, usage and cost recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import sum_money, total
from parcelyard.functions.times import truncate_to_month
from parcelyard.operators import rates
from parcelyard.operators.countries import assign_zones
from parcelyard.operators.orders import compute_order_totals

WEIGHT_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def prepare_shipping_requests(shipments: DataFrame, countries: DataFrame) -> DataFrame:
    """Flatten and deduplicate requests and add the destination zone. Supports streaming input."""
    requests = shipments.select(
        "shipment_id",
        "requested_at",
        F.col("to_address.country").alias("country"),
        F.col("parcel.weight").alias("weight"),
        F.col("ship_options.invoice_number").alias("order_id"),
        F.col("free_shipping").eqNullSafe(True).alias("free_shipping"),
        "chosen_tier",
    )
    return assign_zones(requests.dropDuplicates(["shipment_id"]), countries, "country")


def find_candidate_rates(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return one row per request and ``rate_id`` that covers its zone and weight."""
    return rates.with_offers(requests, rate_card, "weight").select(
        "shipment_id",
        "zone_code",
        "weight",
        F.explode("fitting_rates").alias("rate_id"),
    )


def with_shipping_options(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add the ``options`` shown to the buyer, in rank order; null if no rate applies."""
    options = F.when(F.col("free_shipping"), rates.add_free_tier()).otherwise(
        F.col("offers")
    )
    return rates.with_offers(requests, rate_card, "weight").withColumn(
        "options", options
    )


def explode_rate_options(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return one row per request and shipping option."""
    return with_shipping_options(requests, rate_card).select(
        "shipment_id", F.inline("options")
    )


def quote_requests(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return one quote per request with its options keyed by tier, plus the lowest and chosen."""
    selected_options = {
        "lowest": rates.lowest_offer("options"),
        "chosen": rates.offer_for_tier("chosen_tier", "options"),
    }
    return with_shipping_options(requests, rate_card).select(
        "shipment_id",
        "requested_at",
        "zone_code",
        F.zeroifnull(F.array_size("options")).alias("option_count"),
        *[
            option[field].alias(f"{prefix}_{field}")
            for prefix, option in selected_options.items()
            for field in ("tier_key", "price", "delivery")
        ],
        F.when(F.col("options").isNull(), rules.NO_RATES_MESSAGE).alias(
            "error_message"
        ),
        F.map_from_arrays("options.tier_key", "options").alias("options"),
    )


def unrated_shipments(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return the requests with no matching rate, each with the first ``reason`` that applies."""
    reason = (
        F.when(F.col("zone_code").isNull(), "no_zone")
        .when(F.col("heaviest_band").isNull(), "no_rates")
        .when(F.col("weight").isNull(), "no_weight")
        .when(F.col("weight") > F.col("heaviest_band"), "too_heavy")
    )
    return (
        rates.with_heaviest_band(requests, rate_card)
        .filter(reason.isNotNull())
        .select(
            "shipment_id",
            "country",
            "weight",
            "zone_code",
            "heaviest_band",
            reason.alias("reason"),
            F.lit(rules.NO_RATES_MESSAGE).alias("error_message"),
        )
    )


def summarize_band_usage(requests: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Count the requests for which each rate was eligible, offered, cheapest and chosen."""
    # Pre-aggregate requests with the same outcome before exploding to one row per rate.
    outcome_counts = (
        with_shipping_options(requests, rate_card)
        .groupBy(
            "fitting_rates",
            F.col("options.rate_id").alias("offered_rates"),
            rates.lowest_offer()["rate_id"].alias("cheapest_rate"),
            rates.offer_for_tier("chosen_tier", "options")["rate_id"].alias(
                "chosen_rate"
            ),
        )
        .count()
    )
    rate_id = F.col("rate_id")
    is_offered = F.array_contains("offered_rates", rate_id)
    metric_conditions = {
        "fitting": F.lit(True),
        "offered": is_offered,
        "cheapest": is_offered & (rate_id == F.col("cheapest_rate")),
        "chosen": rate_id == F.col("chosen_rate"),
    }
    usage = (
        outcome_counts.withColumn("rate_id", F.explode("fitting_rates"))
        .groupBy("rate_id")
        .agg(
            *[
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    return (
        rate_card.select("rate_id", "zone_code", "tier_key", "max_weight")
        .join(usage, "rate_id", "left")
        .fillna(0, list(metric_conditions))
    )


def compute_cost_recovery(
    requests: DataFrame, rate_card: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare shipping charged to buyers with the shop's cost for each order's latest request."""
    request_struct = F.struct(
        "requested_at", "zone_code", "weight", "free_shipping", "chosen_tier"
    )
    latest_requests = (
        requests.groupBy("order_id")
        .agg(
            F.max_by(request_struct, F.struct("requested_at", "shipment_id")).alias(
                "last"
            )
        )
        .select("order_id", "last.*")
    )
    cost = F.coalesce(
        rates.offer_for_tier("chosen_tier")["price"], rates.lowest_offer()["price"]
    )
    margin = F.col("shipping") - F.col("cost")
    return (
        rates.with_offers(latest_requests, rate_card, "weight")
        .filter(F.col("offers").isNotNull())
        .withColumn("cost", cost)
        .join(compute_order_totals(lines), "order_id")
        .groupBy(
            truncate_to_month("requested_at").alias("quote_month"),
            "zone_code",
            "free_shipping",
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_money("shipping").alias("charged"),
            sum_money("cost").alias("rate_cost"),
            sum_money(margin).alias("margin"),
            F.count_if(margin < 0).alias("undercharged_orders"),
        )
    )


def estimate_weight_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = WEIGHT_PERCENTILES
) -> DataFrame:
    """Estimate parcel weight percentiles per zone, using sketches that are merged across tasks."""
    probabilities = [percent / 100 for percent in percentiles]
    return (
        requests.filter(F.col("weight") > 0)
        .groupBy("zone_code")
        .agg(
            F.count("*").alias("shipment_count"),
            F.percentile_approx("weight", probabilities, QUANTILE_ACCURACY).alias(
                "weights"
            ),
        )
        .select("*", F.posexplode("weights").alias("at", "weight"))
        .select(
            "zone_code",
            F.get(F.lit(list(percentiles)), "at").alias("pct"),
            "shipment_count",
            "weight",
        )
    )
