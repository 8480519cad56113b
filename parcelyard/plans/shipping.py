"""Shipping queries: rates, quotes, parcels and shipping costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.jobs import quotes
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import orders, parcels, rates, shipping
from parcelyard.sources.shop import ShopSource, Shop


def _get_rate_card(shop: Shop) -> DataFrame:
    return rates.rate_card(shop.shipping_rates, shop.lookup_entries)


def _get_zoned_requests(shop: Shop) -> DataFrame:
    return shipping.prepare_shipping_requests(shop.shipments, shop.shipping_countries)


def _get_ready_parcel_contents(shop: Shop) -> DataFrame:
    ready_orders_df = orders.ready_orders(shop.order_lines, shop.entry_fields)
    lines_df = orders.filter_lines_by_orders(shop.order_lines, ready_orders_df)
    return parcels.get_parcel_contents(lines_df, shop.entry_fields)


def _get_ready_parcels(shop: Shop) -> DataFrame:
    return parcels.compute_order_weights(
        _get_ready_parcel_contents(shop), shop.order_contacts, shop.shipping_countries
    )


def rate_card(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return the fully populated rates, flagging those that are never offered or are mispriced."""
    return rates.audit_rate_card(_get_rate_card(Shop.of(spark, data)))


def candidate_rates(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return every eligible rate for each shipment, even when a narrower band also matches."""
    shop = Shop.of(spark, data)
    return shipping.find_candidate_rates(
        _get_zoned_requests(shop), _get_rate_card(shop)
    )


def shipment_rate_options(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return the rates offered for each shipment, one per tier, ranked by price."""
    shop = Shop.of(spark, data)
    return shipping.explode_rate_options(
        _get_zoned_requests(shop), _get_rate_card(shop)
    )


def quote_shipments(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Quote each shipment and return its zone, lowest rate and selected rate."""
    quotes_df = quotes.quote_shipments(Workspace.scratch(spark, data))
    return quotes_df.drop("requested_at", "options", "outcome")


def unrated_shipments(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return shipments that have no matching rate, with the reason."""
    shop = Shop.of(spark, data)
    return shipping.unrated_shipments(_get_zoned_requests(shop), _get_rate_card(shop))


def rate_band_usage(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Count how often each rate is eligible, offered, cheapest and selected."""
    shop = Shop.of(spark, data)
    return shipping.summarize_band_usage(
        _get_zoned_requests(shop), _get_rate_card(shop)
    )


def shipping_cost_recovery(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compare shipping fees paid by buyers with rate card prices, by month and zone."""
    shop = Shop.of(spark, data)
    return shipping.compute_cost_recovery(
        _get_zoned_requests(shop), _get_rate_card(shop), shop.order_lines
    )


def approx_parcel_weight_quantiles(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Estimate parcel weight quantiles per zone to help define weight bands."""
    return shipping.estimate_weight_quantiles(_get_zoned_requests(Shop.of(spark, data)))


def quote_ready_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return each ready order's catalogue weight and the cheapest rate to its delivery country."""
    shop = Shop.of(spark, data)
    return parcels.with_cheapest_rate(
        _get_ready_parcels(shop), _get_rate_card(shop)
    ).select(
        "order_id", "weight_grams", "unweighed_lines", "zone_code", "tier_key", "price"
    )


def parcel_consolidation(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute the savings from consolidating ready orders to the same address into one parcel."""
    shop = Shop.of(spark, data)
    return parcels.find_consolidation_savings(
        _get_ready_parcels(shop), _get_rate_card(shop)
    )


def split_overweight_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Split ready orders that exceed every rate's weight limit into multiple parcels."""
    shop = Shop.of(spark, data)
    return parcels.split_overweight(
        _get_ready_parcel_contents(shop),
        shop.order_contacts,
        shop.shipping_countries,
        _get_rate_card(shop),
    )
