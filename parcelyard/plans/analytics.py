"""Business analytics queries: service levels, sales and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.operators import (
    baskets,
    countries,
    customers,
    sales,
    service_levels,
    tracking,
)
from parcelyard.sources.shop import ShopSource, Shop


def fulfilment_funnel(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute the monthly fulfilment funnel by order count and value."""
    return service_levels.fulfilment_funnel(Shop.of(spark, data).order_lines)


def dispatch_lead_times(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute order-to-dispatch lead times by month and delivery zone."""
    shop = Shop.of(spark, data)
    return service_levels.dispatch_lead_times(
        shop.order_lines,
        tracking.read_dispatch_times(shop.tracking_feed),
        countries.get_delivery_zones(shop.order_contacts, shop.shipping_countries),
    )


def daily_backlog(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Compute the end-of-day backlog of undispatched orders for each day since the cutover."""
    shop = Shop.of(spark, data)
    dispatches_df = tracking.read_dispatch_times(shop.tracking_feed)
    return service_levels.daily_backlog(shop.order_lines, dispatches_df)


def revenue_and_vat_rollup(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Aggregate approved merchandise sales, gross and net of VAT, by month and delivery country."""
    shop = Shop.of(spark, data)
    return sales.compute_revenue_and_vat(
        shop.order_lines, shop.order_contacts, shop.entry_fields
    )


def product_abc_classes(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Rank products by pick count and assign ABC classes for inventory planning."""
    return sales.assign_abc_classes(Shop.of(spark, data).order_lines)


def products_ordered_together(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return baskets.find_co_purchased_products(Shop.of(spark, data).order_lines)


def approx_product_buyers(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Estimate the distinct buyer count for each product, per month and overall."""
    shop = Shop.of(spark, data)
    return sales.estimate_distinct_buyers(shop.order_lines, shop.order_contacts)


def approx_best_selling_skus(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find SKUs that account for at least 0.1% of a month's order lines."""
    shop = Shop.of(spark, data)
    return sales.find_best_selling_skus(
        shop.order_lines, shop.entry_fields, shop.product_variants
    )


def duplicate_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find duplicate orders submitted by the same buyer within 30 minutes."""
    shop = Shop.of(spark, data)
    return customers.find_duplicate_orders(shop.order_lines, shop.order_contacts)


def customer_identity_groups(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Resolve customer identities by linking orders that share an email or billing phone."""
    return customers.resolve_customer_identities(Shop.of(spark, data).order_contacts)
