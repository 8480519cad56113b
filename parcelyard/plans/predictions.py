"""Prediction queries backed by models trained on the shop's historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.models import (
    categories,
    demand,
    dispatch_time,
    stock_anomalies,
    weights,
)
from parcelyard.operators import catalogue, countries, tracking
from parcelyard.plans import stock
from parcelyard.sources.shop import ShopSource, Shop


def _get_products(shop: Shop, fields: tuple[str, ...]) -> DataFrame:
    products_df = catalogue.assemble_products(shop.entry_fields, *fields)
    return catalogue.resolve_relations(products_df, shop.lookup_entries)


def forecast_product_demand(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Forecast next week's unit demand per product and backtest on the last eight weeks."""
    return demand.forecast_demand(Shop.of(spark, data).order_lines)


def predict_dispatch_hours(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return predicted and actual hours to dispatch for recent orders."""
    shop = Shop.of(spark, data)
    return dispatch_time.predict_dispatch_hours(
        shop.order_lines,
        tracking.read_dispatch_times(shop.tracking_feed),
        countries.get_delivery_zones(shop.order_contacts, shop.shipping_countries),
        shop.entry_fields,
    )


def estimate_missing_weights(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Estimate each product's weight to impute missing values, which quotes treat as zero."""
    return weights.estimate_weights(_get_products(Shop.of(spark, data), weights.FIELDS))


def suggest_product_categories(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Predict each product's category to fill missing values and flag likely misclassifications."""
    return categories.suggest_categories(
        _get_products(Shop.of(spark, data), categories.FIELDS)
    )


def detect_stock_anomalies(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Detect anomalous stock movements per SKU, ranking likely losses and miscounts first."""
    return stock_anomalies.detect_anomalies(stock.stock_movements(spark, data))
