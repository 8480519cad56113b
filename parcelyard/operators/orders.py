"""Select orders and compute their totals.

An order is selected if at least one line satisfies every predicate, and all of its lines are then
included. For example, one physical line also selects the order's digital lines and charges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.lines import (
    is_pending_export,
    is_pending_fulfillment,
    has_flags,
    is_flag_set,
    is_goods,
)
from parcelyard.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from parcelyard.functions.times import month_key, timestamp_literal
from parcelyard.operators.catalogue import get_physical_product_ids
from parcelyard.operators.joins import lookup, materialize_with_stats
from parcelyard.operators.screens import bloom_filtered_lookup
from parcelyard.sources.schemas import STORED_MONTH_COLUMN
from parcelyard.sources.skipping import prune_by_keys


def filter_open_order_lines(
    lines: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return new product lines entered since the cutover, pruning earlier month partitions."""
    if STORED_MONTH_COLUMN in lines.columns:
        first_month = month_key(timestamp_literal(cutover))
        lines = lines.filter(F.col(STORED_MONTH_COLUMN) >= first_month).drop(
            STORED_MONTH_COLUMN
        )
    return lines.filter(is_pending_fulfillment(cutover))


def filter_by_flags(lines: DataFrame, **wanted: bool | None) -> DataFrame:
    """Filter lines by their ``approved``, ``exported``, ``sent`` and ``dispatched`` flags."""
    return lines.filter(has_flags(**wanted))


def filter_merchandise_lines(lines: DataFrame) -> DataFrame:
    """Return merchandise lines, excluding shipping charges and discounts."""
    return lines.filter(is_goods())


def filter_physical_lines(lines: DataFrame, entry_fields: DataFrame) -> DataFrame:
    """Return lines for products that are known not to be digital."""
    return lookup(
        lines, get_physical_product_ids(entry_fields), "product_id", "left_semi"
    )


def filter_warehouse_lines(
    lines: DataFrame, entry_fields: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return open lines for physical products, which qualify an order for warehouse fulfilment."""
    return filter_physical_lines(filter_open_order_lines(lines, cutover), entry_fields)


def get_distinct_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order, with its latest line date as ``order_date``."""
    return lines.groupBy("order_id").agg(F.max("date_added").alias("order_date"))


def ready_orders(
    lines: DataFrame, entry_fields: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return orders that are approved and ready for export."""
    return get_distinct_orders(
        filter_warehouse_lines(lines, entry_fields, cutover).filter(is_pending_export())
    )


def get_pending_orders(
    lines: DataFrame, entry_fields: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return orders that are sold but not dispatched, regardless of their other flags."""
    open_lines = filter_warehouse_lines(lines, entry_fields, cutover)
    return get_distinct_orders(filter_by_flags(open_lines, dispatched=False))


def get_orders_awaiting_dispatch(
    lines: DataFrame,
    entry_fields: DataFrame,
    tracked_orders: DataFrame,
    cutover: datetime = rules.CUTOVER,
) -> DataFrame:
    """Return exported orders that have no dispatched flag or tracking row, with ``placed_at``."""
    open_lines = filter_warehouse_lines(lines, entry_fields, cutover).filter(
        ~is_flag_set("dispatched")
    )
    exported_orders = get_distinct_orders(
        filter_by_flags(open_lines, approved=True, exported=True)
    )
    return (
        filter_lines_by_orders(
            lines, exported_orders.join(tracked_orders, "order_id", "left_anti")
        )
        .groupBy("order_id")
        .agg(placed_at(), F.bool_or(is_flag_set("dispatched")).alias("has_left"))
        .filter(~F.col("has_left"))
        .drop("has_left")
    )


def furthest_step() -> Column:
    """Return the 1-based index of the last step flagged on a line, or 0 if no flag is set."""
    steps = enumerate(rules.FULFILMENT_STEPS, 1)
    return F.greatest(
        *[is_flag_set(step).cast("int") * number for number, step in steps]
    )


def order_stage(step_number: Column) -> Column:
    """Return an aggregate for the name of an order's furthest step, defaulting to ``placed``."""
    return F.get(F.lit(["placed", *rules.FULFILMENT_STEPS]), F.max(step_number))


def _newest_first() -> list[Column]:
    return [F.desc("order_date"), F.asc("order_id")]


def get_latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent orders."""
    return orders.orderBy(*_newest_first()).limit(limit)


def filter_lines_by_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all lines of the given orders, which must be unique. Unrelated files are skipped."""
    return filter_lines_by_order_ids(
        lines, materialize_with_stats(orders.select("order_id"))
    )


def filter_lines_by_order_ids(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Like ``filter_lines_by_orders``, for an ``order_id``-only table with known size stats."""
    pruned_lines = prune_by_keys(lines, order_ids)
    if STORED_MONTH_COLUMN in lines.columns:
        # Stored history is bucketed by order_id, so joining directly on it avoids a shuffle.
        return pruned_lines.join(order_ids, "order_id", "left_semi").select(
            *lines.columns
        )
    return bloom_filtered_lookup(pruned_lines, order_ids, "order_id", "left_semi")


def placed_at() -> Column:
    """Return an aggregate for an order's placement time, which is its earliest line date."""
    return F.min("date_added").alias("placed_at")


def get_order_placement_times(lines: DataFrame) -> DataFrame:
    """Return each order's placement time, which is null if none of its lines has a date."""
    return lines.groupBy("order_id").agg(placed_at())


def _first_charge(product_id: str) -> Column:
    charge_line_id = F.when(F.col("product_id") == product_id, F.col("line_id"))
    return F.zeroifnull(F.min_by("line_amount", charge_line_id))


def totals() -> list[Column]:
    """Return the aggregates that compute an order's totals from its lines.

    ``line_amount`` already covers the full quantity. Only the first shipping line and the first
    discount line are counted; later ones are duplicates.
    """
    cart_total = sum_money(F.when(is_goods(), F.col("line_amount")))
    shipping = _first_charge(rules.SHIPPING)
    discount = -_first_charge(rules.DISCOUNT)
    return [
        F.count_if(is_goods()).alias("goods_lines"),
        cart_total.alias("cart_total"),
        shipping.alias("shipping"),
        discount.alias("discount"),
        (cart_total + shipping + discount).cast(MONEY_TOTAL_TYPE).alias("order_total"),
    ]


def compute_partial_totals(lines: DataFrame) -> DataFrame:
    """Compute per-order partial aggregates that ``merge_partial_totals`` can combine."""
    charge = F.struct("line_id", "line_amount")
    return lines.groupBy("order_id").agg(
        F.count_if(is_goods()).alias("goods_lines"),
        sum_money(F.when(is_goods(), F.col("line_amount"))).alias("cart_total"),
        F.min(F.when(F.col("product_id") == rules.SHIPPING, charge)).alias("shipping"),
        F.min(F.when(F.col("product_id") == rules.DISCOUNT, charge)).alias("discount"),
    )


def merge_partial_totals() -> list[Column]:
    """Return order-independent aggregates that merge rows from ``compute_partial_totals``."""
    return [
        total("goods_lines").alias("goods_lines"),
        sum_money("cart_total").alias("cart_total"),
        F.min("shipping").alias("shipping"),
        F.min("discount").alias("discount"),
    ]


def order_total_from_partials() -> Column:
    """Return the ``order_total`` expression for a row from ``compute_partial_totals``."""
    net_charges = F.zeroifnull("shipping.line_amount") - F.zeroifnull(
        "discount.line_amount"
    )
    return (
        (F.col("cart_total") + net_charges).cast(MONEY_TOTAL_TYPE).alias("order_total")
    )


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Compute the totals of each order in ``lines``."""
    return lines.groupBy("order_id").agg(*totals())


def build_shipping_queue(lines: DataFrame, orders: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent orders with their 1-based queue position and totals."""
    # The unpartitioned window is applied after the limit, so it sees at most that many rows.
    position = F.row_number().over(Window.orderBy(*_newest_first()))
    queue = get_latest_orders(orders, limit).withColumn("queue_position", position)
    return (
        lookup(lines, queue, "order_id", "inner")
        .groupBy("order_id", "queue_position", "order_date")
        .agg(*totals())
    )


def sum_pending_quantities(
    lines: DataFrame, entry_fields: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return the total quantity and order count per product across pending orders."""
    return sum_product_quantities(
        lines, get_pending_orders(lines, entry_fields, cutover)
    )


def sum_product_quantities(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the total quantity and order count per product across the given orders."""
    return (
        filter_lines_by_orders(filter_merchandise_lines(lines), orders)
        .groupBy("product_id")
        .agg(
            total("quantity").alias("quantity"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
