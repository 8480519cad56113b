"""Allocate warehouse stock to pending orders in FIFO order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.lines import is_goods
from parcelyard.functions.numbers import total
from parcelyard.functions.text import is_blank
from parcelyard.functions.times import TIMESTAMP_TYPE
from parcelyard.operators.catalogue import requires_stock
from parcelyard.operators.components import connected_groups
from parcelyard.operators.joins import lookup, materialize_with_stats
from parcelyard.operators.line_details import with_line_details
from parcelyard.operators.ordering import with_window_measures, sum_before
from parcelyard.operators.orders import (
    filter_lines_by_orders,
    get_order_placement_times,
)
from parcelyard.sources.scratch import checkpoint, materialize, materialize_and_count

QUEUE_ORDER = ("placed_at", "order_id")

# Fall back to sequential allocation when a pass resolves less than this fraction of unresolved rows.
WORTHWHILE_SHARE = 0.25
# Sequential allocation stops where a SKU with this many unresolved orders ahead may run out.
POPULAR_ORDERS = 100_000
# Demand rows allocated sequentially per group in one iteration, rounded up to a whole order.
STRETCH_NEEDS = 1_000_000
DECISIONS_PER_BATCH = 10_000


def stock_claims(
    lines: DataFrame, orders: DataFrame, entry_fields: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the given orders' lines that require stock, with their SKU and order placement time."""
    placement_times = materialize_with_stats(
        get_order_placement_times(filter_lines_by_orders(lines, orders))
    )
    goods_lines = lookup(
        lines.where(is_goods() & (F.col("quantity") > 0)),
        placement_times,
        "order_id",
        "inner",
    )
    return (
        with_line_details(goods_lines, entry_fields, variants, ["is_digital"])
        .where(~is_blank("sku") & requires_stock())
        .select("line_id", "order_id", "sku", "quantity", "placed_at")
    )


def _with_supply(claims: DataFrame, snapshot: DataFrame) -> DataFrame:
    with_stock = lookup(claims, snapshot.select("sku", "warehouse_stock"), "sku")
    return with_stock.select(
        *claims.columns, F.greatest("warehouse_stock", F.lit(0)).alias("supply")
    )


def allocate_to_lines(claims: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Allocate each SKU's stock to its lines in FIFO order and backorder any shortfall."""
    queued = with_window_measures(
        claims, ["sku"], [*QUEUE_ORDER, "line_id"], units_ahead=sum_before("quantity")
    )
    available = F.greatest(F.col("supply") - F.col("units_ahead"), F.lit(0))
    allocated = F.least(available, "quantity")
    return _with_supply(queued, snapshot).select(
        "line_id",
        "order_id",
        "sku",
        "quantity",
        "units_ahead",
        allocated.alias("allocated"),
        (F.col("quantity") - allocated).alias("backordered"),
    )


def allocate_whole_orders(
    orders: DataFrame, claims: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Decide which orders ship complete, with the same result as sequential FIFO allocation.

    Allocation is all-or-nothing, so each decision depends on all earlier ones. Most can still be
    resolved in parallel: an order ships if it fits even when every earlier unresolved order ships,
    and is held if it does not fit even when none does. Each pass resolves those orders and tightens
    the bounds for the rest. When dependency chains stall the passes, the remaining orders are split
    into groups that share no contested SKU. Groups run in parallel, each allocated sequentially.
    A task processes only a bounded prefix of each group's queue, and the remainder returns to the
    next pass. The size thresholds do not affect the result.
    """
    sku_quantities = claims.groupBy(*QUEUE_ORDER, "sku").agg(
        F.sum("quantity").alias("need")
    )
    demand = checkpoint(_with_supply(sku_quantities, snapshot))

    shippable_orders = _decide_allocations(demand).where("ships")
    with_prior_allocations = with_window_measures(
        lookup(demand, shippable_orders, "order_id"),
        ["sku"],
        QUEUE_ORDER,
        taken=sum_before(F.when(F.col("ships"), F.col("need"))),
    )
    shortage_count = F.count_if(F.col("taken") + F.col("need") > F.col("supply"))
    return (
        with_prior_allocations.unionByName(
            orders.select("order_id"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            total("need").alias("units"),
            (shortage_count == 0).alias("ships"),
            shortage_count.alias("short_skus"),
        )
    )


def _decide_allocations(demand: DataFrame) -> DataFrame:
    """Decide whether each order ``ships``, omitting orders that exceed a SKU's total supply.

    In unresolved rows, ``supply`` is the stock remaining after earlier resolved orders, ``rivals``
    is the number of earlier unresolved orders, and ``contested`` is their total demand.
    """
    infeasible_orders = (
        demand.where(F.col("need") > F.col("supply")).select("order_id").distinct()
    )
    feasible_demand = lookup(demand, infeasible_orders, "order_id", "left_anti")
    unresolved = with_window_measures(
        feasible_demand, ["sku"], QUEUE_ORDER, contested=sum_before("need")
    )
    resolved_dfs, previous_count = [], float("inf")
    while True:
        decisions = materialize(_resolve_by_bounds(unresolved))
        resolved_dfs.append(decisions.dropna().drop("needs"))
        unresolved_count = (
            decisions.where(F.col("ships").isNull()).agg(total("needs")).first()[0]
        )
        if not unresolved_count:
            break
        unresolved = _prune_resolved_orders(unresolved, resolved_dfs[-1])
        if unresolved_count > (1 - WORTHWHILE_SHARE) * previous_count:
            unresolved = materialize(unresolved)
            grouped = materialize(
                _with_contention_groups(
                    _take_prefix_before_hot_sku_stockout(unresolved)
                )
            )
            prefixes, prefix_row_count = materialize_and_count(
                _take_group_prefixes(grouped)
            )
            resolved_dfs.append(materialize(_settle_in_turn(prefixes)))
            unresolved_count -= prefix_row_count
            if not unresolved_count:
                break
            unresolved = _prune_resolved_orders(unresolved, resolved_dfs[-1])
        previous_count = unresolved_count
    return reduce(DataFrame.union, resolved_dfs)


def _resolve_by_bounds(unresolved: DataFrame) -> DataFrame:
    """Return each order's row count as ``needs``, and ``ships`` (null if still unresolved)."""
    need, supply = F.col("need"), F.col("supply")
    decision = F.when(F.bool_or(need > supply), False).when(
        F.bool_and(need + F.col("contested") <= supply), True
    )
    return unresolved.groupBy("order_id").agg(
        decision.alias("ships"), F.count("*").alias("needs")
    )


def _prune_resolved_orders(unresolved: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop resolved orders and subtract the units they ship from the supply of later orders."""
    need, ships = F.col("need"), F.col("ships")
    with_decisions = lookup(
        unresolved.drop("contested", "rivals"), decisions, "order_id"
    )
    return (
        with_window_measures(
            with_decisions.where(ships.isNull() | ships),
            ["sku"],
            QUEUE_ORDER,
            taken=sum_before(F.when(ships, need)),
            contested=sum_before(F.when(ships.isNull(), need)),
            rivals=sum_before(F.when(ships.isNull(), 1)),
        )
        .where(ships.isNull())
        .withColumn("supply", F.col("supply") - F.col("taken"))
        .drop("ships", "taken")
    )


def _may_run_out() -> Column:
    return F.col("need") + F.col("contested") > F.col("supply")


def _take_prefix_before_hot_sku_stockout(unresolved: DataFrame) -> DataFrame:
    """Return the queue prefix before the first order for which a hot SKU may be out of stock.

    A hot SKU would link all its orders into one skewed group. Within the prefix its supply is
    sufficient, so it links none. The prefix is never empty, because the cutoff order has
    unresolved orders ahead of it.
    """
    queue_key = F.struct(*QUEUE_ORDER)
    at_risk = unresolved.where(_may_run_out() & (F.col("rivals") >= POPULAR_ORDERS))
    # Collect the timestamp as a string to avoid time zone conversion.
    min_key = F.min(queue_key).cast("struct<placed_at: string, order_id: string>")
    if not (cutoff := at_risk.select(min_key).first()[0]):
        return unresolved
    placed_at = F.lit(cutoff.placed_at).cast(TIMESTAMP_TYPE).alias("placed_at")
    return unresolved.where(
        queue_key < F.struct(placed_at, F.lit(cutoff.order_id).alias("order_id"))
    )


def _with_contention_groups(unresolved: DataFrame) -> DataFrame:
    """Add ``group``: the connected component of orders linked by SKUs that may run out."""
    at_risk = unresolved.where(_may_run_out())
    order_node = F.concat(F.lit("order "), "order_id")
    sku_node = F.concat(F.lit("sku "), "sku")
    contested_demand = lookup(
        unresolved, at_risk.select("sku").distinct(), "sku", "left_semi"
    )
    components = connected_groups(
        contested_demand.select(order_node.alias("a"), sku_node.alias("b"))
    )
    grouped = lookup(unresolved.withColumn("node", order_node), components, "node")
    return grouped.withColumn("group", F.coalesce("group", "node"))


def _take_group_prefixes(grouped: DataFrame) -> DataFrame:
    """Keep all rows of the orders that start within their group's first ``STRETCH_NEEDS`` rows."""
    order_sizes = grouped.groupBy("group", *QUEUE_ORDER).agg(
        F.count("*").alias("needs")
    )
    queued = with_window_measures(
        order_sizes, ["group"], QUEUE_ORDER, ahead=sum_before("needs")
    )
    deferred_orders = queued.where(F.col("ahead") >= STRETCH_NEEDS).select("order_id")
    return lookup(grouped, deferred_orders, "order_id", "left_anti")


def _settle_in_turn(grouped: DataFrame) -> DataFrame:
    """Allocate each group sequentially, streaming its rows and keeping only per-SKU totals."""

    def iter_decisions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bool]]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, group_rows in groupby(rows, lambda row: row.group):
            allocated: Counter[str] = Counter()
            for order_id, order_rows in groupby(group_rows, lambda row: row.order_id):
                demand = list(order_rows)
                ships = all(
                    allocated[row.sku] + row.need <= row.supply for row in demand
                )
                if ships:
                    allocated.update({row.sku: row.need for row in demand})
                yield order_id, ships

    def allocate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decisions = iter_decisions(batches)
        while chunk := list(islice(decisions, DECISIONS_PER_BATCH)):
            yield pd.DataFrame(chunk, columns=["order_id", "ships"])

    return (
        grouped.repartition("group")
        .sortWithinPartitions("group", *QUEUE_ORDER)
        .select("group", "order_id", "sku", "need", "supply")
        .mapInPandas(allocate_partition, "order_id string, ships boolean")
    )
