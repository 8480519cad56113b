"""Tests that whole-order allocation matches a sequential reference implementation."""

from datetime import timedelta
from random import Random
from string import ascii_lowercase

import pytest

from parcelyard.operators import allocation
from parcelyard.plans import stock
from tests.support.brute_force import allocate_sequentially
from tests.support.compare import assert_same_rows, run_named_sql_as_dicts
from tests.support.tables import DEFAULT_TIMESTAMP

CLAIMS_SCHEMA = (
    "order_id string, sku string, quantity int, placed_at timestamp_ntz, supply bigint"
)


def allocate(spark, claims, orders):
    claims_df = spark.createDataFrame(claims, CLAIMS_SCHEMA)
    stock_df = claims_df.selectExpr("sku", "supply AS warehouse_stock").distinct()
    orders_df = spark.createDataFrame([(order,) for order in orders], "order_id string")
    return allocation.allocate_whole_orders(
        orders_df, claims_df.drop("supply"), stock_df
    )


@pytest.fixture
def walks(monkeypatch):
    """Record the row count of each group for every sequential allocation call in a test."""
    group_sizes = []
    original_settle = allocation._settle_in_turn

    def record_group_sizes(grouped_df):
        group_sizes.append(
            [row["count"] for row in grouped_df.groupBy("group").count().collect()]
        )
        return original_settle(grouped_df)

    monkeypatch.setattr(allocation, "_settle_in_turn", record_group_sizes)
    return group_sizes


def make_chained_claims(orders):
    """Build claims in which each order competes for one unit with each adjacent order.

    An order ID is a chain letter followed by the order's position in that chain.
    """
    return [
        (order, f"{order[0]}-sku{int(order[1:]) + offset}", 1, DEFAULT_TIMESTAMP, 1)
        for order in orders
        for offset in (0, 1)
    ]


def test_held_order_leaves_stock_available_for_later_orders(spark):
    supply = {"cup": 3, "jug": 1}
    demand = [
        ("a", "jug", 1),
        ("b", "cup", 3),
        ("b", "jug", 1),
        ("c", "cup", 2),
        ("d", "cup", 2),
    ]
    claims = [
        (order, sku, units, DEFAULT_TIMESTAMP, supply[sku])
        for order, sku, units in demand
    ]
    expected = [
        ("a", 1, True, 0),
        ("b", 4, False, 1),
        ("c", 2, True, 0),
        ("d", 2, False, 1),
    ]
    assert_same_rows(allocate(spark, claims, "abcde"), [*expected, ("e", 0, True, 0)])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "share", [0, 0.99], ids=["passes alone", "groups after two passes"]
)
def test_allocation_is_independent_of_pass_cutoff(spark, monkeypatch, share):
    monkeypatch.setattr(allocation, "WORTHWHILE_SHARE", share)
    rng = Random(8)
    supply = {"hot": 40, **{f"sku{n}": rng.randrange(12) for n in range(25)}}
    orders = {
        f"order{n}": DEFAULT_TIMESTAMP + timedelta(hours=rng.randrange(30))
        for n in range(120)
    }
    claims = [
        dict(
            order_id=order,
            sku=sku,
            quantity=rng.randint(1, 3),
            placed_at=placed_at,
            supply=supply[sku],
        )
        for order, placed_at in orders.items()
        for sku in rng.choices([*supply, *["hot"] * 12], k=rng.randint(1, 4))
    ]
    allocations_df = allocate(spark, claims, orders)
    assert_same_rows(allocations_df, allocate_sequentially(orders, claims))


@pytest.mark.usefixtures("quick_plans")
def test_separate_dependency_chains_are_allocated_in_parallel(spark, walks):
    orders = [f"{chain}{position:04d}" for chain in "xy" for position in range(1000)]
    claims = make_chained_claims(orders)
    claims += [
        (order, "plentiful", 1, DEFAULT_TIMESTAMP, len(orders)) for order in orders
    ]
    expected = [
        (order, 3, int(order[1:]) % 2 == 0, int(order[1:]) % 2) for order in orders
    ]
    assert_same_rows(allocate(spark, claims, orders), expected)
    assert list(map(len, walks)) == [2]


@pytest.mark.usefixtures("quick_plans")
def test_long_dependency_chain_is_allocated_in_chunks(spark, monkeypatch, walks):
    monkeypatch.setattr(allocation, "STRETCH_NEEDS", 35)
    orders = [f"x{position:02d}" for position in range(36)]
    expected = [
        (order, 2, int(order[1:]) % 2 == 0, int(order[1:]) % 2) for order in orders
    ]
    assert_same_rows(allocate(spark, make_chained_claims(orders), orders), expected)
    assert len(walks) == 2 and walks[0] == [36]


@pytest.mark.usefixtures("quick_plans")
def test_scarce_popular_sku_does_not_cause_group_skew(spark, monkeypatch, walks):
    monkeypatch.setattr(allocation, "POPULAR_ORDERS", 30)
    monkeypatch.setattr(allocation, "WORTHWHILE_SHARE", 0.99)
    orders = [
        f"{chain}{position}" for chain in ascii_lowercase for position in range(6)
    ]
    popular_claims = [
        (order, "popular", 1, DEFAULT_TIMESTAMP, 42)
        for order in orders
        if order[1] in "24"
    ]
    column_names = [column.split()[0] for column in CLAIMS_SCHEMA.split(",")]
    claims = [
        dict(zip(column_names, claim))
        for claim in make_chained_claims(orders) + popular_claims
    ]
    assert_same_rows(
        allocate(spark, claims, orders), allocate_sequentially(orders, claims)
    )
    assert max(map(max, walks)) <= len(claims) / len(ascii_lowercase)


def test_ready_orders_are_allocated(spark, data_dir):
    ready_ids = {
        row["order_id"] for row in run_named_sql_as_dicts("ready_orders", data_dir)
    }
    claims = [
        row
        for row in run_named_sql_as_dicts("stock_claims", data_dir)
        if row["order_id"] in ready_ids
    ]
    expected = allocate_sequentially(ready_ids, claims)
    assert_same_rows(stock.allocate_whole_orders(spark, data_dir), expected)
