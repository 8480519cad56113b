"""Tests that bulk-order optimisations preserve co-purchase counts and rankings."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelyard.operators.baskets import find_co_purchased_products, join_in_blocks
from tests.support import mark_exhaustive
from tests.support.brute_force import top_co_purchases
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    collect_tuples,
)


@pytest.mark.parametrize("bulk_above", [6, *mark_exhaustive(1, 1000)])
def test_co_purchases_are_independent_of_bulk_threshold(spark, bulk_above):
    rng = Random(2)
    products = [f"p{n}" for n in range(90)]
    baskets = [
        set(rng.sample(products[:50], rng.choice([1, 2, 3, 5, 14]))) for _ in range(70)
    ]
    baskets += [
        set(products),
        set(products[30:]),
        set(products[30:]),
        set(products[70:80]),
    ]
    lines = [
        (str(order), product, 1)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    lines += lines[:20] + [
        ("0", "gift", 1),
        ("1", "gift", 1),
        ("0", "p89", 0),
        ("0", None, 1),
    ]
    lines_df = spark.createDataFrame(
        lines, "order_id string, product_id string, quantity int"
    )
    assert_same_rows(
        find_co_purchased_products(lines_df, 3, bulk_above),
        top_co_purchases(baskets, 3),
    )


def test_many_distinct_bulk_orders_are_counted_exactly(spark):
    rng = Random(3)
    products = [f"p{n}" for n in range(150)]
    baskets = [
        {*rng.sample(products, rng.randint(30, 70)), f"once{n}"} for n in range(25)
    ]
    lines = [
        (str(order), product, 1)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    lines_df = spark.createDataFrame(
        lines, "order_id string, product_id string, quantity int"
    )
    assert_same_rows(
        find_co_purchased_products(lines_df, 5, bulk_above=8),
        top_co_purchases(baskets, 5),
    )


def test_block_join_spreads_large_order_across_partitions(spark):
    classes_df = spark.createDataFrame(
        [("big", n) for n in range(400)], ["order_id", "class"]
    )
    pairs_df = join_in_blocks(
        classes_df, classes_df.toDF("order_id", "partner_class"), side=40
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400**2 and max(partition_sizes) < 400**2 / 4


def test_full_catalogue_orders_avoid_pair_explosion(spark):
    product_count = 30_000
    lines_df = spark.range(3 * product_count).select(
        (F.col("id") % 3).cast("string").alias("order_id"),
        F.format_string("%05d", F.floor(F.col("id") / 3)).alias("product_id"),
        F.lit(1).alias("quantity"),
    )
    counts_df = (
        find_co_purchased_products(lines_df, partners=1)
        .groupBy("partner_id", "shared_orders")
        .count()
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("00000", 3, product_count - 1),
        ("00001", 3, 1),
    ]


def create_order_lines_df(spark, baskets):
    lines = [
        (str(order), product, 1)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    return spark.createDataFrame(
        lines, "order_id string, product_id string, quantity int"
    )


@pytest.mark.usefixtures("quick_plans")
def test_single_occurrence_pairs_are_not_shuffled(spark):
    # Baskets are the rows and columns of a grid, so no pair co-occurs twice within the grid.
    grid = [[f"p{row}-{column}" for column in range(10)] for row in range(10)]
    baskets = [*map(set, grid), *map(set, zip(*grid)), {"p0-0", "p0-1"}]
    result_df = find_co_purchased_products(create_order_lines_df(spark, baskets))
    assert count_shuffled_rows(result_df, "partner_id") < 10
    assert_same_rows(result_df, top_co_purchases(baskets, 5))


@pytest.mark.usefixtures("quick_plans")
def test_partitions_scale_with_pair_count_and_hot_key_is_counted_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr("parcelyard.operators.baskets.PAIRS_PER_TASK", 30)
    baskets = [{"hit", f"p{n % 50}", f"q{n % 60}"} for n in range(120)]
    baskets.append({"p0", "p1", "q0", "q1", "q50"})
    result_df = find_co_purchased_products(
        create_order_lines_df(spark, baskets), bulk_above=3
    )
    assert re.search(
        r"hashpartitioning\(product_id#\d+, part#\d+L, 12\)",
        get_physical_plan(result_df),
    )
    assert_same_rows(result_df, top_co_purchases(baskets, 5))


@pytest.mark.usefixtures("quick_plans")
def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    lines_df = create_order_lines_df(
        spark, [["a", "a", "", None], ["a", "", None], ["b"]]
    )
    lines_df = lines_df.withColumn("order_id", F.nullif("order_id", F.lit("0")))
    # Lines with a null order ID form one basket, which is excluded from the order count used for lift.
    assert_same_rows(
        find_co_purchased_products(lines_df),
        [("", "a", 1, 2, 1.0), ("a", "", 1, 2, 1.0)],
    )
    assert find_co_purchased_products(lines_df.limit(0)).isEmpty()
