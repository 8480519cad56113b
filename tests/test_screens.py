"""Tests that Bloom-filtered joins match plain joins while shuffling few non-matching rows."""

import pytest
from pyspark.sql import functions as F

from parcelyard.operators import orders
from parcelyard.operators.screens import split_by_bloom_filter, bloom_filtered_lookup
from parcelyard.sources.scratch import materialize
from parcelyard.sources.shop import Shop
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    collect_tuples,
)

ROWS, EVERY = 20_000, 50


@pytest.fixture(autouse=True)
def no_table_is_small(quick_plans, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with a hot key (one third), some null keys and two collision-prone column names."""
    number = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 1000 != 1, F.col("id"))
    columns = {"number": number.cast("int"), "kind": F.lit("a"), "_word": F.lit("x")}
    return materialize(
        spark.range(ROWS).withColumns(columns).withColumnRenamed("id", "_bits")
    )


@pytest.fixture(scope="module")
def table(spark):
    """Return a lookup table with a wider `number` type and a non-matching `kind` in half its rows."""
    kind = F.when(F.col("id") % (2 * EVERY) == 0, "a").otherwise("b").alias("kind")
    numbers_df = spark.range(0, ROWS, EVERY)
    return materialize(
        numbers_df.select(
            F.col("id").alias("number"), kind, (-F.col("id")).alias("value")
        )
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filtered_lookup_matches_plain_join(rows, table, how):
    joined_df = bloom_filtered_lookup(rows, table, ["number", "kind"], how)
    assert joined_df.columns[: len(rows.columns)] == rows.columns
    assert_same_rows(
        joined_df, rows.join(table, ["number", "kind"], how).select(*joined_df.columns)
    )
    assert count_shuffled_rows(joined_df, "number") < ROWS / 20


def test_undersized_filter_has_more_false_positives_but_no_false_negatives(rows, table):
    match_count = rows.join(table, "number", "left_semi").count()
    large_filter_split, small_filter_split = (
        split_by_bloom_filter(rows, table, "number", words) for words in (1000, 20)
    )
    assert (
        large_filter_split.possible.count()
        < match_count + ROWS / 100
        < small_filter_split.possible.count()
        < ROWS
    )
    assert small_filter_split.strangers.join(table, "number", "left_semi").isEmpty()
    assert_same_rows(
        small_filter_split.possible.union(small_filter_split.strangers), rows
    )


def test_null_key_passes_filter_when_lookup_contains_null(rows):
    null_keys_df = rows.filter("number IS NULL")
    assert_same_rows(
        split_by_bloom_filter(
            rows, materialize(null_keys_df), "number"
        ).possible.filter("number IS NULL"),
        null_keys_df,
    )


def test_empty_lookup_leaves_all_rows_unmatched(rows, table):
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, materialize(table.limit(0)), "number"
    )
    assert (collect_tuples(candidates_df), unmatched_df.count()) == ([], ROWS)


@pytest.mark.parametrize("threshold, words", [("10m", 1000), ("-1", 1000), ("1", 2)])
def test_bloom_filter_is_skipped_when_not_beneficial(
    rows, table, configure, threshold, words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, "number", words)
    assert "Join" not in get_physical_plan(candidates_df) and unmatched_df.isEmpty()


def test_full_outer_join_is_rejected(rows, table):
    with pytest.raises(ValueError, match="full"):
        bloom_filtered_lookup(rows, table, "number", "full")


def test_filtering_by_scattered_orders_avoids_shuffling_unrelated_lines(
    spark, sample_dir
):
    lines_df = Shop(spark, sample_dir).order_lines
    expected_df = lines_df.filter(F.crc32("order_id") % EVERY == 0)
    filtered_df = orders.filter_lines_by_orders(
        lines_df, expected_df.select("order_id").distinct()
    )
    assert_same_rows(filtered_df, expected_df)
    assert (
        0
        < expected_df.count()
        <= count_shuffled_rows(filtered_df, "line_id")
        < lines_df.count() / 10
    )
