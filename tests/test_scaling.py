"""Tests that query plans scale to a large cluster: scans are pruned and skewed keys are split."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from parcelyard.jobs import outbox
from parcelyard.operators import flags, joins, line_details, ordering, orders
from parcelyard.plans import orders as order_queries
from parcelyard.plans import shipping as shipping_queries
from parcelyard.plans.directory import get_all_queries
from parcelyard.sources.shop import Shop
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    get_physical_plan,
    run_named_sql,
)

ROW_COUNT = 90_000

# Queries used by the shop's daily jobs.
DAILY_JOBS = """
    next_orders_to_ship send_orders check_updates export_product_feed quote_shipments update_skus
    order_totals enriched_order_lines pending_demand mark_dispatched_orders read_order_batches
    stock_manifest assemble_catalogue generate_skus shipment_rate_options stream_dispatch_updates
""".split()


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate cluster scale: disable auto-broadcast and lower AQE size thresholds to a few KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def skewed_lines(spark):
    """Return order lines where one third share an order ID and another third share a product ID."""

    def build_skewed_key(hot_remainder):
        is_hot = F.col("id") % 3 == hot_remainder
        return F.when(is_hot, 950).otherwise(F.col("id") % 20_000).cast("string")

    return spark.range(ROW_COUNT).select(
        F.xxhash64("id").alias("line_id"),
        build_skewed_key(0).alias("order_id"),
        build_skewed_key(1).alias("product_id"),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_product_join_handles_skew_between_two_aggregations(
    spark, sample_dir, skewed_lines
):
    fields_df = Shop(spark, sample_dir).entry_fields
    joined_df = line_details.attach_products(skewed_lines, fields_df, "sku", "price")
    aggregated_df = joined_df.groupBy("product_id").agg(
        F.max("line_id"), F.sum("price")
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_filter_lines_by_orders_handles_skew(skewed_lines):
    order_ids_df = skewed_lines.select("order_id").distinct()
    aggregated_df = (
        orders.filter_lines_by_orders(skewed_lines, order_ids_df)
        .groupBy("order_id")
        .max("line_id")
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_total_spreads_skewed_key_across_partitions(skewed_lines):
    counted_df = ordering.with_window_measures(
        skewed_lines, ["product_id"], ["line_id"], n=ordering.count_before()
    )
    partition_stats = (
        counted_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert (
        max(max_running_count for _, _, max_running_count in partition_stats)
        >= ROW_COUNT / 3
    )
    assert max(row_count for _, row_count, _ in partition_stats) < ROW_COUNT / 6


@pytest.mark.usefixtures("without_broadcasts")
def test_daily_jobs_match_reference_sql_without_broadcasts(spark, sample_dir):
    def assert_matches_sql(name):
        assert_same_rows(
            get_all_queries()[name](spark, sample_dir),
            run_named_sql(name, sample_dir)[1],
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(assert_matches_sql, DAILY_JOBS))


def test_order_documents_are_unchanged_without_broadcasts(spark, sample_dir, request):
    rows_with_broadcasts = order_queries.order_documents(spark, sample_dir).collect()
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(
        order_queries.order_documents(spark, sample_dir), rows_with_broadcasts
    )


def get_operators_above_scans(df, column):
    """For each scan that outputs `column`, return the operators up to the nearest aggregate."""
    scan_paths = []

    def visit(node, operators):
        name = (
            node.joinType().toString() if node.nodeName() == "Join" else node.nodeName()
        )
        operators = [] if name == "Aggregate" else [*operators, name]
        children = node.children()
        if children.isEmpty() and column in list(node.schema().fieldNames()):
            scan_paths.append(operators)
        for index in range(children.size()):
            visit(children.apply(index), operators)

    visit(df._jdf.queryExecution().optimizedPlan(), [])
    return scan_paths


@pytest.mark.parametrize(
    "name", ["daily_tracking_feed", "order_delivery_status", "stream_sent_batches"]
)
def test_order_lines_are_semi_joined_before_aggregation(spark, messy_dir, name):
    (operators,) = get_operators_above_scans(
        get_all_queries()[name](spark, messy_dir), "fulfilment_status"
    )
    assert "LeftSemi" in operators


def test_delivery_summary_aggregates_only_lines_of_its_orders(spark, messy_dir):
    delivery_plan_df = spark.createDataFrame(
        [("a.xml", "uploaded", "A")], ["file_name", "action", "order_id"]
    )
    summary_df = outbox.summarise(
        delivery_plan_df,
        delivery_plan_df.select("order_id"),
        Shop(spark, messy_dir).order_lines,
    )
    (operators,) = get_operators_above_scans(summary_df, "fulfilment_status")
    assert "LeftSemi" in operators


def test_lines_without_option_bypass_variant_join(spark, messy_dir):
    shop = Shop(spark, messy_dir)
    joined_df = line_details.attach_variants(
        shop.order_lines, shop.product_variants, "sku"
    )
    with_option, without_option = get_operators_above_scans(
        joined_df, "fulfilment_status"
    )
    assert "LeftOuter" in with_option and "LeftOuter" not in without_option


@pytest.mark.usefixtures("without_broadcasts")
def test_sort_merge_join_is_used_only_when_catalogue_is_too_large_to_hash(
    spark, messy_dir, monkeypatch
):
    hash_join_df = order_queries.enriched_order_lines(spark, messy_dir)
    assert "SortMergeJoin" not in get_executed_plan(hash_join_df)
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1)
    merge_join_df = order_queries.enriched_order_lines(spark, messy_dir)
    assert "ShuffledHashJoin" not in get_executed_plan(merge_join_df)
    assert_same_rows(hash_join_df, merge_join_df.collect())


def test_false_flag_predicate_is_pushed_down_through_flag_changes(spark, messy_dir):
    lines_df = Shop(spark, messy_dir).order_lines
    changes_df = spark.createDataFrame(
        [], flags.build_flag_changes(lines_df, lines_df, "sent").schema
    )
    current_df = flags.apply_flag_changes(lines_df, changes_df)
    undispatched_df = orders.filter_by_flags(current_df, dispatched=False)
    assert re.search(
        r"PushedFilters: .*is_dispatched,true", get_physical_plan(undispatched_df)
    )


def test_table_is_broadcast_only_when_below_size_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    for size, expect_broadcast in ((100, True), (1000, False)):
        lookup_df = spark.range(size).join(spark.range(size), "id")
        plan = get_physical_plan(
            spark.range(ROW_COUNT).join(
                joins.broadcast_if_small(lookup_df), "id", "left"
            )
        )
        assert ("BroadcastHashJoin LeftOuter" in plan) == expect_broadcast


def test_filtering_by_few_orders_does_not_shuffle_lines(spark, skewed_lines):
    order_ids_df = (
        spark.range(5_000_000)
        .filter("id % 1000000 = 7")
        .selectExpr("string(id) AS order_id")
    )
    plan = get_executed_plan(orders.filter_lines_by_orders(skewed_lines, order_ids_df))
    assert "hashpartitioning" not in plan


def test_ready_order_predicates_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(order_queries.ready_orders(spark, sample_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    for predicate in (
        "GreaterThan(date_added",
        "Not(EqualTo(is_sent,true))",
        "EqualTo(field_id,1675)",
    ):
        assert predicate in pushed_filters
    assert "line_amount" not in plan


def test_shipments_are_shuffled_only_to_deduplicate_retries(spark, sample_dir):
    plan = get_executed_plan(shipping_queries.shipment_rate_options(spark, sample_dir))
    shuffle_keys = set(re.findall(r"hashpartitioning\((\w+)", plan))
    assert shuffle_keys == {"shipment_id", "zone_code"}
    assert "SortMergeJoin" not in plan
    assert "street1" not in plan
