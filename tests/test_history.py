"""Tests for order history upserts, flag preservation, partition pruning and data skipping."""

import re
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.jobs import history, reports
from parcelyard.jobs.order_export import build_delivery_receipt, send_orders
from parcelyard.jobs.warehouse_updates import check_updates
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import flags, orders
from parcelyard.plans.directory import get_all_queries
from parcelyard.sources import skipping, versions
from parcelyard.sources.schemas import ORDER_LINES_SCHEMA, STORED_MONTH_COLUMN
from parcelyard.sources.shop import Shop
from parcelyard.streaming.tracking import DispatchUpdates
from tests.support import tables as rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    get_physical_plan,
    count_scanned_rows,
    collect_tuples,
)
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

FULL_YEAR_LINES = [
    rows.line(
        f"WS-{10_000 + number}",
        date_added=datetime(2017, 1, 1) + timedelta(number / 12),
    )
    for number in range(4380)
    for _ in range(3)
]


@pytest.fixture
def workspace(make_shop, tmp_path):
    return Workspace(
        make_shop(entry_fields=rows.make_product("1")), tmp_path / "it's wörk 100%"
    )


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    """Return a workspace with a year of synced order lines and headers, and one exported order."""
    folder = tmp_path_factory.mktemp("year")
    headers = [
        {"order_id": line["order_id"], "date_added": line["date_added"]}
        for line in FULL_YEAR_LINES
    ]
    rows.write_tables(
        folder, order_contacts=headers[::3], entry_fields=rows.make_product("1")
    )
    for start in range(0, len(FULL_YEAR_LINES), 500):
        rows.append_rows(folder, "order_lines", FULL_YEAR_LINES[start : start + 500])
    workspace = Workspace(Shop(spark, folder), folder / "work")
    history.sync_order_history(workspace, buckets=4)
    history.sync_order_contacts(workspace)
    workspace.mark_orders("first", ids(spark, "WS-12000"), "exported")
    return workspace


def ids(spark, *order_ids):
    return spark.createDataFrame(
        [(order_id,) for order_id in order_ids], "order_id string"
    ).coalesce(1)


def merge(workspace, *lines, run_id=None):
    extract_df = workspace.spark.createDataFrame(
        list(lines), ORDER_LINES_SCHEMA
    ).coalesce(1)
    return history.sync_order_history(workspace, run_id, extract_df)


def assert_stored(workspace, lines):
    stored_df = workspace.order_lines().drop(STORED_MONTH_COLUMN)
    assert_same_rows(stored_df, [tuple(line.values()) for line in lines])


def test_merge_applies_shop_updates_and_preserves_warehouse_flags(workspace):
    unchanged, edited, moved, absent = (
        rows.line(order_id, is_sent=None) for order_id in "AABC"
    )
    merge(workspace, unchanged, unchanged, edited, moved, absent)
    workspace.mark_orders("run", ids(workspace.spark, "A"), "dispatched")

    edited |= {
        "is_approved": False,
        "quantity": None,
        "date_added": datetime(2017, 9, 1),
    }
    moved |= {"order_id": "D"}
    late_arrival = rows.line("A", date_added=None)
    changes = collect_tuples(
        merge(workspace, unchanged, edited, moved, late_arrival), "line_id", "change"
    )
    assert [change for _, change in sorted(changes)] == [
        "updated",
        "updated",
        "inserted",
    ]
    dispatched_flag = {"is_dispatched": True}
    assert_stored(
        workspace,
        [
            unchanged | dispatched_flag,
            edited | dispatched_flag,
            moved,
            absent,
            late_arrival,
        ],
    )
    assert merge(workspace, unchanged, edited, moved, late_arrival).isEmpty()


def test_merge_report_classifies_orders_with_single_anti_join(workspace):
    ready_line = rows.line("ready")
    lines_with_nulls = [
        rows.line("unsure", is_approved=None),
        rows.line("unknown", is_dispatched=None),
        rows.line("undated", date_added=None),
        rows.line("nameless") | {"product_id": None},
    ]
    merge(workspace, ready_line | {"is_approved": False}, rows.line("left"))
    workspace.mark_orders("run", ids(workspace.spark, "left"), "dispatched")
    report_df = history.build_merge_report(
        workspace, merge(workspace, ready_line, ready_line, *lines_with_nulls)
    )
    assert sorted(collect_tuples(report_df.drop("order_total"))) == [
        ("left", 0, 0, 1, False, False),
        ("nameless", 1, 0, 0, False, False),
        ("ready", 0, 1, 0, True, True),
        ("undated", 1, 0, 0, False, False),
        ("unknown", 1, 0, 0, False, False),
        ("unsure", 1, 0, 0, False, True),
    ]
    assert get_physical_plan(report_df).count("Join type: LeftAnti") == 1


def test_rejects_extract_with_missing_column(workspace):
    with pytest.raises(AnalysisException, match="quantity"):
        history.sync_order_history(
            workspace, extract=workspace.source.order_lines.drop("quantity")
        )
    assert not workspace.history.exists()


def test_preserves_flags_set_before_first_merge(workspace):
    line = rows.line("A")
    rows.append_rows(workspace.source.folder, "order_lines", [line])
    workspace.mark_orders("run", ids(workspace.spark, "A"), "sent")
    history.sync_order_history(workspace)
    assert_stored(workspace, [line | {"is_sent": True}])
    assert workspace.has_marked("run", "sent")


def test_merge_is_atomic_and_idempotent(workspace, monkeypatch):
    first_line = rows.line("A")
    second_line = rows.line("B")
    merge(workspace, first_line)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(versions, "create_marker", None)
        merge(workspace, first_line | {"quantity": 9}, second_line, run_id="tuesday")
    assert_stored(workspace, [first_line])

    retry_merge = partial(merge, workspace, second_line, run_id="tuesday")
    assert not run_with_injected_failure(retry_merge, 1)
    assert collect_tuples(retry_merge(), "order_id", "change") == [("B", "inserted")]
    assert_stored(workspace, [first_line, second_line])


def test_random_merges_and_compactions_match_in_memory_reference(
    workspace, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    rng, spark = Random(1), workspace.spark
    expected_by_id = {line["line_id"]: line for line in FULL_YEAR_LINES[:3000]}
    merge(workspace, *expected_by_id.values())
    (base_version,) = workspace.history.output.versions()
    for _ in range(4):
        updates = [
            dict(
                line,
                order_id=rng.choice("AB"),
                date_added=rng.choice([None, rows.DEFAULT_TIMESTAMP]),
            )
            for line in rng.sample([*FULL_YEAR_LINES[:3], *FULL_YEAR_LINES[-2:]], 3)
        ]
        merge(workspace, *updates)
        expected_by_id |= {line["line_id"]: line for line in updates}
    assert workspace.history.output.live_versions()[:-1] == [base_version]
    assert_stored(workspace, expected_by_id.values())

    history.compact_order_history(workspace, buckets=3)
    (compacted_version,) = workspace.history.output.live_versions()
    assert spark.read.parquet(compacted_version.path).count() == len(expected_by_id)
    assert_stored(workspace, expected_by_id.values())

    (marker,) = Path(compacted_version.path).glob("_parcelyard_*-in-3-buckets")
    spark.sql(f"DROP TABLE {marker.name[1:].partition('-')[0]}")
    assert_stored(Workspace(workspace.source, workspace.root), expected_by_id.values())


def test_flagging_few_orders_skips_most_history_rows(spark, year):
    order_ids_df = ids(spark, "WS-10007", "WS-14370", "WS-14371", "unknown")
    flagged_df = flags.build_flagged_lines(
        year.order_lines(), order_ids_df, "dispatched"
    )
    assert count_scanned_rows(flagged_df, "quantity") < len(FULL_YEAR_LINES) / 7
    expected_df = flags.build_flag_changes(
        year.source.order_lines, order_ids_df, "dispatched"
    )
    assert expected_df.count() == 9
    assert_same_rows(flagged_df.select("line_id"), expected_df.select("line_id"))


def test_flagging_one_day_with_mixed_id_formats_skips_most_rows(spark, workspace):
    lines_df = spark.range(120_000).select(
        F.col("id").alias("line_id"),
        F.expr("if(id % 16 = 0, '0000', 'WS-') || (100000 + id)").alias("order_id"),
        F.expr("timestamp_ntz '2017-01-01' + make_dt_interval(id div 330)").alias(
            "date_added"
        ),
    )
    extract_df = lines_df.to(StructType.fromDDL(ORDER_LINES_SCHEMA))
    history.sync_order_history(workspace, extract=extract_df, buckets=2)
    single_day_df = lines_df.filter("date_added = timestamp_ntz '2017-08-15'")
    flagged_df = flags.build_flagged_lines(
        workspace.order_lines(), single_day_df, "dispatched"
    )
    # Each file has ten Parquet pages; the one spanning both ID formats can never be skipped.
    assert count_scanned_rows(flagged_df, "quantity") < 120_000 / 5
    assert flagged_df.count() == 330


def test_flagging_one_week_and_an_outlier_skips_most_of_unbucketed_table(
    spark, year, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    order_ids_df = ids(
        spark, "WS-10007", *(f"WS-{number}" for number in range(14_290, 14_380))
    )
    changes_df = flags.build_flag_changes(
        year.source.order_lines, order_ids_df, "dispatched"
    )
    assert count_scanned_rows(changes_df, "line_id") < len(FULL_YEAR_LINES) / 10
    assert changes_df.count() == 3 * 91


def test_small_merge_skips_most_rows_and_returns_only_changes(spark, year):
    extract_df = spark.createDataFrame(
        [FULL_YEAR_LINES[5] | {"quantity": 2}, FULL_YEAR_LINES[6]], ORDER_LINES_SCHEMA
    )
    changes_df = history.merge_changes(year.order_lines(), extract_df, "line_id")
    assert count_scanned_rows(changes_df, "quantity") < len(FULL_YEAR_LINES) / 10
    assert collect_tuples(changes_df, "line_id", "quantity") == [
        (FULL_YEAR_LINES[5]["line_id"], 2)
    ]


def test_ready_orders_query_prunes_partitions_before_cutover(spark, year):
    ready_df = get_all_queries()["ready_orders"](spark, year.shop())
    assert re.search(
        rf"PartitionFilters: .*{STORED_MONTH_COLUMN}#\d+ >= 201703",
        get_physical_plan(ready_df),
    )
    source_ready_df = orders.ready_orders(
        year.source.order_lines, year.source.entry_fields
    )
    assert_same_rows(ready_df, source_ready_df.filter("order_id != 'WS-12000'"))


def test_lines_flags_and_headers_join_without_shuffle(year, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    accounts_df = reports.order_accounts(year)
    plan = get_executed_plan(accounts_df)
    assert "SortMergeJoin LeftAnti" in plan and "Exchange" not in plan
    assert dict(collect_tuples(accounts_df.groupBy("stage").count())) == {
        "approved": 4379,
        "exported": 1,
    }
    assert "Exchange" not in get_physical_plan(
        orders.compute_order_totals(year.order_lines())
    )


def test_control_totals_use_dynamic_partition_pruning(spark, year):
    flagged_df = year.mark_orders("first", ids(spark), "exported")
    totals_df = history.control_totals_for_changed_months(year, flagged_df)
    assert "dynamicpruning" in get_physical_plan(totals_df)
    assert count_scanned_rows(totals_df, "quantity") == 30 * 36 + 3
    assert collect_tuples(totals_df, "order_month", "line_count") == [
        (date(2017, 6, 1), 30 * 36)
    ]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_key_range_filter_keeps_all_non_null_keys(spark, monkeypatch, kind):
    monkeypatch.setattr(skipping, "MAX_RANGES", 5)
    values = [*range(90, 130), -7, 10**15, None] + ["", "é", "𝔘" * 40] * (
        kind == "string"
    )
    keys_df = spark.createDataFrame(
        [(value,) for value in values], f"key {kind}"
    ).coalesce(1)
    range_filter = skipping.build_key_range_filter(keys_df)
    assert_same_rows(keys_df.filter(range_filter), keys_df.dropna())
    assert keys_df.filter(skipping.build_key_range_filter(keys_df.limit(0))).isEmpty()


def test_key_range_filter_scans_large_numeric_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(number):
        rows_read.add(1)
        return (number,)

    keys_df = (
        spark.sparkContext.range(20_000, numSlices=2).map(count_row).toDF("key long")
    )
    range_filter = skipping.build_key_range_filter(keys_df)
    assert rows_read.value == 20_000
    assert spark.range(-10, 30_000).toDF("key").filter(range_filter).count() == 20_000


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [7, 7, None, 0, -7, -1234, -(2**63), 2**63 - 1],
        [10**15 + 5, *range(10**15 + 900_000, 10**15 + 900_300)],
        list(range(0, 100_000, 1001)),
        [10**15, 10**15 + 1009 * 1000],
    ],
)
def test_numeric_key_range_filter_keeps_keys_and_excludes_gaps(spark, values):
    keys_df = spark.createDataFrame(
        [(value,) for value in values], "key long"
    ).coalesce(1)
    gap_keys_df = spark.range(10**15 + 6, 10**15 + 900_000, 1000)
    assert_same_rows(
        keys_df.union(gap_keys_df).filter(skipping.build_key_range_filter(keys_df)),
        keys_df.dropna(),
    )


@pytest.mark.parametrize(
    "name, job",
    [
        (
            "send_orders",
            lambda workspace: build_delivery_receipt(send_orders(workspace)),
        ),
        ("check_updates", lambda workspace: check_updates(workspace).report),
        (
            "stream_dispatch_updates",
            lambda workspace: DispatchUpdates(workspace).catch_up(
                workspace.source.stream("tracking_feed")
            ),
        ),
    ],
)
def test_daily_jobs_read_orders_from_stored_history(
    spark, messy_dir, tmp_path, name, job
):
    shop = Shop(spark, messy_dir)
    workspace = Workspace(shop, tmp_path)
    history.sync_order_history(workspace)
    history.sync_order_contacts(workspace)
    empty_tables = {
        table: getattr(shop, table).limit(0)
        for table in ("order_lines", "order_contacts")
    }
    assert_matches_sql(job(workspace.reading(**empty_tables)), name, messy_dir)
