"""Tests for the daily jobs, run individually and in sequence against shared tables."""

from datetime import date, timedelta
from functools import partial

import pytest

from parcelyard.jobs.daily_cycle import run_daily_cycle, run_log
from parcelyard.jobs.intake import FileRegistry, Intake
from parcelyard.jobs.loads import write_snapshot
from parcelyard.jobs.sku_updates import preview_sku_changes, update_skus
from parcelyard.jobs.warehouse_updates import (
    check_updates,
    correct_shop_stock,
    mark_dispatched_orders,
)
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds
from parcelyard.plans import exchange
from parcelyard.sources.batch_files import restore_folders
from parcelyard.sources.named_files import list_files
from parcelyard.sources.order_xml import parse_files
from parcelyard.sources.schemas import FEED_LINES_SCHEMA
from parcelyard.sources.shop import Shop
from tests.support import mark_exhaustive
from tests.support import tables as rows
from tests.support.compare import (
    assert_same_rows,
    run_named_sql_as_dicts,
    collect_tuples,
)
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

STOCK_HEADER = "Product Code,Available Stock"
CHANGE_HEADER = "product_id,product_attribute_id,sku"


@pytest.fixture
def workspace(make_shop, tmp_path):
    undelivered_xml = rows.web_orders(rows.web_order("in outbox"))
    shop = make_shop(
        entry_fields=rows.make_product("1", stock_level="7")
        + rows.make_product("2", stock_level="5"),
        product_variants=[rows.make_variant("2", "red", sku="RED", stock_level="0")],
        order_lines=[
            rows.line("new", quantity=2),
            rows.line("in outbox", quantity=1),
            rows.line("left", quantity=40, is_exported=True, is_sent=True),
        ],
        sku_changes=rows.make_csv_file(
            "s.csv", CHANGE_HEADER, "1,, New-1 ", "9,,Ab", ",gone,X", "torn"
        ),
        order_batches=[rows.make_batch("old.xml", "outbox", undelivered_xml)],
        tracking_feed=rows.make_csv_file(
            "t.csv", "Client Reference", "left", "left", "too,wide"
        ),
        stock_feed=rows.make_csv_file(
            "w.csv", STOCK_HEADER, "SKU-1,10", "New-1,11", "RED,0", '"torn'
        ),
    )
    return Workspace(shop, tmp_path / "work")


def read_latest_alert(workspace):
    latest_version = workspace.output("stock/alerts").latest()
    return workspace.spark.read.json(latest_version.path).first().asDict()


def append_stock_snapshot(workspace, offset_minutes, *records):
    received_at = rows.DEFAULT_TIMESTAMP + timedelta(minutes=offset_minutes)
    lines = rows.make_csv_file(
        f"w{offset_minutes}.csv", STOCK_HEADER, *records, received_at=received_at
    )
    rows.append_rows(workspace.source.folder, "stock_feed", lines)


def test_newly_dispatched_order_is_no_longer_pending(workspace):
    report_df = check_updates(workspace).report
    assert collect_tuples(report_df, "sku", "reason", "warehouse_stock") == [
        ("New-1", "unknown_sku", None)
    ]
    expected = {"run_date": "2017-06-21", "discrepancy_count": 1, "status": "warning"}
    assert read_latest_alert(workspace) == expected
    for feed, problem in (
        (feeds.TRACKING_FEED, "wrong_cell_count"),
        (feeds.STOCK_FEED, "broken_quoting"),
    ):
        assert collect_tuples(Intake(workspace, feed).quarantined(), "problem") == [
            (problem,)
        ]


def test_clean_run_writes_report_only_to_replace_existing_one(workspace):
    reports = workspace.output("stock/reports/run_date=2017-06-21")

    def read_latest_report():
        return collect_tuples(
            workspace.spark.read.parquet(reports.latest().path).drop("run_date")
        )

    append_stock_snapshot(workspace, 1, "SKU-1,10")
    check_updates(workspace)
    assert (reports.latest(), read_latest_alert(workspace)["status"]) == (None, "good")

    append_stock_snapshot(workspace, 2, "SKU-1,9")
    check_updates(workspace, link_prefix="edit/")
    assert read_latest_report() == [("SKU-1", "mismatch", 9, 7, 3, "edit/1/")]

    append_stock_snapshot(workspace, 3, "SKU-1,10")
    check_updates(workspace)
    assert read_latest_report() == []


def test_tracking_file_arriving_between_failure_and_retry_is_not_lost(workspace):
    assert not run_with_injected_failure(
        partial(mark_dispatched_orders, workspace, "first"), 3
    )
    late_file = rows.make_csv_file("late_20170601.csv", "Client Reference", "new")
    rows.append_rows(workspace.source.folder, "tracking_feed", late_file)

    assert collect_tuples(mark_dispatched_orders(workspace, "first"), "order_id") == [
        ("left",)
    ]
    processed_df = FileRegistry(workspace, feeds.TRACKING_FEED.name).processed.read()
    assert collect_tuples(processed_df, "file_name", "line_count") == [("t.csv", 4)]
    assert mark_dispatched_orders(workspace, day=date(2017, 6, 2)).isEmpty()
    assert collect_tuples(
        mark_dispatched_orders(workspace, day=date(2017, 6, 1)), "order_id"
    ) == [("new",)]
    assert mark_dispatched_orders(workspace).isEmpty()


def test_stock_is_corrected_unless_manual_review_is_needed(make_shop, tmp_path):
    stock_records = [
        "SKU-1,1",
        "SKU-2,4",
        "RED,3",
        "TWIN,9",
        "SKU-4,n/a",
        "SKU-5,-999999999",
        "SKU-6,6",
    ]
    shop = make_shop(
        entry_fields=[
            *rows.make_product("2"),
            *(
                row
                for product_id in "13456"
                for row in rows.make_product(product_id, stock_level="6")
            ),
        ],
        product_variants=[
            rows.make_variant("3", sku, sku=sku) for sku in ("RED", "TWIN", "TWIN")
        ],
        order_lines=[
            rows.line("A", quantity=3),
            rows.line("A", "5"),
            rows.line("left", "6"),
        ],
        tracking_feed=rows.make_csv_file("t.csv", "Client Reference", "left"),
        stock_feed=rows.make_csv_file("w.csv", STOCK_HEADER, *stock_records),
    )
    workspace = Workspace(shop, tmp_path / "work")
    assert not run_with_injected_failure(
        partial(correct_shop_stock, workspace, "first"), 6
    )
    corrections_df = correct_shop_stock(workspace, "first")
    assert sorted(
        collect_tuples(corrections_df, "sku", "old_stock", "new_stock", "outcome")
    ) == [
        ("RED", 6, 3, "corrected"),
        ("SKU-1", 6, -2, "corrected"),
        ("SKU-2", None, 4, "corrected"),
        ("SKU-4", 6, 6, "no_level"),
        ("SKU-5", 6, 6, "no_level"),
        ("TWIN", 6, 6, "shared_sku"),
    ]
    corrected_shop = workspace.shop()
    expected_changes = [("1", 764, "-2", None), ("2", 764, "4", None)]
    assert_same_rows(
        corrected_shop.entry_fields.exceptAll(shop.entry_fields), expected_changes
    )
    variants = collect_tuples(corrected_shop.product_variants, "sku", "stock_level")
    assert sorted(variants) == [("RED", "3"), ("TWIN", None), ("TWIN", None)]
    assert correct_shop_stock(workspace).filter("outcome = 'corrected'").isEmpty()

    post_sale_fields_df = shop.entry_fields.replace("6", "5", "field_value")
    post_sale_shop = workspace.reading(entry_fields=post_sale_fields_df).shop()
    stock_level_df = post_sale_shop.entry_fields.filter(
        "entry_id = '1' AND field_id = 764"
    )
    assert collect_tuples(stock_level_df, "field_value") == [("5",)]


def test_stale_correction_is_not_reapplied_when_stock_returns_to_old_level(
    make_shop, tmp_path
):
    shop = make_shop(
        entry_fields=rows.make_product("1", stock_level="5") + rows.make_product("2"),
        product_variants=[rows.make_variant("2", "red", sku="RED", stock_level="5")],
        stock_feed=rows.make_csv_file("w.csv", STOCK_HEADER, "SKU-1,9", "RED,9"),
    )

    def get_stock_levels(workspace):
        current_shop = workspace.shop()
        product_levels = collect_tuples(
            current_shop.entry_fields.filter("field_id = 764"), "field_value"
        )
        return product_levels + collect_tuples(
            current_shop.product_variants, "stock_level"
        )

    workspace = Workspace(shop, tmp_path / "work")
    correct_shop_stock(workspace)
    check_updates(workspace)
    assert get_stock_levels(workspace) == [("9",)] * 2
    post_sale_workspace = workspace.reading(
        entry_fields=shop.entry_fields.replace("5", "4"),
        product_variants=shop.product_variants.replace("5", "4"),
    )
    check_updates(post_sale_workspace)
    assert get_stock_levels(post_sale_workspace) == [("4",)] * 2
    assert get_stock_levels(workspace) == [("5",)] * 2


def test_sku_updates_modify_only_skus_and_are_idempotent(workspace):
    change_file = rows.make_csv_file(
        "v.csv", "sku,product_attribute_id", "CRIMSON, red"
    )
    rows.append_rows(workspace.source.folder, "sku_changes", change_file)
    unchanged_rows = [
        row
        for row in collect_tuples(workspace.source.entry_fields)
        if row[:2] != ("1", 1849)
    ]
    expected = [*unchanged_rows, ("1", 1849, "New-1", "new-1"), ("9", 1849, "Ab", "ab")]

    outcomes = sorted(row.outcome for row in preview_sku_changes(workspace).collect())
    assert outcomes == ["insert", "no_match", "update", "update"]
    for expected_count in (3, 0):
        assert (
            update_skus(workspace).filter("outcome != 'unchanged'").count()
            == expected_count
        )
        shop = workspace.shop()
        assert_same_rows(shop.entry_fields, expected)
        assert collect_tuples(shop.product_variants, "sku", "stock_level") == [
            ("CRIMSON", "0")
        ]


def test_stale_sku_change_file_is_ignored(workspace):
    update_skus(workspace)
    stale_file = rows.make_csv_file(
        "z.csv",
        CHANGE_HEADER,
        "1,,Old",
        received_at=rows.DEFAULT_TIMESTAMP - timedelta(1),
    )
    shop = workspace.source.replacing(
        sku_changes=workspace.spark.createDataFrame(stale_file, FEED_LINES_SCHEMA)
    )
    outcomes_df = update_skus(Workspace(shop, workspace.root)).filter(
        "handle = 'new-1'"
    )
    assert collect_tuples(outcomes_df, "sku", "outcome") == [("New-1", "unchanged")]


def test_snapshot_contains_updated_tables_as_plain_parquet(workspace):
    update_skus(workspace)
    mark_dispatched_orders(workspace)
    snapshot = Shop(workspace.spark, write_snapshot(workspace))
    current_shop = workspace.shop()
    for table in Shop.table_names():
        assert_same_rows(snapshot.checked(table), getattr(current_shop, table))


@pytest.mark.parametrize("stops", [(4, 4, 9, 11), *mark_exhaustive((), (2, 8, 9, 3))])
def test_each_job_reads_upstream_output_across_retries(workspace, stops):
    restore_folders(workspace.source.order_batches, workspace.folders)
    run_cycle = partial(run_daily_cycle, workspace, "today")
    for last_step in stops:
        assert not run_with_injected_failure(run_cycle, last_step)

    assert dict(run_cycle().collect()) == {
        "skus_changed": 2,
        "batches_uploaded": 1,
        "orders_exported": 1,
        "lines_dispatched": 1,
        "unknown_skus": 1,
        "stock_mismatches": 1,
    }
    assert len(run_log(workspace).output.versions()) == 4
    folder = workspace.folder(workspace.folders.warehouse)
    delivered_df = parse_files(
        list_files(workspace.spark, folder), folder, product_fields=["reference"]
    )
    references = collect_tuples(delivered_df, "order_id", "products.reference")
    assert sorted(references) == [("in outbox", []), ("new", ["New-1"])]
    flags = collect_tuples(
        workspace.order_lines(), "order_id", "is_exported", "is_sent", "is_dispatched"
    )
    assert sorted(flags) == [
        ("in outbox", False, True, False),
        ("left", True, True, True),
        ("new", True, True, False),
    ]


def test_cycle_matches_reference_sql_run_in_sequence(spark, data_dir, make_shop):
    table_names = (
        "order_lines",
        "entry_fields",
        "product_variants",
        "tracking_feed",
        "stock_feed",
    )
    tables = {name: rows.read_stored_rows(data_dir, name) for name in table_names}

    outcomes = run_named_sql_as_dicts("update_skus", data_dir)
    skus = {(row["target"], row["target_id"]): row["sku"] for row in outcomes}
    for variant in tables["product_variants"]:
        variant["sku"] = skus["variant", str(variant["row_id"])]
    tables["entry_fields"] = [
        row for row in tables["entry_fields"] if row["field_id"] != 1849
    ] + [
        {"entry_id": entry_id, "field_id": 1849, "field_value": sku}
        for (target, entry_id), sku in skus.items()
        if target == "product"
    ]
    ledger = run_named_sql_as_dicts("read_order_batches", data_dir)
    recovered_ids = {row["order_id"] for row in ledger if row["folder"] == "outbox"} - {
        ""
    }
    for line in tables["order_lines"]:
        line["is_sent"] = line["order_id"] in recovered_ids or line["is_sent"]
    updated_dir = make_shop(**tables).folder

    def count_matching(query_name, folder, column, *values):
        return sum(
            row[column] in values for row in run_named_sql_as_dicts(query_name, folder)
        )

    assert dict(exchange.daily_fulfilment_cycle(spark, data_dir).collect()) == {
        "skus_changed": count_matching(
            "update_skus", data_dir, "outcome", "inserted", "updated"
        ),
        "batches_uploaded": count_matching(
            "resume_outbox_delivery", data_dir, "action", "uploaded"
        ),
        "orders_exported": len(run_named_sql_as_dicts("ready_orders", updated_dir)),
        "lines_dispatched": count_matching(
            "mark_dispatched_orders", updated_dir, "changed", True
        ),
        "unknown_skus": count_matching(
            "check_updates", updated_dir, "reason", "unknown_sku"
        ),
        "stock_mismatches": count_matching(
            "check_updates", updated_dir, "reason", "mismatch"
        ),
    }
