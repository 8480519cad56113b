"""Tests that a file redelivered under the same name is reprocessed if and only if it has changed."""

import os
from datetime import date, timedelta
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from parcelyard.jobs import polling
from parcelyard.jobs.intake import Intake
from parcelyard.jobs.warehouse_updates import mark_dispatched_orders
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds
from parcelyard.sources.versions import KeyedTable
from parcelyard.streaming.catalogue import SkuUpdates, StockLevels
from parcelyard.streaming.tracking import DispatchUpdates
from tests.support import tables as rows
from tests.support.compare import get_physical_plan, collect_tuples
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

STOCK_FILE = ("ProductStock.csv", "Product Code,Available Stock")
SKU_FILE = ("sku_dump.csv", "product_id,product_attribute_id,sku")
TRACKING_FILE = ("today.csv", "Client Reference")


@pytest.fixture
def workspace(make_shop, tmp_path):
    shop = make_shop(
        order_lines=list(map(rows.line, "ABBC")), entry_fields=rows.make_product("1")
    )
    return Workspace(shop, tmp_path / "work")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox, day_offset, file_name, *lines):
    (inbox / file_name).write_text("\n".join(lines))
    os.utime(
        inbox / file_name,
        ((rows.DEFAULT_TIMESTAMP + timedelta(days=day_offset)).timestamp(),) * 2,
    )


def test_rows_appended_to_stored_tracking_file_flag_new_orders(workspace):
    header, first_line, second_line = rows.make_csv_file(*TRACKING_FILE, "A", "C")
    for lines, expected in (
        ([header, first_line], [("A",)]),
        ([second_line], [("C",)]),
        ([], []),
    ):
        rows.append_rows(workspace.source.folder, "tracking_feed", lines)
        assert collect_tuples(mark_dispatched_orders(workspace), "order_id") == expected


def test_each_poll_logs_outcome_for_growing_file(workspace, inbox):
    poll = partial(polling.poll_tracking_files, workspace, str(inbox))
    write_inbox_file(inbox, 0, *TRACKING_FILE, "A", "too,wide")
    poll()
    write_inbox_file(inbox, 1, *TRACKING_FILE, "A", "too,wide", "B", "B")
    assert not run_with_injected_failure(poll, 4)
    poll()
    poll()
    assert sorted(collect_tuples(polling.tracking_log(workspace))) == [
        (1, "today.csv", "new", 1, 1),
        (2, "today.csv", "changed", 3, 2),
        (3, "today.csv", "unchanged", 3, 0),
    ]
    assert collect_tuples(
        Intake(workspace, feeds.TRACKING_FEED).quarantined(), "line_text"
    ) == [("too,wide",)]


def test_dated_run_opens_only_matching_files_and_catch_up_ingests_the_rest(
    workspace, inbox, opened_files
):
    fetch = partial(polling.fetch_tracking_files, workspace, str(inbox))
    write_inbox_file(
        inbox, 0, "t_20170621.csv", "No,Client Reference", "1,A", "2,A", "torn"
    )
    write_inbox_file(inbox, 0, "t_20170621.csv.tmp", "Client Reference", "C")
    write_inbox_file(inbox, 0, "late_20170620.csv", "Client Reference", "A", "C")
    write_inbox_file(inbox, 1, "t_20170622.csv", "Client Reference", "B")

    files_df, missing_dates = fetch(day=date(2017, 6, 19), until=date(2017, 6, 21))
    assert collect_tuples(files_df) == [("t_20170621.csv", "new", 2, 1)]
    assert missing_dates == [date(2017, 6, 19), date(2017, 6, 20)]
    assert opened_files() == ["t_20170621.csv"]

    fetch_today = partial(fetch, "today", date(2017, 6, 22))
    assert not run_with_injected_failure(fetch_today, 3)
    assert collect_tuples(fetch_today().files) == [("t_20170622.csv", "new", 1, 2)]
    assert set(opened_files()) == {"t_20170622.csv"}

    assert collect_tuples(fetch().files) == [("late_20170620.csv", "new", 2, 1)]
    assert collect_tuples(fetch().files) == []
    assert opened_files() == ["late_20170620.csv"]
    assert workspace.order_lines().filter("NOT is_dispatched").isEmpty()
    assert collect_tuples(
        Intake(workspace, feeds.TRACKING_FEED).quarantined(), "line_text"
    ) == [("torn",)]


def test_detects_overwrite_with_same_size_and_mtime(workspace, inbox, opened_files):
    def poll():
        log_df = polling.poll_tracking_files(workspace, str(inbox))
        return *collect_tuples(log_df, "action", "lines_flagged")[0], len(
            opened_files()
        )

    for order_id, expected in (
        ("A", ("new", 1)),
        ("B", ("changed", 2)),
        ("B", ("unchanged", 0)),
    ):
        write_inbox_file(inbox, 0, *TRACKING_FILE, order_id)
        assert poll() == (*expected, 1)
    assert poll() == ("unchanged", 0, 0)


def test_delivery_is_applied_once_when_overwritten_after_interrupted_poll(
    workspace, inbox
):
    poll = partial(polling.poll_feeds, workspace, str(inbox))
    poll()
    write_inbox_file(inbox, 0, *STOCK_FILE, "X,5", "Y,n/a", "Z,1", "torn")
    write_inbox_file(inbox, 0, *SKU_FILE, "1,,New", "2,,")
    poll()
    write_inbox_file(inbox, 1, *STOCK_FILE, "X,9", "Z,1.0")
    assert not run_with_injected_failure(poll, 3)
    write_inbox_file(inbox, 2, *STOCK_FILE, "X,5", "Y,n/a", "Z,1", "torn")
    poll()
    poll()

    log_rows = polling.change_log(workspace).unmerged().collect()
    assert sorted((row.delivered_at.day, *row[1:]) for row in log_rows) == [
        (21, "product", "1", "updated", "SKU-1", "New"),
        (21, "product", "2", "inserted", None, ""),
        (21, "stock", "X", "inserted", None, "5"),
        (21, "stock", "Y", "inserted", None, None),
        (21, "stock", "Z", "inserted", None, "1"),
        (22, "stock", "X", "updated", "5", "9"),
        (22, "stock", "Y", "deleted", None, None),
        (23, "stock", "X", "updated", "9", "5"),
        (23, "stock", "Y", "inserted", None, None),
    ]
    assert (
        collect_tuples(Intake(workspace, feeds.STOCK_FEED).quarantined(), "line_text")
        == [("torn",)] * 2
    )


def test_poll_passes_known_delivery_time_to_stock_load(workspace, inbox, monkeypatch):
    load_spy = Mock(wraps=polling.loads.take_stock_list)
    monkeypatch.setattr(polling.loads, "take_stock_list", load_spy)
    write_inbox_file(inbox, 0, *STOCK_FILE)
    polling.poll_feeds(workspace, str(inbox), rows.DEFAULT_TIMESTAMP)
    assert load_spy.call_args.args[2:] == (rows.DEFAULT_TIMESTAMP,)
    assert polling.change_log(workspace).read().isEmpty()


def test_incremental_sku_changes_are_joined_to_variants_once(
    make_shop, tmp_path, inbox, monkeypatch
):
    options = enumerate(["7", "7", None])
    variants = [
        {"product_id": "1", "row_id": row_id, "option_id": option_id}
        for row_id, option_id in options
    ]
    workspace = Workspace(make_shop(product_variants=variants), tmp_path / "work")
    original_merged_with = KeyedTable.merged_with
    plans = []

    def capture_merge_plan(table, changes):
        plans.append(get_physical_plan(changes))
        return original_merged_with(table, changes)

    monkeypatch.setattr(KeyedTable, "merged_with", capture_merge_plan)
    for day_offset, lines in enumerate([["1,7,A"], ["1,7,B", "1,7,", "1,8,C"]]):
        write_inbox_file(inbox, day_offset, *SKU_FILE, *lines)
        polling.poll_feeds(workspace, str(inbox))
    log_rows = collect_tuples(
        polling.change_log(workspace).read(), "target_id", "old_value", "new_value"
    )
    assert set(log_rows) == {
        ("0", None, "A"),
        ("1", None, "A"),
        ("0", "A", ""),
        ("1", "A", ""),
    }
    assert "product_variants" not in plans[-1]


def test_feed_is_read_only_when_file_listing_changes(workspace, inbox, monkeypatch):
    read_spy = Mock(wraps=polling.read_csv_lines)
    monkeypatch.setattr(polling, "read_csv_lines", read_spy)

    def poll():
        read_spy.reset_mock()
        polling.poll_feeds(workspace, str(inbox))
        return [call.kwargs["pattern"] for call in read_spy.call_args_list]

    write_inbox_file(inbox, 0, *STOCK_FILE, "X,5")
    poll()
    assert poll() == []
    # Both overwrites keep the same size and mtime; the second also leaves the content unchanged.
    for _ in range(2):
        write_inbox_file(inbox, 0, *STOCK_FILE, "X,7")
        assert poll() == ["ProductStock*.csv"]
        assert poll() == []
    assert len(workspace.output("polls/deliveries/stock_feed").versions()) == 2
    assert collect_tuples(
        polling.change_log(workspace).read(), "old_value", "new_value"
    ) == [("5", "7")]


def test_changes_are_reverted_when_file_is_removed_after_interrupted_poll(
    workspace, inbox
):
    poll = partial(polling.poll_feeds, workspace, str(inbox))
    write_inbox_file(inbox, 0, *STOCK_FILE, "X,5")
    poll()
    write_inbox_file(inbox, 1, "ProductStock2.csv", STOCK_FILE[1], "Y,1")
    assert not run_with_injected_failure(poll, 1)
    (inbox / "ProductStock2.csv").unlink()
    poll(delivered_at=rows.DEFAULT_TIMESTAMP + timedelta(days=2))
    log_df = polling.change_log(workspace).unmerged().orderBy("delivered_at")
    expected = [("X", "inserted"), ("Y", "inserted"), ("Y", "deleted")]
    assert collect_tuples(log_df, "target_id", "action") == expected


@pytest.mark.parametrize(
    "kind, feed, file, deliveries, columns, expected",
    [
        (
            StockLevels,
            feeds.STOCK_FEED,
            STOCK_FILE,
            ["X,5", "X,9"],
            ["stock_level", "is_current"],
            [(9, True)],
        ),
        (
            SkuUpdates,
            feeds.SKU_CHANGES_FEED,
            SKU_FILE,
            ["1,,Old", "1,,New"],
            ["sku"],
            [("New",)],
        ),
        (
            DispatchUpdates,
            feeds.TRACKING_FEED,
            TRACKING_FILE,
            ["A", "A\nB"],
            ["order_id", "dispatched_lines", "tracking_rows"],
            [("A", 1, 1), ("B", 2, 1), ("C", 0, 0)],
        ),
    ],
    ids=["stock", "SKUs", "tracking"],
)
def test_stream_ingests_overwritten_file(
    workspace, inbox, kind, feed, file, deliveries, columns, expected
):
    source = polling.Inbox(workspace, feed, str(inbox))
    for day_offset, records in enumerate(deliveries):
        write_inbox_file(inbox, day_offset, *file, records)
        result_df = kind(workspace).catch_up(source.stream(), inboxes=[source])
    assert sorted(collect_tuples(result_df, *columns)) == expected
    source.land()
    assert len(workspace.output(f"landed/{feed.name}").versions()) == len(deliveries)


def test_running_stream_polls_inbox_at_every_interval(workspace):
    active_query_counts = []

    def fake_land():
        active_query_counts.append(len(workspace.spark.streams.active))
        if len(active_query_counts) == 3:
            workspace.spark.streams.active[0].stop()

    stream_df = workspace.source.stream("sku_changes")
    SkuUpdates(workspace).run(
        stream_df, inboxes=[SimpleNamespace(land=fake_land)], every="1 second"
    )
    assert active_query_counts == [0, 1, 1]
