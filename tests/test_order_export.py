"""Tests that orders are delivered to the warehouse exactly once, whichever step a run fails at."""

from datetime import datetime, timedelta
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from parcelyard.jobs.order_export import (
    build_delivery_receipt,
    resend_lost_orders,
    send_orders,
    write_previews,
)
from parcelyard.jobs.outbox import deliver_outbox
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import batches
from parcelyard.sources import batch_files
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.tables import has_small_inputs
from tests.support import mark_exhaustive
from tests.support import tables as rows
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

ORDER_LINES = [
    rows.line("007"),
    rows.line("007", "download"),
    rows.line("007", "shipping", is_sent=None),
    rows.line("A&B", date_added=rows.DEFAULT_TIMESTAMP + timedelta(days=1)),
    rows.line("only digital", "download"),
    rows.line("unapproved", is_approved=None),
    rows.line("at the cut-over", date_added=datetime(2017, 3, 26)),
    rows.line("exported before", is_exported=True),
]
READY_ORDER_IDS = ["007", "A&B"]
EXPORT_STEP_COUNT = 8
LEDGER_STEP_COUNT = 4


@pytest.fixture
def workspace(make_shop, tmp_path):
    products = rows.make_product("1") + rows.make_product("download", is_digital="yes")
    return Workspace(
        make_shop(order_lines=ORDER_LINES, entry_fields=products),
        tmp_path / "my wörk 100%",
    )


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).glob("[!.]*"))


def read_exported_order_ids(folder):
    trees = [ElementTree.parse(Path(folder) / name) for name in list_file_names(folder)]
    return sorted(
        element.text
        for tree in trees
        for element in tree.iterfind("web_order/order/order_id")
    )


def assert_orders_sent(workspace, orders):
    folders = workspace.folders
    assert read_exported_order_ids(folders.warehouse) == orders
    assert list_file_names(folders.sent) == list_file_names(folders.warehouse)
    assert list_file_names(folders.outbox) == list_file_names(folders.quarantine) == []
    sent_flags = {"is_exported": True, "is_sent": True}
    expected = [
        line | sent_flags if line["order_id"] in orders else line
        for line in ORDER_LINES
    ]
    assert_same_rows(
        workspace.order_lines(), [tuple(line.values()) for line in expected]
    )


def test_ready_orders_are_sent_once(workspace):
    assert run_with_injected_failure(
        lambda: send_orders(workspace), EXPORT_STEP_COUNT + 1
    )
    assert_orders_sent(workspace, READY_ORDER_IDS)
    assert send_orders(workspace).orders.isEmpty()
    assert_orders_sent(workspace, READY_ORDER_IDS)


@pytest.mark.parametrize("last_step", [3, 6, *mark_exhaustive(1, 2, 4, 5, 7, 8)])
def test_next_run_completes_interrupted_export(workspace, last_step):
    assert not run_with_injected_failure(lambda: send_orders(workspace), last_step)
    send_orders(workspace)
    assert_orders_sent(workspace, READY_ORDER_IDS)


def test_task_retries_do_not_send_duplicates(workspace):
    @F.udf("boolean")
    def fail_on_first_attempt(order_id):
        if order_id == READY_ORDER_IDS[-1] and TaskContext.get().attemptNumber() == 0:
            raise OSError("staged failure")
        return True

    lines_df = workspace.source.order_lines.filter(fail_on_first_attempt("order_id"))
    send_orders(
        Workspace(workspace.source.replacing(order_lines=lines_df), workspace.root)
    )
    assert_orders_sent(workspace, READY_ORDER_IDS)


def test_resumed_run_respects_limit(workspace):
    assert not run_with_injected_failure(
        lambda: send_orders(workspace, "monday", limit=1), 4
    )
    assert collect_tuples(
        send_orders(workspace, "monday", limit=1).orders, "order_id"
    ) == [("A&B",)]
    assert_orders_sent(workspace, ["A&B"])


def test_rerunning_completed_export_does_not_resend_consumed_files(workspace, tmp_path):
    send_orders(workspace, "monday")
    Path(workspace.folders.warehouse).rename(tmp_path / "taken in")
    assert send_orders(workspace, "monday").orders.count() == len(READY_ORDER_IDS)
    assert list_file_names(workspace.folders.warehouse) == []


def test_flags_correct_orders_when_ids_are_not_xml_safe(make_shop, tmp_path):
    lines = [rows.line(""), rows.line("A\x01"), rows.line("A", is_approved=False)]
    shop = make_shop(order_lines=lines, entry_fields=rows.make_product("1"))
    workspace = Workspace(shop, tmp_path / "work")
    assert not run_with_injected_failure(lambda: send_orders(workspace), 4)
    deliver_outbox(workspace)
    flags = collect_tuples(workspace.order_lines(), "order_id", "is_sent")
    assert sorted(flags) == [("", True), ("A", False), ("A\x01", True)]


def test_cutover_is_configurable(workspace):
    send_orders(workspace, cutover=datetime(2017, 3, 25))
    assert_orders_sent(workspace, [*READY_ORDER_IDS, "at the cut-over"])


def test_large_batch_is_split_across_files(workspace, monkeypatch):
    monkeypatch.setattr("parcelyard.jobs.order_export.ORDERS_PER_FILE", 10)
    extra_order_ids = [f"more{number:02d}" for number in range(38)]
    rows.append_rows(
        workspace.source.folder, "order_lines", list(map(rows.line, extra_order_ids))
    )
    export = send_orders(workspace, "monday")
    assert len(list_file_names(workspace.folders.warehouse)) == 4
    assert export.files.select(F.spark_partition_id()).distinct().count() > 1
    assert read_exported_order_ids(workspace.folders.warehouse) == [
        *READY_ORDER_IDS,
        *extra_order_ids,
    ]
    assert list_file_names(workspace.folders.sent) == list_file_names(
        workspace.folders.warehouse
    )
    assert workspace.order_lines().filter("is_exported AND is_sent").count() == 4 + len(
        extra_order_ids
    )


def test_export_scans_order_history_twice_and_lists_only_outbox(workspace, monkeypatch):
    rows_read = workspace.spark.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    original_visible_files = Folder.visible_files

    def list_outbox_only(folder, file_filter):
        if not folder.path.endswith("outbox"):
            raise OSError(f"{folder.path} was listed")
        return original_visible_files(folder, file_filter)

    monkeypatch.setattr(Folder, "visible_files", list_outbox_only)
    send_orders(
        workspace.reading(
            order_lines=workspace.source.order_lines.filter(count_read_udf())
        )
    )
    assert rows_read.value == 2 * len(ORDER_LINES)
    assert_orders_sent(workspace, READY_ORDER_IDS)


def test_orders_with_colliding_xml_ids_are_reported_and_not_merged(make_shop, tmp_path):
    lines = list(map(rows.line, ["A1", "A\x011", "A\x011", "", "B\x02", "C"]))
    shop = make_shop(order_lines=lines, entry_fields=rows.make_product("1"))
    export = send_orders(Workspace(shop, tmp_path / "work"))
    expected_problems = {
        "A1": "alike",
        "A\x011": "alike",
        "": "empty",
        "B\x02": "changed",
        "C": None,
    }
    assert (
        dict(collect_tuples(export.orders, "order_id", "id_problem"))
        == expected_problems
    )
    receipt_df = build_delivery_receipt(export).select(
        "order_id", "product_count", "lines_flagged"
    )
    expected = [
        ("A1", 1, 1),
        ("A\x011", 2, 2),
        ("", 1, 1),
        ("B\x02", 1, 1),
        ("C", 1, 1),
    ]
    assert_same_rows(receipt_df, expected)


def test_lost_orders_are_resent_once_after_interrupted_run(make_shop, tmp_path):
    def make_batch_xml(order_id):
        return rows.web_orders(rows.web_order(order_id))

    exported_order_ids = [
        "unlisted",
        "cut off",
        "listed",
        "waiting",
        "tracked",
        "partly gone",
    ]
    shop = make_shop(
        entry_fields=rows.make_product("1"),
        order_lines=[
            *(rows.line(order_id, is_exported=True) for order_id in exported_order_ids),
            rows.line("partly gone", "shipping", is_dispatched=True),
            rows.line(
                "older",
                is_exported=True,
                date_added=rows.DEFAULT_TIMESTAMP - timedelta(seconds=1),
            ),
            rows.line("never exported"),
        ],
        order_batches=[
            rows.make_batch("a.xml", "sent", make_batch_xml("unlisted")),
            rows.make_batch("b.xml", "outbox", make_batch_xml("cut off")[:-9]),
            rows.make_batch("c.xml", "sent", make_batch_xml("listed")),
            rows.make_batch("c.xml", "remote"),
            rows.make_batch("d.xml", "outbox", make_batch_xml("waiting")),
        ],
        tracking_feed=rows.make_csv_file("t.csv", "Client Reference", "tracked"),
    )
    workspace = Workspace(shop, tmp_path / "work")
    batch_files.restore_folders(shop.order_batches, workspace.folders)

    assert not run_with_injected_failure(
        lambda: resend_lost_orders(workspace, "first"), LEDGER_STEP_COUNT + 3
    )
    assert resend_lost_orders(workspace).orders.isEmpty()
    reasons = collect_tuples(
        resend_lost_orders(workspace, "first").orders, "order_id", "reason"
    )
    assert sorted(reasons) == [("cut off", "no_batch"), ("unlisted", "never_listed")]
    assert read_exported_order_ids(workspace.folders.sent) == ["cut off", "unlisted"]
    assert list_file_names(workspace.folders.warehouse) == [
        "c.xml",
        "resent-first-part0.xml",
    ]
    assert list_file_names(workspace.folders.outbox) == ["b.xml", "d.xml"]


def test_previews_do_not_modify_flags_or_outbox(workspace):
    preview_paths = Path(write_previews(workspace)).glob("*.xml")
    assert sum(len(ElementTree.parse(path).getroot()) for path in preview_paths) == len(
        READY_ORDER_IDS
    )
    assert_orders_sent(workspace, [])


def test_outbox_is_drained_without_duplicate_delivery_or_data_loss(workspace):
    folders = workspace.folders
    file_contents = {
        (folders.outbox, "at 10:00.xml"): rows.web_orders(
            *map(rows.web_order, ["007", "7", ""])
        ),
        (folders.outbox, "held.xml"): rows.web_orders(rows.web_order("A&B")),
        (folders.outbox, "cut.xml"): rows.web_orders(rows.web_order("unapproved"))[:-5],
        (folders.outbox, "empty.xml"): "",
        (folders.warehouse, "held.xml"): "their copy",
        (folders.sent, "held.xml"): "an older file",
    }
    for (folder, name), text in file_contents.items():
        Path(folder).mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_text(text)
    Path(folders.outbox, "binary.xml").write_bytes(b"\xff\xfe\x00")

    assert sorted(collect_tuples(deliver_outbox(workspace))) == [
        ("at 10:00.xml", "uploaded", 2, 1, 3),
        ("binary.xml", "quarantined", 0, 0, 0),
        ("cut.xml", "quarantined", 0, 0, 0),
        ("empty.xml", "quarantined", 0, 0, 0),
        ("held.xml", "already_delivered", 1, 0, 1),
    ]
    assert list_file_names(folders.outbox) == []
    assert list_file_names(folders.quarantine) == ["binary.xml", "cut.xml", "empty.xml"]
    assert list_file_names(folders.sent) == ["at 10:00.xml", "held.xml", "held.xml.1"]
    assert Path(folders.warehouse, "held.xml").read_text() == "their copy"
    assert Path(folders.sent, "held.xml.1").read_text() == "an older file"

    batch_files_df = batch_files.read_batch_folders(workspace.spark, folders)
    assert not has_small_inputs(batch_files_df)
    status_df = batches.compute_delivery_status(batch_files_df, workspace.order_lines())
    assert sorted(collect_tuples(status_df, "order_id", "status", "flagged_sent")) == [
        ("007", "delivered", True),
        ("7", "delivered", None),
        ("A&B", "delivered", True),
    ]
