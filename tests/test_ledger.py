"""Tests that the batch ledger tracks file changes incrementally and parses each file only once."""

import os
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from parcelyard.jobs import reports
from parcelyard.jobs.intake import unreadable_batches
from parcelyard.jobs.ledger import BatchLedger, update_batch_ledger
from parcelyard.jobs.order_export import resend_lost_orders
from parcelyard.jobs.workspace import Workspace
from parcelyard.sources.shop import Shop
from tests.support import tables as rows
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")


@pytest.fixture
def workspace(make_shop, tmp_path):
    lines = [rows.line(order_id, is_exported=True) for order_id in "AB"]
    workspace = Workspace(
        make_shop(order_lines=lines, entry_fields=rows.make_product("1")), tmp_path
    )
    for name in ("outbox", "sent", "warehouse"):
        Path(getattr(workspace.folders, name)).mkdir(parents=True)
    return workspace


def write_batch_file(folder, name, *order_ids):
    orders = [
        rows.web_order(order_id, ("SKU", "2"), total="1,000.50")
        for order_id in order_ids
    ]
    path = Path(folder, name)
    path.write_text(rows.web_orders(*orders))
    return path


def test_tracks_added_moved_modified_and_deleted_files(workspace, opened_files):
    folders = workspace.folders
    pending_file = write_batch_file(folders.outbox, "a.xml", "A", "")
    modified_file = write_batch_file(folders.sent, "b.xml", "B")
    deleted_file = write_batch_file(folders.sent, "gone.xml", "C")
    Path(folders.outbox, "cut.xml").write_text("<web_orders>")

    run_first_update = partial(update_batch_ledger, workspace, "first")
    assert not run_with_injected_failure(run_first_update, 3)
    assert BatchLedger(workspace).orders().isEmpty()
    assert sorted(collect_tuples(run_first_update())) == [
        ("outbox", "a.xml", "added", 2, 4, Decimal("2001.00")),
        ("outbox", "cut.xml", "quarantined", 0, 0, 0),
        ("sent", "b.xml", "added", 1, 2, Decimal("1000.50")),
        ("sent", "gone.xml", "added", 1, 2, Decimal("1000.50")),
    ]
    assert opened_files() == ["a.xml", "b.xml", "cut.xml", "gone.xml"]

    pending_file.rename(Path(folders.sent, "a.xml"))
    deleted_file.unlink()
    mtime_ns = modified_file.stat().st_mtime_ns
    os.utime(write_batch_file(folders.sent, "b.xml", "D"), ns=(mtime_ns, mtime_ns))
    assert sorted(
        collect_tuples(
            update_batch_ledger(workspace), "file_name", "action", "order_count"
        )
    ) == [
        ("a.xml", "moved", 2),
        ("b.xml", "changed", 1),
        ("cut.xml", "unchanged", 0),
    ]
    assert opened_files() == ["b.xml"]
    ledger_orders = collect_tuples(
        BatchLedger(workspace).orders(), "folder", "file_name", "order_id"
    )
    assert sorted(ledger_orders) == [
        ("sent", "a.xml", ""),
        ("sent", "a.xml", "A"),
        ("sent", "b.xml", "D"),
    ]
    assert collect_tuples(unreadable_batches(workspace).unmerged()) == [
        ("outbox", "cut.xml")
    ]


def test_reports_and_resends_do_not_reread_ingested_files(workspace, opened_files):
    folders = workspace.folders
    write_batch_file(folders.sent, "a.xml", "A")
    write_batch_file(folders.warehouse, "a.xml")
    update_batch_ledger(workspace)
    write_batch_file(folders.sent, "b.xml", "B")
    assert opened_files() == ["a.xml"]

    status_rows = collect_tuples(
        reports.order_status(workspace), "order_id", "batch_count", "delivered_batches"
    )
    assert sorted(status_rows) == [("A", 1, 1), ("B", 1, 0)]
    assert opened_files() == ["b.xml"]
    lost_orders_df = resend_lost_orders(workspace, "now").orders
    assert collect_tuples(lost_orders_df, "order_id", "reason") == [
        ("B", "never_listed")
    ]
    assert set(opened_files()) == {"b.xml", "resent-now-part0.xml"}


def test_source_table_batches_are_ingested_only_once(spark, messy_dir, tmp_path):
    workspace = Workspace(Shop(spark, messy_dir), tmp_path)
    update_batch_ledger(workspace)
    batches_df = workspace.source.order_batches
    invalid_xml_workspace = workspace.reading(
        order_batches=batches_df.withColumn("xml_text", batches_df.folder)
    )
    assert set(
        collect_tuples(update_batch_ledger(invalid_xml_workspace), "action")
    ) == {("unchanged",)}
    orders_df = BatchLedger(workspace).orders().drop("written_at")
    assert_matches_sql(orders_df, "read_order_batches", messy_dir)
