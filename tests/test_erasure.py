"""Tests that erasure removes customer data from every copy in the workspace. All customers are fictional."""

from datetime import datetime
from functools import partial
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from parcelyard.jobs import history, loads
from parcelyard.jobs.erasure import erase_expired_customer_data
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators.erasure import erase_batches, with_customers
from parcelyard.sources.shop import Shop
from tests.support import tables as rows
from tests.support.compare import collect_tuples
from tests.support.memory import LARGE_BATCH_CONF, measure_max_batch_bytes
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

MAY, JUNE, JULY = (datetime(2017, month, 1) for month in (5, 6, 7))
LINES = [
    rows.line("may", date_added=MAY, is_dispatched=True),
    rows.line("june", date_added=JUNE, is_dispatched=True),
    rows.line("pending", date_added=MAY),
    rows.line("undated", date_added=None, is_dispatched=True),
]
ORDER_IDS = [line["order_id"] for line in LINES] + ["unknown"]


def web_order(order):
    customer_xml = (
        f"<customer><email_address><![CDATA[name-{order}]]></email_address><town/>"
        "<delivery_country>GB</delivery_country></customer><notes>a&#13;&amp; é</notes>"
    )
    return rows.web_order(order).replace("<products>", f"{customer_xml}<products>")


@pytest.fixture
def workspace(make_shop, tmp_path):
    shop = make_shop(
        order_lines=LINES,
        entry_fields=rows.make_product("1"),
        order_contacts=[
            {"order_id": order, "email": f"name-{order}", "billing_country": "GB"}
            for order in ORDER_IDS
        ],
        shipments=[
            rows.make_shipment(
                shipment_id, None, "5", ship_options={"invoice_number": order}
            )
            | {"to_address": {"full_name": f"name-{order}", "country": "GB"}}
            for shipment_id, order in [*enumerate(ORDER_IDS)] * 2
        ],
    )
    workspace = Workspace(shop, tmp_path / "work")
    archive_dir = Path(workspace.folders.sent)
    archive_dir.mkdir(parents=True)
    (archive_dir / "all.xml").write_text(rows.web_orders(*map(web_order, ORDER_IDS)))
    (archive_dir / "other.xml").write_text(rows.web_orders(web_order("pending")))
    (archive_dir / "cut.xml").write_text("<web_orders>")
    return workspace


def find_unredacted_orders(workspace):
    """Return the IDs of orders whose customer name still appears in any workspace file."""
    file_contents = [
        str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else content
        )
        for path, (content, _) in snapshot_files(workspace.root).items()
    ]
    return [
        order
        for order in ORDER_IDS
        if any(f"name-{order}" in text for text in file_contents)
    ]


def snapshot_files(folder):
    paths = filter(Path.is_file, Path(folder).rglob("*"))
    return {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}


def test_erasure_removes_only_expired_data_and_is_idempotent(workspace):
    archive_dir = Path(workspace.folders.sent)
    before = snapshot_files(archive_dir)
    erase = partial(erase_expired_customer_data, workspace, JUNE, "first")
    assert not run_with_injected_failure(erase, 1)
    contacts_df, shipments_df, unreadable_df = erase()

    assert find_unredacted_orders(workspace) == ORDER_IDS[1:]
    assert collect_tuples(
        contacts_df.filter("email IS NULL"), "order_id", "billing_country"
    ) == [("may", "GB")]
    erased_df = shipments_df.filter("to_address.full_name IS NULL")
    assert (
        collect_tuples(erased_df, "shipment_id", "to_address.country")
        == [(0, "GB")] * 2
    )
    assert collect_tuples(unreadable_df) == [("sent", "cut.xml")]

    after = snapshot_files(archive_dir)
    assert [path.name for path in after if after[path] != before.get(path)] == [
        "all.xml"
    ]
    old_root, new_root = (
        ElementTree.fromstring(files[archive_dir / "all.xml"][0])
        for files in (before, after)
    )
    text_pairs = [
        (a.text, b.text) for a, b in zip(old_root.iter(), new_root.iter(), strict=True)
    ]
    assert [(old, new) for old, new in text_pairs if old != new] == [("name-may", None)]
    erase_expired_customer_data(workspace, JUNE)
    assert snapshot_files(archive_dir) == after


def test_erasure_covers_snapshots_stored_contacts_and_previous_outputs(workspace):
    erase_expired_customer_data(workspace, JUNE)
    history.sync_order_contacts(workspace)
    snapshot_dir = loads.write_snapshot(workspace)
    assert find_unredacted_orders(workspace) == ORDER_IDS[1:]

    erase_expired_customer_data(workspace, JULY)
    assert find_unredacted_orders(workspace) == ORDER_IDS[2:]
    for shop in (workspace.shop(), Shop(workspace.spark, snapshot_dir)):
        email_by_order = dict(collect_tuples(shop.order_contacts, "order_id", "email"))
        assert [order for order in ORDER_IDS if email_by_order[order]] == ORDER_IDS[2:]
        assert len(collect_tuples(shop.shipments)) == 2 * len(ORDER_IDS)


def test_large_files_are_fully_processed_in_small_arrow_batches(spark, configure):
    xml_text = (
        f"<web_orders>{''.join(web_order(str(i)) for i in range(900))}</web_orders>"
    )
    batches_df = spark.createDataFrame(
        [("sent", "a", xml_text)], ["folder", "file_name", "xml_text"]
    )
    positions_df = spark.createDataFrame(
        [("sent", "a", [1, 900])], ["folder", "file_name", "positions"]
    )
    configure(LARGE_BATCH_CONF)
    erased_df = erase_batches(batches_df, positions_df).drop("xml_text")
    assert measure_max_batch_bytes(spark) < 5 << 20

    configure(LARGE_BATCH_CONF)
    (parsed_row,) = with_customers(
        erased_df.withColumnRenamed("erased_text", "xml_text")
    ).collect()
    assert measure_max_batch_bytes(spark) < 5 << 20
    assert parsed_row["customers"] == [(str(i), int(0 < i < 899)) for i in range(900)]
