"""Check that streaming results do not depend on input order, micro-batch boundaries or restarts."""

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from parcelyard.jobs.intake import Intake
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds
from parcelyard.sources import versions
from parcelyard.sources.csv_files import stream_csv_lines
from parcelyard.streaming.batches import SentBatches
from parcelyard.streaming.catalogue import SkuUpdates, StockLevels
from parcelyard.streaming.orders import ExportQueue, HourlyIntake
from parcelyard.streaming.quotes import ShipmentQuotes
from parcelyard.streaming.tracking import DispatchUpdates, OverdueOrders
from tests.support import tables as rows
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.messy_shop import generate_messy_tables
from tests.support.stops import run_with_injected_failure

pytestmark = pytest.mark.usefixtures("quick_plans")

STATEMENT_BY_STREAM = {
    ExportQueue: "stream_export_queue",
    HourlyIntake: "stream_hourly_order_intake",
    SentBatches: "stream_sent_batches",
    DispatchUpdates: "stream_dispatch_updates",
    OverdueOrders: "stream_overdue_orders",
    StockLevels: "stream_stock_levels",
    SkuUpdates: "stream_sku_updates",
    ShipmentQuotes: "stream_shipment_quotes",
}
MICRO_BATCH_COUNT = 3

TRACKING_FILE = ("Client Reference,Dispatch Date", "{},2017-06-29 08:00:00")
SPLIT_FILE_BY_STREAM = {
    DispatchUpdates: TRACKING_FILE,
    OverdueOrders: TRACKING_FILE,
    StockLevels: ("Product Code,Available Stock", "{},5"),
    SkuUpdates: ("product_id,product_attribute_id,sku", "{0},,NEW-{0}"),
}


def split_into_micro_batches(table_rows, rng):
    """Randomly assign rows to micro-batches; lines from one CSV file may be split across batches."""
    batches = [[] for _ in range(MICRO_BATCH_COUNT)]
    for row in table_rows:
        batches[rng.randrange(MICRO_BATCH_COUNT)].append(row)
    return batches


@pytest.mark.parametrize("kind", STATEMENT_BY_STREAM)
def test_stream_matches_sql_with_out_of_order_input_restarts_and_replay(
    make_shop, tmp_path, kind
):
    tables = generate_messy_tables(seed=2)
    rng = Random(7)
    batches_by_table = {
        name: split_into_micro_batches(tables.pop(name), rng) for name in kind.inputs
    }
    shop = make_shop(**tables)

    def restart():
        return kind(Workspace(shop, tmp_path / "work")).catch_up(
            *map(shop.stream, kind.inputs)
        )

    for batch_index in range(MICRO_BATCH_COUNT):
        for name, batches in batches_by_table.items():
            rows.append_rows(shop.folder, name, batches[batch_index])
        if batch_index == 1 and kind is not ShipmentQuotes:
            assert not run_with_injected_failure(
                restart, 1 if kind in (ExportQueue, HourlyIntake) else 2
            )
        else:
            result = restart()
    assert_matches_sql(result, STATEMENT_BY_STREAM[kind], shop.folder)


@pytest.mark.parametrize(
    "kind, expected",
    [
        (ExportQueue, ("first", rows.DEFAULT_TIMESTAMP, 2, 23)),
        (HourlyIntake, (rows.DEFAULT_TIMESTAMP, 1, 2, 2, 20)),
    ],
)
def test_late_data_is_counted_without_accumulating_state(
    make_shop, tmp_path, monkeypatch, configure, kind, expected
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop = make_shop(entry_fields=rows.make_product("1"))
    late_lines = [rows.line("first", "shipping", "3.00"), rows.line("first")]
    early_lines = [
        rows.line("first", "shipping", "9.00"),
        rows.line("first", is_approved=False),
    ]
    other_lines = [
        rows.line(f"other {n}", date_added=rows.DEFAULT_TIMESTAMP + timedelta(1))
        for n in range(99)
    ]
    stream = kind(Workspace(shop, tmp_path / "work"))
    for lines in (early_lines, other_lines, late_lines):
        rows.append_rows(shop.folder, "order_lines", lines)
        query = stream.start(shop.stream("order_lines"))
        query.awaitTermination()
        assert (
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0
        )
    assert min(collect_tuples(stream.result())) == expected


@pytest.mark.parametrize("kind", SPLIT_FILE_BY_STREAM)
def test_file_split_across_micro_batches_loses_no_lines(make_shop, tmp_path, kind):
    header_text, record_template = SPLIT_FILE_BY_STREAM[kind]
    shop = make_shop(
        order_lines=[rows.line(order_id, is_sent=True) for order_id in "ABC"]
    )
    received_at = rows.DEFAULT_TIMESTAMP + timedelta(days=9)
    header, row_a, row_b, row_c, malformed_row = rows.make_csv_file(
        "f.csv",
        header_text,
        *map(record_template.format, "ABC"),
        '"torn',
        received_at=received_at,
    )
    for batch in ([row_a, malformed_row], [header, row_b], [row_c]):
        rows.append_rows(shop.folder, kind.inputs[-1], batch)
    part_files = Path(shop.path_of(kind.inputs[-1])).iterdir()
    for mtime, path in enumerate(
        sorted(part_files, key=lambda path: int(path.stem)), 10**9
    ):
        os.utime(path, (mtime, mtime))

    stream = kind(Workspace(shop, tmp_path / "work"))
    result = stream.catch_up(
        *(shop.stream(name, files_per_batch=1) for name in kind.inputs)
    )
    assert result.count() == 3
    assert_matches_sql(result, STATEMENT_BY_STREAM[kind], shop.folder)
    quarantined_df = stream.reader.intake.quarantined()
    assert collect_tuples(quarantined_df, "line_no", "problem") == [
        (5, "broken_quoting")
    ]


def test_csv_files_are_processed_exactly_once_regardless_of_age(make_shop, tmp_path):
    shop = make_shop(order_lines=[rows.line(order_id) for order_id in "ABC"])
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    workspace = Workspace(shop, tmp_path / "work")

    def restart():
        result = DispatchUpdates(workspace).catch_up(
            stream_csv_lines(shop.spark, str(input_dir))
        )
        return sorted(
            collect_tuples(result, "order_id", "dispatched_lines", "tracking_rows")
        )

    (input_dir / "today.csv").write_text("No,Client Reference\n1,A\n2,A\ntorn\n")
    (input_dir / "draft.csv.tmp").write_text("Client Reference\nC\n")
    assert restart() == [("A", 1, 2), ("B", 0, 0), ("C", 0, 0)]

    (input_dir / "long lost.csv").write_text("Client Reference,No\nB,3\n")
    os.utime(input_dir / "long lost.csv", (1_000_000, 1_000_000))
    assert restart() == restart() == [("A", 1, 2), ("B", 1, 1), ("C", 0, 0)]
    quarantined_df = Intake(workspace, feeds.TRACKING_FEED).quarantined()
    assert collect_tuples(quarantined_df, "file_name", "line_no", "line_text") == [
        ("today.csv", 4, "torn")
    ]


def test_overdue_alert_is_raised_updated_and_cleared(make_shop, tmp_path):
    shop = make_shop(order_lines=[rows.line("A", is_sent=True), rows.line("unsent")])
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()

    def ingest_tracking_file(day_offset, *records):
        path = input_dir / f"{day_offset}.csv"
        path.write_text("\n".join(["Client Reference,Dispatch Date", *records]))
        os.utime(
            path,
            ((rows.DEFAULT_TIMESTAMP + timedelta(days=day_offset)).timestamp(),) * 2,
        )
        inputs = shop.stream("order_lines"), stream_csv_lines(
            shop.spark, str(input_dir)
        )
        alerts_df = OverdueOrders(Workspace(shop, tmp_path / "work")).catch_up(*inputs)
        return collect_tuples(alerts_df, "order_id", "status")

    assert ingest_tracking_file(1) == []
    assert ingest_tracking_file(4) == [("A", "not_dispatched")]
    assert ingest_tracking_file(5, "A,2017-06-24 12:00:01") == [
        ("A", "dispatched_late")
    ]
    assert ingest_tracking_file(2, "A,2017-06-24 12:00:00") == []
