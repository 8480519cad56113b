"""Tests for file I/O and versioned outputs."""

import csv
from datetime import date, datetime
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from parcelyard.jobs import loads, order_history
from parcelyard.jobs.intake import unreadable_batches
from parcelyard.jobs.product_export import export_product_feed
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import product_feed, stock
from parcelyard.sources import csv_files, scratch, versions
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.shop import Shop
from parcelyard.sources.tables import SchemaMismatchError, scan_database_table
from tests.support import tables as rows
from tests.support.compare import assert_same_rows, collect_tuples


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 3000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "é +%20.csv").write_bytes("﻿a,b\r\nZoë,1\r\n".encode())
    expected = [("long.csv", number, text) for number, text in enumerate(lines, 1)]
    expected += [("é +%20.csv", 1, "a,b"), ("é +%20.csv", 2, "Zoë,1")]
    assert_same_rows(
        csv_files.read_csv_lines(spark, str(tmp_path)).drop("received_at"), expected
    )


def test_multiple_stock_files_form_one_snapshot(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Product Code,Available Stock\nX,1\nY,2\n,9\n0,9\n")
    (tmp_path / "b.csv").write_text(
        'Available Stock,Product Code,Available Stock\n5,"X",n/a\n'
    )
    snapshot = stock.get_current_snapshot(
        csv_files.read_csv_lines(spark, str(tmp_path), by_day=True)
    )
    assert sorted(collect_tuples(snapshot)) == [("X", None, None, 2), ("Y", 2, None, 1)]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [None, "", " ", '"', '""', ' "a" ', "a,b", "\\", '\\"']
    texts += ["a\r\nb\r", "\n", "#", "\x00", "😀"]
    df = spark.createDataFrame(
        [(i, t, t) for i, t in enumerate(texts)], ["at", "one", "two"]
    )
    csv_files.write_csv(df, str(tmp_path / "out"), {name: name for name in df.columns})
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "out"), df.schema), df)


@pytest.mark.usefixtures("many_partitions")
def test_product_feed_is_standard_csv_sorted_by_counter(spark, messy_dir, tmp_path):
    workspace = Workspace(Shop(spark, messy_dir), tmp_path)
    feed_rows = sorted(collect_tuples(export_product_feed(workspace)))
    files = sorted(Path(workspace.output("product_feed").latest().path).glob("*.csv"))
    written_rows = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(product_feed.HEADINGS.values())
        written_rows += records
    assert len(files) > 1
    assert written_rows == [
        ["" if value is None else str(value) for value in row] for row in feed_rows
    ]


def test_product_feed_rules_are_configurable(make_shop, tmp_path):
    fields = {"price": "120", "is_vat_free": "no", "stock_level": "-2"}
    shop = make_shop(
        entry_fields=rows.make_product(
            "1", available_from="2019-01-01 00:00:00", **fields
        )
    )
    workspace = Workspace(shop, tmp_path / "work")
    assert export_product_feed(workspace).isEmpty()
    feed_df = export_product_feed(
        workspace,
        as_of=datetime(2020, 1, 1),
        house_brand="Our Own",
        net_factor=Decimal(1) / 3,
    )
    assert collect_tuples(feed_df, "brand_code", "price_ex_vat") == [
        ("OUROWN", Decimal("40.00"))
    ]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = versions.VersionedOutput(spark, str(tmp_path))
    output.save("first", spark.range(1))

    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise OSError

    with pytest.raises(OSError):
        output.publish("second", write_then_fail)
    assert output.latest().label == "first"
    assert output.save("second", spark.range(3)).count() == 3
    assert output.save("second", spark.range(4)).count() == 3
    with pytest.raises(ValueError):
        output.save("../elsewhere", spark.range(1))


def test_upserts_are_idempotent_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    schema = "key string, value bigint"
    latest_table, sum_table = (
        versions.KeyedTable(
            versions.VersionedOutput(spark, str(tmp_path / name)),
            schema,
            ["key"],
            merge_exprs,
        )
        for name, merge_exprs in (
            ("newest", []),
            ("summed", [F.sum("value").alias("value")]),
        )
    )
    assert latest_table.read().isEmpty()
    changes = [
        [("a", 1), ("b", 2)],
        [("a", 10)],
        [("b", None)],
        [("c", 5)],
        [("a", 100)],
    ]
    for table in (latest_table, sum_table):
        for i in (0, 1, 2, 1, 3, 4, 0):
            table.upsert(f"change-{i}", spark.createDataFrame(changes[i], schema))
    assert sorted(collect_tuples(latest_table.read())) == [
        ("a", 100),
        ("b", None),
        ("c", 5),
    ]
    assert sorted(collect_tuples(sum_table.read())) == [("a", 111), ("b", 2), ("c", 5)]
    assert collect_tuples(
        sum_table.read(only=spark.createDataFrame([("a",)], "key string"))
    ) == [("a", 111)]


def test_file_copy_and_move_are_idempotent(tmp_path):
    source, copies, archive = (Folder((tmp_path / name).as_uri()) for name in "abc")
    source.add("x.xml.gz", BytesIO(b"as is"))
    for _ in range(2):
        source.copy_to(copies, "x.xml.gz", "x.xml.gz")
    for _ in range(2):
        source.move_to(archive, "x.xml.gz", "y.xml")
    files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.glob("*/*")
    }
    assert files == {"b/x.xml.gz": b"as is", "c/y.xml": b"as is"}


def test_reload_overwrites_only_requested_months(spark, tmp_path):
    def make_workspace(name, **month_by_order):
        lines = [
            rows.line(order_id, date_added=month and datetime(2017, month, 9))
            for order_id, month in month_by_order.items()
        ]
        folder = rows.write_tables(tmp_path / name, order_lines=lines)
        return Workspace(Shop(spark, folder), tmp_path / "work")

    def read_order_ids(**options):
        history_df = order_history.read_order_history(later, **options)
        return sorted(row.order_id for row in history_df.collect())

    earlier = make_workspace("earlier", april=4, may=5, june=6, undated=None)
    later = make_workspace("later", new_april=4, new_may=5)
    order_history.load_order_history(earlier)
    order_history.load_order_history(earlier)
    assert read_order_ids(with_quarantine=True) == ["april", "june", "may", "undated"]
    order_history.load_order_history(
        later, months=[date(2017, 5, 20), date(2017, 6, 1)]
    )
    assert read_order_ids() == ["april", "new_may"]
    order_history.load_order_history(later)
    assert read_order_ids(with_quarantine=True) == ["new_april", "new_may"]


def test_load_fails_on_schema_mismatch(spark, messy_dir, tmp_path):
    lines_df = (
        Shop(spark, messy_dir)
        .order_lines.drop("is_sent")
        .withColumn("order_id", F.lit(7))
    )
    lines_df.write.parquet(str(tmp_path / "order_lines.parquet"))
    expected_error = (
        "order_id should be string but is int; is_sent should be boolean but is absent"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        order_history.load_order_history(
            Workspace(Shop(spark, tmp_path), tmp_path / "work")
        )


def test_rejected_lines_and_unreadable_batches_are_recorded(make_shop, tmp_path):
    shop = make_shop(
        tracking_feed=rows.make_csv_file(
            "t.csv", "Client Reference", "A", "", "A,B", '"A'
        ),
        sku_changes=rows.make_csv_file("s.csv", "lost", "1,,X")[1:],
        order_batches=[
            rows.make_batch("cut.xml", "sent", "<web_orders>"),
            rows.make_batch("a", "remote"),
        ],
    )
    workspace = Workspace(shop, tmp_path / "work")
    loads.check_feed_files(workspace)
    rejected_df = shop.spark.read.parquet(
        workspace.output("rejected_lines").latest().path
    )
    assert sorted(collect_tuples(rejected_df, "feed", "line_no", "reason")) == [
        ("sku_changes", 2, "no_header"),
        ("tracking_feed", 3, "blank_first_cell"),
        ("tracking_feed", 4, "wrong_cell_count"),
        ("tracking_feed", 5, "broken_quoting"),
    ]
    assert loads.load_batch_ledger(workspace).isEmpty()
    assert collect_tuples(unreadable_batches(workspace).read()) == [("sent", "cut.xml")]


def test_jdbc_read_is_partitioned_and_cast_to_declared_schema(spark):
    session = Mock()
    session.read.jdbc.return_value = spark.createDataFrame(
        [(1, 7, "x")], ["flag", "id", "extra"]
    )
    df = scan_database_table(
        session, "url", "t", "id string, flag boolean", "id", range(9), 3
    )
    assert collect_tuples(df) == [("7", True)]
    expected_options = {
        "column": "id",
        "lowerBound": 0,
        "upperBound": 9,
        "numPartitions": 3,
    }
    assert expected_options.items() <= session.read.jdbc.call_args.kwargs.items()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(session).startswith("hdfs:///shared/parcelyard-")


def test_shop_rejects_unknown_table_name(spark, empty_dir):
    with pytest.raises(ValueError, match="order_line"):
        Shop(spark, empty_dir, order_line=spark.range(1))
