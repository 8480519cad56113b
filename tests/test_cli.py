"""End-to-end tests for the command-line interface."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from parcelyard import cli
from parcelyard.jobs.workspace import Workspace
from parcelyard.sources.scratch import get_checkpoint_dir
from tests.support import tables as rows
from tests.support.compare import collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")


@pytest.fixture
def shop(make_shop):
    return make_shop(
        order_lines=[rows.line("A"), rows.line("B")],
        entry_fields=rows.make_product("1", stock_level="5"),
    )


def create_folder_with_file(path, file_name, content):
    path.mkdir()
    (path / file_name).write_text(content)
    return str(path)


def test_order_flows_from_export_to_dispatch(shop, tmp_path):
    path_args = ["--data", shop.folder, "--work", str(tmp_path / "work")]
    cli.main(
        [
            "job",
            "send_orders",
            *path_args,
            "--limit",
            "1",
            "--warehouse",
            str(tmp_path / "out"),
        ]
    )
    assert len(list((tmp_path / "out").glob("orders-*.xml"))) == 1

    tracking_dir = create_folder_with_file(
        tmp_path / "tracking", "t.csv", "Client Reference\nA\n"
    )
    cli.main(
        ["stream", "dispatch_updates", *path_args, "--tracking-feed", tracking_dir]
    )
    stock_dir = create_folder_with_file(
        tmp_path / "stock", "s.csv", "Product Code,Available Stock\nSKU-1,4\n"
    )
    cli.main(["job", "check_updates", *path_args, "--stock-feed", stock_dir])

    workspace = Workspace(shop, tmp_path / "work")
    flags = collect_tuples(
        workspace.order_lines(), "order_id", "is_sent", "is_dispatched"
    )
    assert sorted(flags) == [("A", True, True), ("B", False, False)]
    (report_dir,) = (tmp_path / "work/stock/reports").glob("*/*/")
    report_df = shop.spark.read.parquet(str(report_dir))
    assert collect_tuples(
        report_df, "sku", "warehouse_stock", "shop_stock", "pending"
    ) == [("SKU-1", 4, 5, 1)]


def test_queries_reflect_job_output_and_commands_clean_up_scratch_tables(
    shop, tmp_path
):
    path_args = ["--data", shop.folder, "--work", str(tmp_path / "work")]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(shop.spark)).path)
    initial_scratch_dirs = set(checkpoint_dir.glob("parcelyard-*"))

    def run_query(name, *columns):
        cli.main(["query", name, *path_args, "--out", str(tmp_path / name)])
        return sorted(
            collect_tuples(
                shop.spark.read.parquet(str(tmp_path / name)), "order_id", *columns
            )
        )

    cli.main(["job", "send_orders", *path_args, "--limit", "1"])
    published_paths = set((tmp_path / "work").rglob("*"))
    assert run_query("next_orders_to_ship") == [("B",)]
    assert run_query("order_delivery_status", "status", "flagged_sent") == [
        ("A", "delivered", True)
    ]
    assert run_query(
        "order_status_report", "stage_before", "stage", "delivered_batches"
    ) == [
        ("A", "approved", "sent", 1),
        ("B", "approved", "approved", 0),
    ]
    assert set((tmp_path / "work").rglob("*")) == published_paths
    assert set(checkpoint_dir.glob("parcelyard-*")) == initial_scratch_dirs


def test_order_history_ingests_extract_and_daily_tracking_files(shop, tmp_path):
    path_args = ["--data", shop.folder, "--work", str(tmp_path / "work")]
    rows.append_rows(tmp_path, "order_lines", [rows.line("C")])
    inbox = create_folder_with_file(
        tmp_path / "inbox", "t_29990101.csv", "Client Reference\nC\n"
    )
    for job, *options in (
        ("sync_order_history", "--buckets", "3"),
        ("sync_order_history", "--extract", str(tmp_path / "order_lines.parquet")),
        ("fetch_tracking_files", "--inbox", inbox, "--day", "2999-01-01"),
        ("compact_order_history",),
        ("update_batch_ledger",),
        ("erase_expired_customer_data", "--placed-before", "2018-01-01"),
    ):
        cli.main(["job", job, *path_args, *options])
    cli.main(
        ["query", "order_status_report", *path_args, "--out", str(tmp_path / "out")]
    )
    stages = collect_tuples(
        shop.spark.read.parquet(str(tmp_path / "out")), "order_id", "stage"
    )
    assert sorted(stages) == [("A", "approved"), ("B", "approved"), ("C", "dispatched")]
    assert collect_tuples(Workspace(shop, tmp_path / "work").erased_orders.read()) == [
        ("C",)
    ]


def test_query_result_is_printed_or_saved(shop, tmp_path, capsys):
    command = ["query", "pending_demand", "--data", shop.folder]
    cli.main(command)
    assert "order_count" in capsys.readouterr().out
    cli.main([*command, "--out", str(tmp_path / "out"), "--format", "csv"])
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text() == "product_id,quantity,order_count\n1,2,2\n"


@pytest.mark.parametrize("kind", ["job", "stream", "query"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([kind, "--help"])
    assert "order" in capsys.readouterr().out
