"""The command line: run a job or a stream in a workspace, or a query on it or on the shop."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from parcelyard.jobs import (
    daily_cycle,
    erasure,
    history,
    ledger,
    loads,
    order_export,
    order_history,
    outbox,
    polling,
    product_export,
    quotes,
    reports,
    sku_updates,
    warehouse_updates,
)
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import feeds
from parcelyard.plans import exchange, streams
from parcelyard.plans.directory import get_all_queries
from parcelyard.session import build_session
from parcelyard.sources.csv_files import CSV_OPTIONS, read_csv_lines
from parcelyard.sources.scratch import scratch_scope
from parcelyard.sources.shop import Shop
from parcelyard.streaming.batches import SentBatches
from parcelyard.streaming.catalogue import SkuUpdates, StockLevels
from parcelyard.streaming.orders import ExportQueue, HourlyIntake
from parcelyard.streaming.quotes import ShipmentQuotes
from parcelyard.streaming.tracking import DispatchUpdates, OverdueOrders

logger = logging.getLogger(__name__)

JOBS = (
    daily_cycle.run_daily_cycle,
    order_export.send_orders,
    order_export.resend_lost_orders,
    order_export.write_previews,
    outbox.deliver_outbox,
    ledger.update_batch_ledger,
    warehouse_updates.mark_dispatched_orders,
    warehouse_updates.check_updates,
    warehouse_updates.correct_shop_stock,
    warehouse_updates.retire_stock_corrections,
    polling.fetch_tracking_files,
    polling.poll_tracking_files,
    polling.poll_feeds,
    product_export.export_product_feed,
    product_export.write_products,
    quotes.quote_shipments,
    quotes.quote_json_requests,
    sku_updates.preview_sku_changes,
    sku_updates.update_skus,
    sku_updates.write_sku_history,
    history.sync_order_history,
    history.sync_order_contacts,
    history.compact_order_history,
    erasure.erase_expired_customer_data,
    order_history.load_order_history,
    loads.load_tracking,
    loads.load_stock_snapshot,
    loads.load_batch_ledger,
    loads.check_feed_files,
    loads.write_snapshot,
)
STREAMS = (
    ExportQueue,
    HourlyIntake,
    SentBatches,
    DispatchUpdates,
    OverdueOrders,
    StockLevels,
    SkuUpdates,
    ShipmentQuotes,
)

# A job gets an option for each of these that it has a parameter for.
JOB_OPTIONS = {
    "run_id": {"help": "the id of a stopped run to finish; a new one by default"},
    "cutover": {
        "type": datetime.fromisoformat,
        "help": "take only what was ordered after this",
    },
    "limit": {"type": int, "help": "export only this many of the newest orders"},
    "day": {
        "type": date.fromisoformat,
        "help": "take only the files named for this day",
    },
    "until": {
        "type": date.fromisoformat,
        "help": "and those of the following days, up to this",
    },
    "extract": {
        "help": "the Parquet table to merge; the shop's whole table by default"
    },
    "buckets": {
        "type": int,
        "help": "divide the stored orders among this many buckets",
    },
    "messages": {
        "required": True,
        "help": "a Parquet table of shipment_id and JSON body",
    },
    "placed_before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the expiry date",
    },
    "link_prefix": {"help": "what the report's links to products start with"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "list what was available before this",
    },
    "house_brand": {"help": "the brand of products that have none"},
    "net_factor": {"type": Decimal, "help": "turns a price with VAT into one without"},
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "a day in each month to reload",
    },
    "inbox": {"required": True, "help": "the folder to poll"},
    "delivered_at": {
        "type": datetime.fromisoformat,
        "help": "date new files so, not by their own",
    },
}

# The tables that may be read from a folder of CSV files instead.
CSV_TABLES = {
    feed.name: feed
    for feed in (feeds.TRACKING_FEED, feeds.STOCK_FEED, feeds.SKU_CHANGES_FEED)
}

# These queries first run jobs to report on. Given a workspace, they report on its jobs instead.
REPORTS = {exchange.order_status_report: reports.order_status}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelyard").setLevel(logging.INFO)
    with scratch_scope():
        options.run(build_session(f"parcelyard {options.name}"), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelyard", description=__doc__)
    kinds = parser.add_subparsers(required=True, metavar="KIND")

    def commands(
        kind: str, run: Callable, targets: dict
    ) -> list[argparse.ArgumentParser]:
        names = kinds.add_parser(kind, help=_docstring_summary(run)).add_subparsers(
            required=True, dest="name", metavar="NAME"
        )
        for name, target in targets.items():
            command = names.add_parser(
                name, help=_docstring_summary(target), description=target.__doc__
            )
            command.set_defaults(run=run, target=target)
            command.add_argument(
                "--data", required=True, help="the folder of the shop's tables"
            )
        return list(names.choices.values())

    for command in commands("job", _run_job, {job.__name__: job for job in JOBS}):
        _add_workspace_options(command, CSV_TABLES)
        _add_folder_options(command)
        for name in inspect.signature(command.get_default("target")).parameters:
            if name in JOB_OPTIONS:
                command.add_argument(
                    _flag(name), default=argparse.SUPPRESS, **JOB_OPTIONS[name]
                )

    for command in commands(
        "stream", _run_stream, {stream.name: stream for stream in STREAMS}
    ):
        _add_workspace_options(command, command.get_default("target").inputs)
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files to take at once"
        )
        _add_result_options(command)

    for command in commands("query", _run_query, get_all_queries()):
        if inspect.getmodule(command.get_default("target")) is not streams:
            command.add_argument(
                "--work", help="see the tables as this workspace's jobs left them"
            )
            _add_folder_options(command)
        _add_result_options(command)
    return parser


def _add_folder_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", help="the folder that order batches are delivered to"
    )
    command.add_argument("--outbox", help="the folder where order batches wait")


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--out", help="a new folder for the result; else its start is shown"
    )
    command.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _add_workspace_options(
    command: argparse.ArgumentParser, tables: Iterable[str]
) -> None:
    command.add_argument(
        "--work", required=True, help="the workspace folder, kept between runs"
    )
    for table in tables:
        if table in CSV_TABLES:
            command.add_argument(
                _flag(table), metavar="FOLDER", help="read CSV files from here"
            )


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _docstring_summary(target: Callable) -> str:
    return inspect.getdoc(target).splitlines()[0].replace("``", "")


def _csv_folders(options: argparse.Namespace) -> dict[str, str]:
    return {
        table: folder
        for table in CSV_TABLES
        if (folder := getattr(options, table, None))
    }


def _build_workspace(shop: Shop, options: argparse.Namespace) -> Workspace:
    workspace = Workspace(shop, options.work)
    paths = {
        name: path
        for name in ("warehouse", "outbox")
        if (path := getattr(options, name))
    }
    workspace.folders = dataclasses.replace(workspace.folders, **paths)
    return workspace


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch job that writes files or updates tables."""
    patterns = {"tracking_feed": f"*{options.day:%Y%m%d}*"} if "day" in options else {}
    incoming = {
        table: read_csv_lines(
            spark, folder, table == "stock_feed", patterns.get(table, "*")
        )
        for table, folder in _csv_folders(options).items()
    }
    given = {
        name: value for name, value in vars(options).items() if name in JOB_OPTIONS
    }
    if "run_id" in inspect.signature(options.target).parameters:
        run_id = given.setdefault("run_id", new_run_id())
        logger.info(
            "starting %s; if it stops, finish it with --run-id %s", options.name, run_id
        )
    options.target(
        _build_workspace(Shop(spark, options.data, **incoming), options), **given
    )
    logger.info("finished %s", options.name)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream until it has caught up, or without end."""
    workspace = Workspace(Shop(spark, options.data), options.work)
    most = options.files_per_batch
    stream = options.target(workspace)
    inboxes = {
        table: polling.Inbox(workspace, CSV_TABLES[table], folder)
        for table, folder in _csv_folders(options).items()
    }
    sources = [
        (
            inboxes[table].stream(most)
            if table in inboxes
            else workspace.source.stream(table, most)
        )
        for table in stream.inputs
    ]
    stream.run(*sources, inboxes=inboxes.values(), every=options.every)
    _output_result(stream.result(), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save the result of a query, on the shop's tables or on a workspace."""
    shop = Shop(spark, options.data)
    query = options.target
    if not getattr(options, "work", None):
        result = query(spark, shop)
    elif query in REPORTS:
        result = REPORTS[query](_build_workspace(shop, options))
    else:
        result = query(spark, _build_workspace(shop, options).with_batches())
    _output_result(result, options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.out:
        result.show()
    elif options.format == "csv":
        result.write.options(**CSV_OPTIONS).csv(options.out)
    else:
        result.write.save(options.out, options.format)
