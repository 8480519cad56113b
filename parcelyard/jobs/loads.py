"""Load raw inputs into typed tables and quarantine malformed records."""

from __future__ import annotations

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.jobs.intake import Intake, quarantine_batches
from parcelyard.jobs.warehouse_updates import take_stock_list
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import batches, feeds, tracking
from parcelyard.sources.scratch import scratch_scope

CURRENT_STOCK_PATH = "stock/current"


@scratch_scope()
def load_tracking(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Overwrite the ``tracking`` table with the records from all complete tracking files."""
    run_id = run_id or new_run_id()
    lines = tracking.filter_complete_files(workspace.source.tracking_feed)
    records = Intake(workspace, feeds.TRACKING_FEED).take(run_id, lines)
    return workspace.output("tracking").save(run_id, tracking.tracking_rows(records))


@scratch_scope()
def load_stock_snapshot(
    workspace: Workspace, run_id: str | None = None, newest: datetime | None = None
) -> DataFrame:
    """Overwrite the entire ``stock/current`` table with the latest stock snapshot.

    ``newest`` is the time that snapshot was received, if already known.
    """
    run_id = run_id or new_run_id()
    _, snapshot = take_stock_list(workspace, run_id, newest)
    return workspace.output(CURRENT_STOCK_PATH).save(run_id, snapshot)


@scratch_scope()
def load_batch_ledger(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Overwrite the ``ledger`` table that maps orders to batch files, and return its orders."""
    run_id = run_id or new_run_id()
    parsed = batches.build_batch_ledger(workspace.source.order_batches)
    ledger = workspace.output("ledger").save(run_id, parsed)
    quarantine_batches(workspace, run_id, ledger)
    return ledger.filter(F.col("order_position").isNotNull()).drop("is_readable")


@scratch_scope()
def check_feed_files(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Overwrite ``rejected_lines`` for all feeds and return data quality counts per file."""
    run_id = run_id or new_run_id()
    shop = workspace.source
    inputs = [
        (shop.tracking_feed, feeds.TRACKING_FEED),
        (shop.stock_feed, feeds.STOCK_FEED),
        (shop.sku_changes, feeds.SKU_CHANGES_FEED),
    ]
    rejected = reduce(DataFrame.union, starmap(feeds.rejected_lines, inputs))
    workspace.output("rejected_lines").save(run_id, rejected)
    counts = reduce(DataFrame.union, starmap(feeds.file_quality, inputs))
    return workspace.output("file_quality").save(run_id, counts)


@scratch_scope()
def write_snapshot(workspace: Workspace, run_id: str | None = None) -> str:
    """Write the current version of every table as plain Parquet for other tools to read.

    Returns the output folder, which has the same layout as the shop's source tables.
    """
    shop = workspace.with_batches()

    def write(path: str) -> None:
        for name in shop.table_names():
            getattr(shop, name).write.parquet(f"{path}/{name}.parquet")

    return workspace.output("snapshots").publish(run_id or new_run_id(), write).path
