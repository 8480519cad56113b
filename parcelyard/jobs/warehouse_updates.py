"""Jobs that ingest the warehouse feeds: dispatch tracking first, then stock levels."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import total
from parcelyard.functions.times import timestamp_literal
from parcelyard.jobs.intake import FileRegistry, Intake, get_files_to_read
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import (
    catalogue,
    feeds,
    orders,
    stock,
    stock_corrections,
    tracking,
)
from parcelyard.operators.joins import lookup
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.scratch import scratch_scope


class UpdateCheckResult(NamedTuple):
    """The outputs saved by a ``check_updates`` run."""

    dispatched_lines: DataFrame
    report: DataFrame


class TrackingUpdateResult(NamedTuple):
    """The files discovered, tracking rows read and order lines flagged by a run."""

    files: DataFrame
    rows: DataFrame
    flagged: DataFrame

    def counts(self) -> DataFrame:
        """Return each file's ``action``, tracking row count and flagged order line count."""
        counts_df = (
            self.rows.groupBy("file_name", F.col("client_reference").alias("order_id"))
            .agg(F.count("*").alias("rows"))
            .transform(lookup, self.flagged.groupBy("order_id").count(), "order_id")
            .groupBy("file_name")
            .agg(
                total("rows").alias("tracking_rows"),
                total("count").alias("lines_flagged"),
            )
        )
        return (
            self.files.select("file_name", "action")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )


def apply_tracking_files(
    workspace: Workspace, run_id: str, day: date | None = None
) -> TrackingUpdateResult:
    """Read new or changed tracking files from the source and flag their orders as dispatched."""
    registry = FileRegistry(workspace, feeds.TRACKING_FEED.name)
    feed_df = tracking.filter_complete_files(workspace.source.tracking_feed)
    if day:
        feed_df = tracking.select_daily_feed(feed_df, F.lit(day))
    files_df = registry.claim(run_id, feed_df)
    lines_df = lookup(feed_df, get_files_to_read(files_df), "file_name", "left_semi")
    return _apply_claimed_files(workspace, run_id, registry, files_df, lines_df)


def apply_listed_tracking_files(
    workspace: Workspace, run_id: str, listing_df: DataFrame, folder: Folder
) -> TrackingUpdateResult:
    """Like ``apply_tracking_files``, but only opens the listed files in ``folder``."""
    registry = FileRegistry(workspace, feeds.TRACKING_FEED.name)
    files_df, lines_df = registry.claim_listed(run_id, listing_df, folder)
    return _apply_claimed_files(workspace, run_id, registry, files_df, lines_df)


def _apply_claimed_files(
    workspace: Workspace,
    run_id: str,
    registry: FileRegistry,
    files_df: DataFrame,
    lines_df: DataFrame,
) -> TrackingUpdateResult:
    """Flag dispatched orders, registering the files only after the flags are published."""
    tracking_df = tracking.tracking_rows(
        Intake(workspace, feeds.TRACKING_FEED).take(run_id, lines_df)
    )
    order_ids_df = tracking_df.select(F.col("client_reference").alias("order_id"))
    flagged_df = workspace.mark_orders(run_id, order_ids_df, "dispatched")
    registry.register(run_id, files_df)
    return TrackingUpdateResult(files_df, tracking_df, flagged_df)


@scratch_scope()
def mark_dispatched_orders(
    workspace: Workspace, run_id: str | None = None, day: date | None = None
) -> DataFrame:
    """Flag the orders in new or changed tracking files, optionally limited to one ``day``.

    Returns the order lines that changed.
    """
    return apply_tracking_files(workspace, run_id or new_run_id(), day).flagged


def take_stock_list(
    workspace: Workspace, run_id: str, newest: datetime | None = None
) -> tuple[date | None, DataFrame]:
    """Return the latest stock list's date and one row per SKU, quarantining invalid lines.

    Pass the time that list was received as ``newest`` to avoid an extra scan of the feed.
    """
    lines_df = workspace.source.stock_feed
    if newest is None:
        (newest,) = lines_df.agg(F.max("received_at")).first()
    lines_df = stock.get_stock_list_lines(
        lines_df, timestamp_literal(newest) if newest else F.lit(None)
    )
    records_df = Intake(workspace, feeds.STOCK_FEED).take(run_id, lines_df)
    return newest and newest.date(), stock.get_latest_stock(
        stock.parse_stock_records(records_df)
    )


@scratch_scope()
def check_updates(
    workspace: Workspace,
    run_id: str | None = None,
    cutover: datetime = rules.CUTOVER,
    link_prefix: str = rules.PRODUCT_LINK_PREFIX,
) -> UpdateCheckResult:
    """Apply the tracking files, then reconcile stock and write the discrepancy report and alert.

    Tracking is applied first because newly dispatched goods are no longer in the warehouse count,
    so they must not count as pending either. The report uses the date of the stock list.
    """
    run_id = run_id or new_run_id()
    dispatched_df = mark_dispatched_orders(workspace, run_id)
    retire_stock_corrections(workspace, run_id)

    shop = workspace.shop()
    run_date, snapshot_df = take_stock_list(workspace, run_id)
    pending_df = orders.get_pending_orders(shop.order_lines, shop.entry_fields, cutover)
    manifest_df = stock.build_stock_manifest(
        snapshot_df,
        catalogue.build_stocked_items(shop.entry_fields, shop.product_variants),
        orders.sum_product_quantities(workspace.order_contents(), pending_df),
    )
    discrepancies_df = stock.build_discrepancy_report(manifest_df, link_prefix)
    return UpdateCheckResult(
        dispatched_df, write_stock_report(workspace, run_id, run_date, discrepancies_df)
    )


@scratch_scope()
def correct_shop_stock(
    workspace: Workspace, run_id: str | None = None, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Apply the tracking files, then set the shop's stock to the available warehouse stock.

    The plan is saved first, partitioned by outcome (corrected, or the reason a SKU was skipped).
    Variants and products are then updated in a single publish. Returns the plan.
    """
    run_id = run_id or new_run_id()
    mark_dispatched_orders(workspace, run_id)
    retire_stock_corrections(workspace, run_id)

    shop, source = workspace.shop(), workspace.source
    _, snapshot_df = take_stock_list(workspace, run_id)
    reconciled_df = stock.reconcile_by_sku(
        snapshot_df, shop.order_lines, shop.entry_fields, shop.product_variants, cutover
    )
    plan_df = workspace.output("stock/corrections").save(
        run_id,
        stock_corrections.plan_corrections(reconciled_df),
        partition_by="outcome",
    )
    corrected_df = plan_df.filter(F.col("outcome") == "corrected")
    edits_df = stock_corrections.stock_edits(
        corrected_df, source.product_variants, source.entry_fields
    )
    workspace.stock_edits.upsert(run_id, edits_df)
    return plan_df


def retire_stock_corrections(workspace: Workspace, run_id: str | None = None) -> None:
    """Permanently expire corrections to stock levels that have since changed in the source.

    Otherwise a correction would reapply if the source returned to the level it replaced. Every
    stock check and correction job calls this first; also run it whenever the source is refreshed.
    """
    if workspace.stock_edits.exists():
        source = workspace.source
        edits_df = workspace.standing_stock_edits()
        stale_df = stock_corrections.find_stale_edits(
            edits_df, source.product_variants, source.entry_fields
        )
        workspace.stock_edits.upsert(f"{run_id or new_run_id()}-lapsed", stale_df)


def write_stock_report(
    workspace: Workspace,
    run_id: str,
    run_date: date | None,
    discrepancies_df: DataFrame,
) -> DataFrame:
    """Publish the discrepancy report for ``run_date`` and a single-row JSON alert.

    A run with no discrepancies writes no report, unless it must replace one for the same date.
    """
    run_date_col = F.lit(run_date).cast("date").alias("run_date")
    discrepancies_df = workspace.output("stock/findings").save(
        run_id, discrepancies_df.select(run_date_col, "*")
    )
    report_output = workspace.output(f"stock/reports/run_date={run_date}")
    if report_output.latest() or not discrepancies_df.isEmpty():
        discrepancies_df = report_output.save(run_id, discrepancies_df)
    row_count = F.count("*")
    alert_df = discrepancies_df.agg(
        run_date_col,
        row_count.alias("discrepancy_count"),
        stock.alert_status(row_count).alias("status"),
    )
    workspace.output("stock/alerts").publish(run_id, alert_df.write.json)
    return discrepancies_df
