"""Export orders to the warehouse with exactly-once delivery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.lines import is_flag_set
from parcelyard.jobs import outbox
from parcelyard.jobs.exports import Export, read_all_manifests
from parcelyard.jobs.ledger import BatchLedger
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import batches, documents, orders, tracking
from parcelyard.operators.joins import materialize_with_stats
from parcelyard.sources import batch_files
from parcelyard.sources.order_xml import (
    build_batch_manifest,
    parse_files,
    write_order_batch,
)
from parcelyard.sources.scratch import scratch_scope, materialize, materialize_and_count
from parcelyard.sources.shop import Shop
from parcelyard.sources.skipping import prune_by_keys

# Approximate number of orders per output file.
ORDERS_PER_FILE = 500


def build_documents(
    shop: Shop,
    selected_orders: DataFrame,
    layout: documents.Layout = "export",
    lines: DataFrame | None = None,
) -> documents.OrderDocuments:
    """Build each selected order's warehouse document, reading ``lines`` once if not provided."""
    order_ids = materialize_with_stats(selected_orders.select("order_id"))
    if lines is None:
        lines = materialize(
            orders.filter_lines_by_order_ids(shop.order_lines, order_ids)
        )
    contacts = prune_by_keys(shop.order_contacts, order_ids).join(
        order_ids, "order_id", "left_semi"
    )
    return documents.build_order_documents(
        lines,
        documents.order_headers(contacts, shop.shipping_countries),
        shop.entry_fields,
        shop.product_variants,
        layout,
    )


@scratch_scope()
def send_orders(
    workspace: Workspace,
    run_id: str | None = None,
    cutover: datetime = rules.CUTOVER,
    limit: int | None = None,
) -> Export:
    """Export and deliver the ready orders, or only the latest ``limit`` of them.

    The selection is persisted under a batch id first, and a persisted batch is always completed
    before another is selected. A run can therefore fail at any point and be retried, with or
    without its run id, without losing or duplicating orders.
    """

    def select_ready_orders() -> DataFrame:
        shop = workspace.shop()
        ready_orders = orders.ready_orders(shop.order_lines, shop.entry_fields, cutover)
        return (
            ready_orders
            if limit is None
            else orders.get_latest_orders(ready_orders, limit)
        )

    _resume_latest_export(workspace)
    if outbox.has_pending_files(workspace):
        outbox.deliver_outbox(workspace)
    return _run_export(
        workspace, f"orders-{run_id or new_run_id()}", select_ready_orders
    )


@scratch_scope()
def resend_lost_orders(
    workspace: Workspace, run_id: str | None = None, cutover: datetime = rules.CUTOVER
) -> Export:
    """Re-export orders whose batch was truncated, lost or never delivered to the warehouse.

    The orders go into a new batch that records the reason for each. Earlier files are not
    modified; their contents are looked up in the ledger, which is updated first.
    """

    def select_lost_orders() -> DataFrame:
        shop = workspace.shop()
        ledger = BatchLedger(workspace)
        ledger.update(new_run_id(), listing := ledger.listing())
        exported = batches.with_stored_ids(
            ledger.orders(), read_all_manifests(workspace)
        )
        tracked = tracking.aggregate_tracking_by_order(
            tracking.read_tracking_feed(shop.tracking_feed)
        )
        pending = orders.get_orders_awaiting_dispatch(
            shop.order_lines, shop.entry_fields, tracked, cutover
        )
        return batches.find_lost_orders(pending, exported, listing)

    _resume_latest_export(workspace)
    return _run_export(
        workspace, f"resent-{run_id or new_run_id()}", select_lost_orders
    )


@scratch_scope()
def write_previews(
    workspace: Workspace, run_id: str | None = None, cutover: datetime = rules.CUTOVER
) -> str:
    """Write the ready orders in the preview layout without flagging them, and return the folder."""
    batch_name = f"preview-{run_id or new_run_id()}"
    path = workspace.path_of(f"export/previews/{batch_name}")
    shop = workspace.shop()
    ready_orders, order_count = materialize_and_count(
        orders.ready_orders(shop.order_lines, shop.entry_fields, cutover)
    )
    fragments = documents.build_xml_fragments(
        build_documents(shop, ready_orders, "preview")
    )
    write_order_batch(
        fragments, workspace.folder(path), batch_name, _get_file_count(order_count)
    )
    return path


def build_delivery_receipt(export: Export) -> DataFrame:
    """Read an export's orders back from the warehouse's files, with their flagged line counts."""
    workspace = export.workspace
    text_fields = ["email_address", "delivery_country_name", "grand_total_inc"]
    delivered = parse_files(
        export.files, workspace.folder(workspace.folders.warehouse), text_fields
    )
    flagged_counts = (
        orders.filter_lines_by_orders(workspace.order_lines(), export.orders)
        .groupBy("order_id")
        .agg(F.count_if(is_flag_set("exported") & is_flag_set("sent")).alias("lines"))
    )
    return (
        batches.with_stored_ids(delivered, export.manifest)
        .join(flagged_counts, "order_id", "left")
        .select(
            "order_id",
            *text_fields,
            "product_count",
            F.zeroifnull("lines").alias("lines_flagged"),
        )
    )


def _run_export(
    workspace: Workspace, batch_id: str, select_orders: Callable[[], DataFrame]
) -> Export:
    export = Export.record(workspace, batch_id, select_orders)
    _complete_export(export)
    return export


def _resume_latest_export(workspace: Workspace) -> None:
    if selection := workspace.selections.latest():
        _complete_export(Export(workspace, selection))


def _complete_export(export: Export) -> None:
    """Run the remaining export steps for a persisted batch."""
    if export.is_finished():
        return
    workspace = export.workspace
    batch_id = export.batch_id
    if not workspace.has_marked(batch_id, "exported"):
        _publish_to_outbox(export)
        workspace.mark_orders(batch_id, export.orders, "exported", export.lines)
    outbox.deliver_files(
        workspace, batch_id, export.files, export.manifest, export.lines
    )
    export.mark_finished()


def _publish_to_outbox(export: Export) -> None:
    """Stage the files, then move them to the outbox, so a resumed run never publishes one twice."""
    workspace = export.workspace
    staging_folder = workspace.folder(
        workspace.path_of(f"export/drafts/{export.batch_id}")
    )

    def write(path: str) -> None:
        file_count = _get_file_count(export.order_count())
        order_docs = build_documents(
            workspace.shop(), export.orders, lines=export.lines
        )
        write_order_batch(
            documents.build_xml_fragments(order_docs),
            staging_folder,
            export.batch_id,
            file_count,
        )
        build_batch_manifest(export.lines, export.batch_id, file_count).write.parquet(
            path
        )

    workspace.manifests.publish(export.batch_id, write)
    batch_files.move_files(
        export.files, staging_folder, workspace.folder(workspace.folders.outbox)
    )


def _get_file_count(order_count: int) -> int:
    return ceil(order_count / ORDERS_PER_FILE)
