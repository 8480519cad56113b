"""Deliver pending batch files from the outbox to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import total
from parcelyard.jobs.exports import read_manifests_for_files
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators.batches import with_stored_ids
from parcelyard.operators.joins import lookup, mark_matches
from parcelyard.operators.orders import filter_lines_by_orders
from parcelyard.sources import batch_files
from parcelyard.sources.filesystem import resolve_hadoop_path
from parcelyard.sources.named_files import list_files, spread
from parcelyard.sources.order_xml import parse_files
from parcelyard.sources.scratch import scratch_scope, materialize


def list_pending_files(workspace: Workspace) -> DataFrame:
    """List the files in the outbox."""
    return list_files(workspace.spark, workspace.folder(workspace.folders.outbox))


def has_pending_files(workspace: Workspace) -> bool:
    """Return whether the outbox exists and contains any files."""
    filesystem, outbox_path = resolve_hadoop_path(
        workspace.spark, workspace.folders.outbox
    )
    return (
        filesystem.exists(outbox_path) and not list_pending_files(workspace).isEmpty()
    )


@scratch_scope()
def deliver_outbox(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Drain the outbox: upload undelivered files, flag their orders as sent, then archive them.

    Returns one row per file with its ``action``, order counts and number of newly flagged lines.
    """
    run_id = run_id or new_run_id()
    files = materialize(spread(list_pending_files(workspace)))
    lines = workspace.order_contents()
    plan, flagged_lines = deliver_files(
        workspace, run_id, files, read_manifests_for_files(workspace, files)
    )
    return workspace.output("deliveries/summaries").save(
        run_id, summarise(plan, flagged_lines, lines)
    )


def deliver_files(
    workspace: Workspace,
    run_id: str,
    files: DataFrame,
    manifests: DataFrame,
    lines: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Deliver the given outbox files, and return the delivery plan and the flagged lines.

    Files are moved out of the outbox last, so the next run picks up anything an interrupted run
    left unfinished. A file already at the warehouse is not uploaded again, but its orders are
    still flagged. If ``lines`` is given, only those lines are flagged.
    """
    paths = workspace.folders
    outbox, warehouse, sent, quarantine = map(
        workspace.folder, (paths.outbox, paths.warehouse, paths.sent, paths.quarantine)
    )
    action = (
        F.when(~F.col("is_readable"), "quarantined")
        .when(F.col("is_held"), "already_delivered")
        .otherwise("uploaded")
    )
    parsed = with_stored_ids(
        parse_files(files, outbox, is_held=warehouse.has), manifests
    )
    plan = workspace.output("deliveries/plans").save(
        run_id,
        parsed.select(
            "file_name", action.alias("action"), "order_position", "order_id"
        ),
    )

    files = plan.filter(F.zeroifnull("order_position") <= 1)
    action = F.col("action")
    if not workspace.has_marked(run_id, "sent"):
        batch_files.copy_files(files.filter(action == "uploaded"), outbox, warehouse)
    flagged_lines = workspace.mark_orders(run_id, plan, "sent", lines)
    batch_files.move_files(
        files, outbox, sent, quarantine, choice=action == "quarantined"
    )
    return plan, flagged_lines


def summarise(plan: DataFrame, flagged_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the orders, orders without lines, and newly flagged lines for each file in a plan."""
    matched_lines = filter_lines_by_orders(lines, plan.select("order_id").distinct())
    sent_counts = flagged_lines.groupBy("order_id").agg(F.count("*").alias("lines"))
    return (
        plan.select("file_name", "action", "order_id")
        .distinct()
        .transform(
            mark_matches,
            matched_lines.select("order_id").distinct(),
            "order_id",
            "is_known",
        )
        .transform(lookup, sent_counts, "order_id")
        .groupBy("file_name", "action")
        .agg(
            F.count("order_id").alias("order_count"),
            (F.count("order_id") - F.count_if("is_known")).alias("unknown_orders"),
            total("lines").alias("lines_newly_sent"),
        )
    )
