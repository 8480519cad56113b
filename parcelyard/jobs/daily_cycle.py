"""Run the four daily jobs as one resumable pipeline."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.jobs.order_export import send_orders
from parcelyard.jobs.outbox import deliver_outbox
from parcelyard.jobs.sku_updates import update_skus
from parcelyard.jobs.warehouse_updates import check_updates
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.sources.versions import KeyedTable

logger = logging.getLogger(__name__)


def run_log(workspace: Workspace) -> KeyedTable:
    """Return the table of metrics for every job completed by a daily cycle."""
    schema = "run_id string, job string, measure string, total bigint"
    return workspace.table("run_log", schema, ("run_id", "measure"))


def run_daily_cycle(
    workspace: Workspace, run_id: str | None = None, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Apply SKU changes, recover the outbox, export orders, then check tracking and stock.

    Each job sees the previous job's updates: exports use the new SKUs, and orders found in the
    outbox are not exported again. Given the id of an interrupted run, the cycle resumes at the
    first job missing from the run log. Returns each ``measure`` with its ``total``.
    """
    run_id = run_id or new_run_id()
    log_table = run_log(workspace)
    jobs = {
        "skus": lambda job_id: _update_skus(workspace, job_id),
        "recovery": lambda job_id: _recover_outbox(workspace, job_id),
        "export": lambda job_id: _send_orders(workspace, job_id, cutover),
        "check": lambda job_id: _check_updates(workspace, job_id, cutover),
    }
    for name, run_job in jobs.items():
        job_id = f"{run_id}-{name}"
        if log_table.output.find(job_id):
            logger.info("%s is finished already", job_id)
            continue
        logger.info("running %s", job_id)
        log_table.upsert(
            job_id,
            run_job(job_id).withColumns({"run_id": F.lit(run_id), "job": F.lit(name)}),
        )
    return log_table.read().filter(F.col("run_id") == run_id).select("measure", "total")


def _count_metric(metric_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(metric_name).alias("measure"), F.count("*").alias("total"))


def _update_skus(workspace: Workspace, job_id: str) -> DataFrame:
    outcomes = update_skus(workspace, job_id)
    return _count_metric(
        "skus_changed", outcomes.filter(F.col("outcome") != "unchanged")
    )


def _recover_outbox(workspace: Workspace, job_id: str) -> DataFrame:
    files = deliver_outbox(workspace, job_id)
    return _count_metric(
        "batches_uploaded", files.filter(F.col("action") == "uploaded")
    )


def _send_orders(workspace: Workspace, job_id: str, cutover: datetime) -> DataFrame:
    return _count_metric(
        "orders_exported", send_orders(workspace, job_id, cutover).orders
    )


def _check_updates(workspace: Workspace, job_id: str, cutover: datetime) -> DataFrame:
    dispatched_lines, stock_report = check_updates(workspace, job_id, cutover)
    return (
        _count_metric("lines_dispatched", dispatched_lines)
        .union(
            _count_metric(
                "unknown_skus", stock_report.filter(F.col("reason") == "unknown_sku")
            )
        )
        .union(
            _count_metric(
                "stock_mismatches", stock_report.filter(F.col("reason") == "mismatch")
            )
        )
    )
