"""Sync the shop's orders into workspace tables so that daily jobs scan only the data they need."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard import rules
from parcelyard.jobs.order_history import control_totals
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import orders
from parcelyard.operators.flags import FLAG_COLUMNS, WAREHOUSE_STEPS
from parcelyard.operators.merges import merge_changes
from parcelyard.sources.order_tables import OrderTable
from parcelyard.sources.schemas import STORED_MONTH_COLUMN
from parcelyard.sources.scratch import scratch_scope, materialize
from parcelyard.sources.tables import scan_checked_table

# Rows from a shop table, as a DataFrame or a Parquet path. None means the full source table.
Extract = DataFrame | str | None


@scratch_scope()
def sync_order_history(
    workspace: Workspace,
    run_id: str | None = None,
    extract: Extract = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert a full or partial extract of order lines into the stored history, by ``line_id``.

    Existing lines take the extract's values, but their exported, sent and dispatched flags are
    never cleared. Lines missing from the extract are kept. Only changed lines are written, and they
    are returned with a ``change`` column, so repeating a merge is a no-op. After the first merge,
    all jobs and queries in the workspace use the stored history. An extract may contain duplicate
    rows, but must have all columns and only one version of each line.
    """
    lines = workspace.with_flags(_read_extract(workspace, "order_lines", extract))
    sticky_flags = [f"is_{step}" for step in WAREHOUSE_STEPS]
    buckets = buckets or workspace.contacts.buckets()
    return _merge(workspace.history, run_id, lines, "line_id", buckets, sticky_flags)


@scratch_scope()
def sync_order_contacts(
    workspace: Workspace, run_id: str | None = None, extract: Extract = None
) -> DataFrame:
    """Upsert an extract of order headers by ``order_id``, using the same bucketing as the lines."""
    contacts = workspace.without_erased_contacts(
        _read_extract(workspace, "order_contacts", extract)
    )
    return _merge(
        workspace.contacts, run_id, contacts, "order_id", workspace.history.buckets()
    )


def compact_order_history(workspace: Workspace, buckets: int | None = None) -> None:
    """Compact the stored order lines and headers, optionally changing the bucket count."""
    for table in (workspace.history, workspace.contacts):
        table.compact(buckets)


def build_merge_report(
    workspace: Workspace, merged_lines: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Return each stored order's current state, with counts of lines a merge inserted and updated."""
    lines = workspace.history.read()
    entry_fields = workspace.shop().entry_fields
    count_exprs = [
        F.count_if(F.col("change") == change_type).alias(f"{change_type}_lines")
        for change_type in ("inserted", "updated")
    ]
    # Only open, undispatched lines make an order ready or pending; materialize them once for both.
    undispatched_lines = materialize(
        orders.filter_open_order_lines(lines, cutover)
        .transform(orders.filter_by_flags, dispatched=False)
        .select(
            "order_id", "product_id", "date_added", "fulfilment_status", *FLAG_COLUMNS
        )
    )
    ready_orders = orders.ready_orders(undispatched_lines, entry_fields, cutover)
    pending_orders = orders.get_pending_orders(
        undispatched_lines, entry_fields, cutover
    )
    change_counts = merged_lines.groupBy("order_id").agg(*count_exprs)
    return (
        lines.groupBy("order_id")
        .agg(F.count_if("is_dispatched").alias("dispatched_lines"), *orders.totals())
        .join(change_counts, "order_id", "left")
        .join(
            ready_orders.select("order_id", F.lit(True).alias("is_ready")),
            "order_id",
            "left",
        )
        .join(
            pending_orders.select("order_id", F.lit(True).alias("is_pending")),
            "order_id",
            "left",
        )
        .select(
            *change_counts.columns,
            "dispatched_lines",
            "is_ready",
            "is_pending",
            "order_total",
        )
        .fillna(
            {
                "inserted_lines": 0,
                "updated_lines": 0,
                "is_ready": False,
                "is_pending": False,
            }
        )
    )


def control_totals_for_changed_months(
    workspace: Workspace, changed_lines: DataFrame
) -> DataFrame:
    """Compute control totals for the months affected by a merge or flag update.

    Dynamic partition pruning skips the other months, so they are not read.
    """
    months = changed_lines.select(STORED_MONTH_COLUMN).distinct()
    return control_totals(
        workspace.history.read().join(months, STORED_MONTH_COLUMN, "left_semi")
    )


def _read_extract(workspace: Workspace, table_name: str, extract: Extract) -> DataFrame:
    source = workspace.source
    if isinstance(extract, str):
        return scan_checked_table(
            workspace.spark, extract, source.schema_of(table_name)
        )
    if extract is None and table_name not in source.given:
        return source.checked(table_name)
    df = source.given[table_name] if extract is None else extract
    schema = StructType.fromDDL(source.schema_of(table_name))
    # The select fails on a missing column, which would otherwise overwrite stored values with nulls.
    return df.select(*schema.names).to(schema)


def _merge(
    table: OrderTable,
    run_id: str | None,
    extract: DataFrame,
    merge_key: str,
    buckets: int | None,
    sticky_flags: Sequence[str] = (),
) -> DataFrame:
    def compute_changes() -> DataFrame:
        if table.exists():
            return merge_changes(table.read(), extract, merge_key, sticky_flags)
        return extract.withColumn("change", F.lit("inserted"))

    return table.upsert(
        f"{run_id or new_run_id()}-merge", lambda: compute_changes().distinct(), buckets
    )
