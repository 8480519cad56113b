"""Erase customer PII for old, completed orders from all data stored in a workspace."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.jobs.exports import read_all_manifests
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import erasure
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.filesystem import list_names
from parcelyard.sources.named_files import scan_files, write_files
from parcelyard.sources.order_xml import BATCH_KEY
from parcelyard.sources.parquet_files import rewrite_in_place
from parcelyard.sources.schemas import STORED_MONTH_COLUMN
from parcelyard.sources.scratch import scratch_scope, materialize
from parcelyard.sources.shop import Shop
from parcelyard.sources.tables import scan_table

ERASED_TABLES = "erasure/tables"


class ErasureResult(NamedTuple):
    """The tables published by a run, and the unreadable batches that need manual review."""

    order_contacts: DataFrame
    shipments: DataFrame
    unreadable: DataFrame


@scratch_scope()
def erase_expired_customer_data(
    workspace: Workspace,
    placed_before: datetime,
    run_id: str | None = None,
    cutover: datetime = rules.CUTOVER,
) -> ErasureResult:
    """Erase names, addresses, emails and phone numbers of non-pending orders placed before a cutoff.

    Order headers and quote requests are published in full with these values removed, and the
    workspace masks them in later source data. Archived batches, previews, snapshots, stored headers
    and earlier outputs of this job are rewritten in place. The source and the outbox are not
    modified. Every step is idempotent.
    """
    run_id = run_id or new_run_id()
    shop = workspace.shop()
    erased_orders = workspace.erased_orders
    expired_orders = erasure.find_expired_orders(
        shop.order_lines, shop.entry_fields, placed_before, cutover
    )
    erased_orders.upsert(
        run_id, expired_orders.join(erased_orders.unmerged(), "order_id", "left_anti")
    )
    _erase_tables(workspace, erased_orders.unmerged())
    unreadable = _erase_files(workspace, erased_orders.unmerged())
    unreadable = workspace.output("erasure/unreadable").save(run_id, unreadable)

    def write_tables(path: str) -> None:
        for name in ("order_contacts", "shipments"):
            getattr(workspace.shop(), name).write.parquet(f"{path}/{name}.parquet")

    tables = Shop(
        workspace.spark,
        workspace.output(ERASED_TABLES).publish(run_id, write_tables).path,
    )
    return ErasureResult(tables.order_contacts, tables.shipments, unreadable)


def read_batch_xml(workspace: Workspace, folders: dict[str, Folder]) -> DataFrame:
    """Read the files in the labelled folders, with each file's bytes in ``xml_text``."""
    files = scan_files(workspace.spark, folders, with_content=True)
    return files.withColumnRenamed("content", "xml_text")


def _erase_files(workspace: Workspace, orders: DataFrame) -> DataFrame:
    """Erase PII from archived batches and previews, and return the unreadable files."""
    spark = workspace.spark
    previews_path = workspace.path_of("export/previews")
    folders = workspace.folders.labelled(spark, "sent", "quarantine")
    folders |= {
        name: workspace.folder(previews_path).child(name)
        for name in list_names(spark, previews_path)
    }
    parsed_batches = materialize(
        erasure.with_customers(read_batch_xml(workspace, folders))
    )
    positions = materialize(
        erasure.find_erasure_positions(
            parsed_batches, orders, read_all_manifests(workspace)
        )
    )
    for (label,) in positions.select("folder").distinct().collect():
        files = erasure.erase_batches(
            read_batch_xml(workspace, {label: folders[label]}), positions
        )
        redacted_files = files.dropna(subset="positions").withColumnRenamed(
            "erased_text", "content"
        )
        write_files(redacted_files, folders[label])
    return parsed_batches.filter(F.col("customers").isNull()).select(*BATCH_KEY)


def _erase_tables(workspace: Workspace, orders: DataFrame) -> None:
    """Rewrite every copy of each table containing PII, including superseded and incomplete ones."""
    spark = workspace.spark

    def erase_archived_batches(batches: DataFrame) -> DataFrame:
        parsed_batches = materialize(erasure.with_customers(batches))
        positions = erasure.find_erasure_positions(
            parsed_batches, orders, read_all_manifests(workspace)
        )
        redacted_batches = erasure.erase_batches(batches, positions)
        return redacted_batches.withColumn(
            "xml_text", F.coalesce("erased_text", "xml_text")
        )

    transforms = {
        "order_contacts": partial(erasure.erase_contacts, orders=orders),
        "shipments": partial(erasure.erase_shipments, orders=orders),
        "order_batches": erase_archived_batches,
    }
    table_copies = [
        (f"{path}/{name}.parquet", Shop.schema_of(name), name)
        for output in ("snapshots", ERASED_TABLES)
        for path in workspace.output(output).attempts()
        for name in transforms
        if f"{name}.parquet" in list_names(spark, path)
    ]
    contacts_table = workspace.contacts
    table_copies += [
        (path, contacts_table.file_schema, "order_contacts")
        for path in contacts_table.output.attempts()
    ]
    for path, schema, name in table_copies:
        df = scan_table(spark, path, schema).drop(STORED_MONTH_COLUMN)
        rewrite_in_place(df, workspace.folder(path), transforms[name])
        contacts_table.refresh()
