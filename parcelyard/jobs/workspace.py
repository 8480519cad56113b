"""The workspace directory that holds all job and stream outputs."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.operators import (
    batches,
    erasure,
    feeds,
    flags,
    sku_changes,
    stock_corrections,
)
from parcelyard.sources.batch_files import BatchFolders
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.order_tables import OrderTable
from parcelyard.sources.schemas import (
    ORDER_CONTACTS_SCHEMA,
    ORDER_LINES_SCHEMA,
    STORED_MONTH_COLUMN,
)
from parcelyard.sources.scratch import new_scratch_path
from parcelyard.sources.shop import ShopSource, Shop
from parcelyard.sources.versions import KeyedTable, VersionedOutput

ORDER_FLAGS_SCHEMA = """
    line_id bigint, order_id string, is_exported boolean, is_sent boolean, is_dispatched boolean
"""
SKU_EDITS_SCHEMA = """
    target string, stored_id string, sku string, handle string,
    received_at timestamp_ntz, file_name string, line_no bigint
"""
STOCK_EDITS_SCHEMA = (
    "product_id string, variant_row_id bigint, level string, replaces bigint"
)


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


class Workspace:
    """The shop's source tables, overlaid with the changes that jobs have published.

    Source tables are read-only. A job publishes a new table version by writing only the changed
    values, so the cost scales with the change rather than the table. ``shop`` returns the current
    version of each table: flags, SKUs and stock levels set here override the source, and all other
    values come from the source, so the shop can keep adding and editing rows.

    Once an extract has been merged into ``history`` or ``contacts``, that table replaces its
    source table, and later shop edits arrive through subsequent extracts.
    """

    def __init__(self, source: Shop, root: str, folders: BatchFolders | None = None):
        self.spark = source.spark
        self.source = source
        self.root = str(root).rstrip("/")
        self.folders = folders or BatchFolders.under(self.path_of("batches"))

    @classmethod
    def scratch(cls, spark: SparkSession, source: ShopSource) -> Workspace:
        """Create an empty workspace in the cluster's shared scratch directory for a fresh run."""
        return cls(Shop.of(spark, source), new_scratch_path(spark))

    def reading(self, **tables: DataFrame) -> Workspace:
        """Return a view of this workspace with the given source tables overridden."""
        return Workspace(self.source.replacing(**tables), self.root, self.folders)

    def folder(self, path: str) -> Folder:
        """Return a folder handle that can be used in Spark tasks."""
        return self.folders.for_tasks(self.spark, path)

    def path_of(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def output(self, name: str) -> VersionedOutput:
        """Return a versioned output that each run replaces."""
        return VersionedOutput(self.spark, self.path_of(name))

    def table(
        self, name: str, schema: str, key_cols: tuple[str, ...], *merge_exprs: Column
    ) -> KeyedTable:
        """Return a keyed table that runs upsert into."""
        return KeyedTable(self.output(name), schema, key_cols, merge_exprs)

    @property
    def selections(self) -> VersionedOutput:
        """The orders selected for each export, labelled by batch ID."""
        return self.output("export/selections")

    @property
    def manifests(self) -> VersionedOutput:
        """The output locations of each export's orders, labelled by batch ID."""
        return self.output("export/manifests")

    @cached_property
    def history(self) -> OrderTable:
        """The stored order lines, including their flags."""
        return OrderTable(
            self.output("history/lines"), ORDER_LINES_SCHEMA, ("order_id", "line_id")
        )

    @cached_property
    def contacts(self) -> OrderTable:
        """The stored order headers."""
        return OrderTable(
            self.output("history/contacts"), ORDER_CONTACTS_SCHEMA, ("order_id",)
        )

    @cached_property
    def order_flags(self) -> KeyedTable:
        """The flags set on source order lines before the history table existed."""
        merge_exprs = [
            F.bool_or(f"is_{step}").alias(f"is_{step}")
            for step in flags.WAREHOUSE_STEPS
        ]
        return self.table(
            "order_flags", ORDER_FLAGS_SCHEMA, ("order_id", "line_id"), *merge_exprs
        )

    @cached_property
    def sku_edits(self) -> KeyedTable:
        """SKU edits for variants and products, kept in one table so both update atomically."""
        merge_exprs = feeds.latest_by_arrival(
            "sku", "handle", *feeds.ARRIVAL_ORDER_COLUMNS
        )
        return self.table(
            "sku_edits", SKU_EDITS_SCHEMA, ("target", "stored_id"), *merge_exprs
        )

    @cached_property
    def stock_edits(self) -> KeyedTable:
        """Stock edits for variants and products, kept in one table so both update atomically."""
        return self.table(
            "stock_edits", STOCK_EDITS_SCHEMA, ("product_id", "variant_row_id")
        )

    @cached_property
    def erased_orders(self) -> KeyedTable:
        """The orders whose customer data has been erased. Each order is upserted only once."""
        return self.table("erasure/orders", "order_id string", ("order_id",))

    def without_erased_contacts(self, contacts_df: DataFrame) -> DataFrame:
        """Apply this workspace's erasures to the given source order headers."""
        erased_table = self.erased_orders
        return (
            erasure.erase_contacts(contacts_df, erased_table.unmerged())
            if erased_table.exists()
            else contacts_df
        )

    def order_lines(self) -> DataFrame:
        """Return the current version of the order lines."""
        if self.history.exists():
            return self.history.read()
        return self.with_flags(self.source.order_lines)

    def order_contents(self) -> DataFrame:
        """Return the order lines for jobs that do not need flags. The flags may be stale."""
        return self.history.read() if self.history.exists() else self.source.order_lines

    def standing_stock_edits(self) -> DataFrame:
        """Return the stock edits that have not expired."""
        return self.stock_edits.read().dropna(subset="level")

    def with_flags(self, lines_df: DataFrame) -> DataFrame:
        """Apply this workspace's flags to the given source order lines."""
        flags_table = self.order_flags
        return (
            flags.apply_flag_changes(lines_df, flags_table.read())
            if flags_table.exists()
            else lines_df
        )

    def shop(self) -> Shop:
        """Return a snapshot of all tables at their current version, isolated from later publishes."""
        shop = self.source
        if self.history.exists() or self.order_flags.exists():
            shop = shop.replacing(order_lines=self.order_lines())
        if self.erased_orders.exists():
            shop = shop.replacing(
                order_contacts=self.without_erased_contacts(shop.order_contacts),
                shipments=erasure.erase_shipments(
                    shop.shipments, self.erased_orders.unmerged()
                ),
            )
        if self.contacts.exists():
            shop = shop.replacing(
                order_contacts=self.contacts.read().drop(STORED_MONTH_COLUMN)
            )
        if self.sku_edits.exists():
            edits_df = self.sku_edits.read()
            shop = shop.replacing(
                product_variants=sku_changes.update_variant_skus(
                    shop.product_variants, edits_df
                ),
                entry_fields=sku_changes.upsert_product_skus(
                    shop.entry_fields, edits_df
                ),
            )
        if self.stock_edits.exists():
            edits_df = self.standing_stock_edits()
            variants_df = shop.product_variants
            shop = shop.replacing(
                product_variants=stock_corrections.update_variant_stock(
                    variants_df, edits_df
                ),
                entry_fields=stock_corrections.upsert_product_stock(
                    shop.entry_fields, edits_df
                ),
            )
        return shop

    def with_batches(self) -> Shop:
        """Like ``shop``, but with ``order_batches`` refreshed from the batch folders."""
        batches_df = batches.refresh_batches(self.source.order_batches, self.folders)
        return self.shop().replacing(order_batches=batches_df)

    def mark_orders(
        self,
        run_id: str,
        orders: DataFrame,
        step: str,
        lines_df: DataFrame | None = None,
    ) -> DataFrame:
        """Set the ``step`` flag on the given orders, publish it and return the changed lines.

        Only the parts of the table that can contain those orders are read, and only changed lines
        are written. If ``lines_df`` is given, flagging is restricted to those lines.
        """
        label = f"{run_id}-{step}"
        flags_table = self.order_flags

        def build_updated_lines() -> DataFrame:
            flagged_df = flags.build_flagged_lines(
                self.history.read(), orders, step, among=lines_df
            )
            return flagged_df.withColumn("change", F.lit("updated"))

        if self.history.exists() and not flags_table.output.find(label):
            return self.history.upsert(label, build_updated_lines)
        existing_df = flags_table.unmerged() if flags_table.exists() else None
        candidates_df = self.source.order_lines if lines_df is None else lines_df
        return flags_table.upsert(
            label, flags.build_flag_changes(candidates_df, orders, step, existing_df)
        )

    def has_marked(self, run_id: str, step: str) -> bool:
        """Return whether a run has already published its ``mark_orders`` result for ``step``."""
        tables = self.history, self.order_flags
        return any(table.output.find(f"{run_id}-{step}") for table in tables)
