"""An incrementally updated ledger that maps exported orders to their batch files.

Each file is parsed once and its orders are stored under a parse id (the ``reading`` column). A
second table maps each file to its current parse id, so archiving a file rewrites only one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import sum_money, total
from parcelyard.jobs.intake import quarantine_batches
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import batches
from parcelyard.operators.joins import lookup
from parcelyard.operators.ledger import ACTIONS_TO_PARSE, detect_file_changes
from parcelyard.sources.order_xml import BATCH_KEY, parse_batches, parse_listed_files
from parcelyard.sources.scratch import scratch_scope, materialize

FILES_SCHEMA = """
    folder string, file_name string, written_at timestamp_ntz, size bigint, stamp bigint,
    reading string
"""
PARSED_ORDERS_SCHEMA = """
    reading string, folder string, file_name string, is_readable boolean, order_position int,
    order_id string, order_date timestamp_ntz, grand_total decimal(18,2), product_count bigint,
    units bigint
"""


class BatchLedger:
    """Tracks the orders in a workspace's batch folders and in batches found only in the source."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self._plans = workspace.output("batch_ledger/plans")
        self._files = workspace.table("batch_ledger/files", FILES_SCHEMA, BATCH_KEY)
        self._readings = workspace.table(
            "batch_ledger/readings", PARSED_ORDERS_SCHEMA, ("reading", "order_position")
        )

    def listing(self) -> DataFrame:
        """Return the current batch and warehouse listings without opening any file."""
        workspace = self.workspace
        return materialize(
            batches.refresh_batch_listing(
                workspace.source.order_batches, workspace.folders
            )
        )

    def files(self) -> DataFrame:
        """Return the files present at the last update."""
        return self._files.read().dropna(subset="reading")

    def orders(self) -> DataFrame:
        """Return one row per order per readable file, as of the last update."""
        return _join_files_to_orders(self.files(), self._readings.unmerged())

    def orders_now(self, listing: DataFrame) -> DataFrame:
        """Compute what ``orders`` would return after an update, without writing to the workspace."""
        files = materialize(self._changes(listing, new_run_id()))
        return _join_files_to_orders(
            files, self._readings.unmerged().unionByName(self._parse(files))
        )

    def update(self, run_id: str, listing: DataFrame) -> DataFrame:
        """Record added, removed and changed files, and return the outcome for each listed file.

        The files table is published last, so readers do not see newly parsed orders until then.
        """
        changed = self._changes(listing, run_id).filter(F.col("action") != "unchanged")
        plan = self._plans.save(run_id, changed)
        quarantine_batches(
            self.workspace, run_id, self._readings.upsert(run_id, self._parse(plan))
        )
        self._files.upsert(run_id, plan)
        return self._report(plan)

    def _changes(self, listing: DataFrame, run_id: str) -> DataFrame:
        return detect_file_changes(
            batches.filter_written_batches(listing), self.files(), run_id
        )

    def _parse(self, changes: DataFrame) -> DataFrame:
        workspace = self.workspace
        join_keys = list(BATCH_KEY)
        to_parse = changes.filter(F.col("action").isin(*ACTIONS_TO_PARSE))
        is_in_source = F.col("on_disk").isNull()
        source_batches = workspace.source.order_batches.join(
            to_parse.filter(is_in_source), join_keys, "left_semi"
        )
        disk_files = to_parse.filter(~is_in_source).select(*join_keys, "on_disk")
        folders = workspace.folders.labelled(workspace.spark, "outbox", "sent")
        parsed = parse_listed_files(
            disk_files, folders, *batches.LEDGER_FIELDS
        ).unionByName(
            parse_batches(source_batches, *batches.LEDGER_FIELDS),
            allowMissingColumns=True,
        )
        return lookup(
            batches.to_ledger_rows(parsed),
            to_parse.select(*join_keys, "reading"),
            join_keys,
            "inner",
        )

    def _report(self, plan: DataFrame) -> DataFrame:
        action = F.coalesce("action", F.lit("unchanged"))
        is_quarantined = action.isin(*ACTIONS_TO_PARSE) & ~F.col("is_readable")
        return (
            self.files()
            .join(plan.select(*BATCH_KEY, "action"), list(BATCH_KEY), "left")
            .join(self._readings.unmerged().drop(*BATCH_KEY), "reading", "left")
            .withColumn(
                "action", F.when(is_quarantined, "quarantined").otherwise(action)
            )
            .groupBy(*BATCH_KEY, "action")
            .agg(
                F.count("order_position").alias("order_count"),
                total("units").alias("units"),
                sum_money("grand_total").alias("grand_total"),
            )
        )


@scratch_scope()
def update_batch_ledger(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Update the ledger of exported orders, parsing only new and changed batch files.

    Returns each file's order count, units, total and ``action``: ``added``, ``changed``, ``moved``
    (archived), ``unchanged``, or ``quarantined`` when it is first found unreadable.
    """
    ledger = BatchLedger(workspace)
    return ledger.update(run_id or new_run_id(), ledger.listing())


def _join_files_to_orders(files: DataFrame, parsed_orders: DataFrame) -> DataFrame:
    orders = parsed_orders.dropna(subset="order_position").drop(
        *BATCH_KEY, "is_readable"
    )
    file_locations = files.select("reading", *BATCH_KEY, "written_at")
    joined = lookup(orders, file_locations, "reading", "inner")
    return joined.select(*BATCH_KEY, "written_at", *orders.drop("reading").columns)
