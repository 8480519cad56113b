"""Persisted state of each order export in a workspace."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from parcelyard.functions.text import xml_safe
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators.orders import filter_lines_by_order_ids
from parcelyard.sources.filesystem import create_marker, list_names
from parcelyard.sources.order_xml import MANIFEST_SCHEMA, PART_FILE_PATTERN
from parcelyard.sources.schemas import ORDER_LINES_SCHEMA
from parcelyard.sources.tables import scan_folders, scan_table
from parcelyard.sources.versions import Version

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


class Export:
    """A snapshot of the orders selected for one batch, and their lines.

    All later steps read from this snapshot, which avoids rescanning the order history and ensures
    that a resumed run writes the same output as the interrupted one would have.
    """

    def __init__(
        self, workspace: Workspace, selection: Version, order_count: int | None = None
    ):
        self.workspace = workspace
        self.batch_id = selection.label
        self.path = selection.path
        self._order_count = order_count

    @classmethod
    def record(
        cls, workspace: Workspace, batch_id: str, select_orders: Callable[[], DataFrame]
    ) -> Export:
        """Snapshot the orders returned by ``select_orders``, unless ``batch_id`` already exists."""
        counts: dict[str, int] = {}

        def write_snapshot(path: str) -> None:
            observation = Observation()
            metrics = F.count("*").alias("orders"), F.count("id_problem").alias(
                "doubtful"
            )
            with_id_problems(select_orders()).observe(
                observation, *metrics
            ).write.parquet(f"{path}/orders")
            counts.update(observation.get)
            if problem_count := counts["doubtful"]:
                logger.warning(
                    "%d ids are written empty, changed or alike: %s",
                    problem_count,
                    path,
                )
            order_ids = scan_table(workspace.spark, f"{path}/orders", "order_id string")
            filter_lines_by_order_ids(
                workspace.order_contents(), order_ids
            ).write.parquet(f"{path}/lines")

        return cls(
            workspace,
            workspace.selections.publish(batch_id, write_snapshot),
            counts.get("orders"),
        )

    def order_count(self) -> int:
        """Return the number of selected orders. Only a resumed run needs to recount them."""
        return self.orders.count() if self._order_count is None else self._order_count

    @property
    def orders(self) -> DataFrame:
        """The selected orders: ``order_id``, ``id_problem`` and, for resent orders, ``reason``."""
        schema = "order_id string, id_problem string, reason string"
        return scan_table(self.workspace.spark, f"{self.path}/orders", schema)

    @property
    def lines(self) -> DataFrame:
        """All lines of the selected orders, as of selection time."""
        return scan_table(
            self.workspace.spark, f"{self.path}/lines", ORDER_LINES_SCHEMA
        )

    @property
    def manifest(self) -> DataFrame:
        """The file and position of each order. Empty until the files are written."""
        version = self.workspace.manifests.find(self.batch_id)
        return scan_folders(
            self.workspace.spark, [version.path] if version else [], MANIFEST_SCHEMA
        )

    @property
    def files(self) -> DataFrame:
        """The distinct ``file_name`` values in the manifest, preserving its partitioning."""
        return self.manifest.filter(F.col("order_position") == 1).select("file_name")

    def is_finished(self) -> bool:
        """Return whether the batch has been delivered, flagged and archived."""
        return FINISHED_MARKER in list_names(self.workspace.spark, self.path)

    def mark_finished(self) -> None:
        """Write the marker file that records the export as complete."""
        create_marker(self.workspace.spark, f"{self.path}/{FINISHED_MARKER}")


def with_id_problems(orders: DataFrame) -> DataFrame:
    """Add ``written_id`` (the order id sanitized for XML) and ``id_problem`` columns.

    ``id_problem`` is ``alike`` if the sanitized id collides with another order's, otherwise
    ``empty``, ``changed`` or null. Affected orders are still exported, and are identified by their
    position in the manifest.
    """
    written_id = F.col("written_id")
    id_problem = (
        F.when(F.count("*").over(Window.partitionBy(written_id)) > 1, "alike")
        .when(written_id == "", "empty")
        .when(written_id != F.col("order_id"), "changed")
    )
    return orders.withColumn("written_id", xml_safe("order_id")).withColumn(
        "id_problem", id_problem
    )


def read_manifests_for_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Read the manifests of the exports that the given files belong to."""
    # Collects only one row per export, regardless of the number of files.
    batch_ids = (
        files.select(F.regexp_extract("file_name", PART_FILE_PATTERN, 1))
        .distinct()
        .collect()
    )
    versions = [
        workspace.manifests.find(batch_id) for (batch_id,) in batch_ids if batch_id
    ]
    return scan_folders(
        workspace.spark,
        [version.path for version in versions if version],
        MANIFEST_SCHEMA,
    )


def read_all_manifests(workspace: Workspace) -> DataFrame:
    """Read the manifests of all exports in a workspace."""
    paths = [version.path for version in workspace.manifests.versions()]
    return scan_folders(workspace.spark, paths, MANIFEST_SCHEMA)
