"""Order history, partitioned by month so that each month can be read or reloaded independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import sum_money, total
from parcelyard.functions.times import truncate_to_month
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.sources.filesystem import create_marker, list_names
from parcelyard.sources.schemas import ORDER_LINES_SCHEMA
from parcelyard.sources.tables import scan_folders

OUTPUT_NAME = "order_history"
PARTITION_COLUMN = "stored_under"

# Partition value for lines with a null date.
QUARANTINE_PARTITION = "quarantine"

# Marks a full load, which supersedes all earlier loads.
FULL_LOAD_MARKER = "_WHOLE_TABLE"


def load_order_history(
    workspace: Workspace, run_id: str | None = None, months: Sequence[date] = ()
) -> DataFrame:
    """Store the source's order lines unchanged, and return control totals of the stored history.

    If ``months`` is given, only those partitions are loaded and overwritten. Raises
    ``SchemaMismatchError`` if a source column is missing or has a different type.
    """
    spark = workspace.spark
    partitions = [str(month.replace(day=1)) for month in months]
    partition_value = F.coalesce(
        truncate_to_month("date_added").cast("string"), F.lit(QUARANTINE_PARTITION)
    )
    lines = workspace.source.checked("order_lines").withColumn(
        PARTITION_COLUMN, partition_value
    )
    if partitions:
        lines = lines.filter(F.col(PARTITION_COLUMN).isin(partitions))

    def write(path: str) -> None:
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        lines.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        # A month that is now empty still needs a partition folder to supersede the earlier one.
        markers = [
            f"{PARTITION_COLUMN}={name}/_LOADED" for name in set(partitions)
        ] or [FULL_LOAD_MARKER]
        for marker in markers:
            create_marker(spark, f"{path}/{marker}")

    workspace.output(OUTPUT_NAME).publish(run_id or new_run_id(), write)
    return control_totals(read_order_history(workspace, with_quarantine=True))


def read_order_history(
    workspace: Workspace, with_quarantine: bool = False
) -> DataFrame:
    """Read the stored order lines, using the latest load of each monthly partition."""
    partition_paths: dict[str, str] = {}
    for version in reversed(workspace.output(OUTPUT_NAME).versions()):
        names = list_names(workspace.spark, version.path)
        for name in names:
            if name.startswith(f"{PARTITION_COLUMN}="):
                partition_paths.setdefault(name, f"{version.path}/{name}")
        if FULL_LOAD_MARKER in names:
            break
    if not with_quarantine:
        partition_paths.pop(f"{PARTITION_COLUMN}={QUARANTINE_PARTITION}", None)
    return scan_folders(
        workspace.spark, list(partition_paths.values()), ORDER_LINES_SCHEMA
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and amount by month for reconciliation with the shop."""
    return lines.groupBy(truncate_to_month("date_added").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("quantity").alias("units"),
        sum_money("line_amount").alias("amount"),
    )
