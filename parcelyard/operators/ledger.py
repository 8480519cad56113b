"""Detect batch file changes against a ledger using only the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.sources.order_xml import BATCH_KEY

# Files with these actions must be parsed.
ACTIONS_TO_PARSE = ("added", "changed")


def detect_file_changes(
    listing: DataFrame, known_files: DataFrame, run_id: str
) -> DataFrame:
    """Return each listed or known file with its ``action`` and parse result ID (``reading``).

    A file is ``unchanged`` if its size and stamp match the ledger, and ``removed`` if it is not
    listed. It is ``moved`` if a file with the same name, size and write time has just left the
    outbox, in which case it inherits that file's ``reading``. Any other file is ``added`` or
    ``changed`` and gets a new ``reading`` derived from ``run_id``.
    """
    previous = F.col("was")
    is_listed = F.col("is_listed").isNotNull()
    ledger_entry = F.struct("written_at", "size", "stamp", "reading").alias("was")
    has_left_outbox = (F.col("folder") == "outbox") & ~is_listed
    removed_outbox_entry = F.max(F.when(has_left_outbox, previous)).over(
        Window.partitionBy("file_name")
    )

    is_unchanged = F.col("size").eqNullSafe(previous["size"]) & (
        F.col("stamp") == previous["stamp"]
    )
    move_source = F.col("departed")
    is_moved = (F.col("size") == move_source["size"]) & (
        F.col("written_at") == move_source["written_at"]
    )
    action = (
        F.when(~is_listed, "removed")
        .when(is_unchanged, "unchanged")
        .when(is_moved, "moved")
        .when(previous.isNull(), "added")
        .otherwise("changed")
    )
    parse_id = (
        F.when(action == "unchanged", previous["reading"])
        .when(action == "moved", move_source["reading"])
        .when(is_listed, F.concat_ws("/", F.lit(run_id), *BATCH_KEY))
    )
    return (
        listing.withColumn("is_listed", F.lit(True))
        .join(known_files.select(*BATCH_KEY, ledger_entry), list(BATCH_KEY), "full")
        .withColumn("departed", removed_outbox_entry)
        .select(*listing.columns, action.alias("action"), parse_id.alias("reading"))
    )
