"""Poll an inbox whose files are appended to or overwritten in place.

A file name does not identify a version, and a file may change again at any time. Files are
therefore identified by content fingerprint, and their lines are landed in the workspace before use.
Most polls find nothing new, so files with an unchanged size and modification stamp are not opened.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.fingerprints import multiset_fingerprint
from parcelyard.functions.times import timestamp_literal
from parcelyard.jobs import loads, sku_updates
from parcelyard.jobs.intake import (
    FileRegistry,
    get_files_to_read,
    get_files_to_register,
)
from parcelyard.jobs.warehouse_updates import apply_listed_tracking_files
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import feeds, stock, tracking
from parcelyard.sources.csv_files import list_csv_files, read_csv_lines
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.schemas import FEED_LINES_SCHEMA
from parcelyard.sources.scratch import scratch_scope, materialize
from parcelyard.sources.tables import scan_folders, scan_table, stream_table
from parcelyard.sources.versions import KeyedTable, VersionedOutput, Version

logger = logging.getLogger(__name__)

# File name prefixes of the stock snapshots and SKU change files in an inbox.
STOCK_FILE_PREFIX = "ProductStock"
SKU_FILE_PREFIX = "sku_dump"

CHANGE_LOG_SCHEMA = """
    delivered_at timestamp_ntz, target string, target_id string, action string,
    old_value string, new_value string
"""
TRACKING_LOG_SCHEMA = """
    poll_no int, file_name string, action string, tracking_rows bigint, lines_flagged bigint
"""


class Delivery(NamedTuple):
    """A landed version of a feed, with its timestamp if it was landed by the current poll."""

    version: Version
    received_at: datetime | None = None


ApplyDelivery = Callable[[Workspace, Delivery], DataFrame]


class FetchResult(NamedTuple):
    """The result for each file processed by a run, and the days for which no file was found."""

    files: DataFrame
    missing_days: list[date]


def change_log(workspace: Workspace) -> KeyedTable:
    """Return the table of stock level and SKU changes made by polls, with old and new values."""
    return workspace.table(
        "polls/changes", CHANGE_LOG_SCHEMA, ("delivered_at", "target", "target_id")
    )


def tracking_log(workspace: Workspace) -> DataFrame:
    """Return the per-file results of every tracking poll."""
    polls = workspace.output("polls/tracking").versions()
    return scan_folders(
        workspace.spark, [poll.path for poll in polls], TRACKING_LOG_SCHEMA
    )


@scratch_scope()
def poll_feeds(
    workspace: Workspace, inbox: str, delivered_at: datetime | None = None
) -> None:
    """Apply an inbox's stock snapshot and SKU changes if they have changed since the last poll.

    All files of a feed form one delivery, timestamped by the latest file unless ``delivered_at`` is
    given. A delivery landed by an interrupted poll is completed first, regardless of the inbox's
    current contents. A feed is not read if its file names, sizes and stamps match the last poll.
    """
    for feed, prefix, apply_fn in (
        (feeds.STOCK_FEED, STOCK_FILE_PREFIX, _replace_stock),
        (feeds.SKU_CHANGES_FEED, SKU_FILE_PREFIX, _apply_sku_changes),
    ):
        deliveries = workspace.output(f"polls/deliveries/{feed.name}")
        if latest_version := deliveries.latest():
            _apply_delivery_once(workspace, feed, Delivery(latest_version), apply_fn)

        # List the files before reading them, so a write in between is detected by the next poll.
        # The listing is recorded against the current delivery and is not valid for later ones.
        listings = workspace.output(f"polls/listings/{feed.name}")
        pattern = f"{prefix}*.csv"
        digest = _listing_digest(workspace.folder(inbox), pattern)
        if digest and listings.find(_listing_label(digest, latest_version)):
            continue
        lines = read_csv_lines(workspace.spark, inbox, pattern=pattern)
        if new_delivery := _land_if_new(deliveries, lines, delivered_at):
            _apply_delivery_once(workspace, feed, new_delivery, apply_fn)
            latest_version = new_delivery.version
        if digest:
            listings.publish(
                _listing_label(digest, latest_version), write=lambda path: None
            )


@scratch_scope()
def poll_tracking_files(workspace: Workspace, inbox: str) -> DataFrame:
    """Flag the orders in an inbox's new or changed tracking files, and log the result per file.

    A poll is committed when its log is written, so the next call resumes an interrupted poll.
    """
    polls = workspace.output("polls/tracking")
    previous_paths = [poll.path for poll in polls.versions()]
    poll_no = len(previous_paths) + 1
    folder = workspace.folder(inbox)
    listing = list_csv_files(workspace.spark, folder, tracking.is_finished())
    update = apply_listed_tracking_files(workspace, f"poll-{poll_no}", listing, folder)

    previous_log = scan_folders(
        workspace.spark, previous_paths[-1:], TRACKING_LOG_SCHEMA
    )
    is_unchanged = F.col("action") == "unchanged"
    row_count = F.when(is_unchanged, F.zeroifnull("held")).otherwise(
        F.col("tracking_rows")
    )
    log = (
        update.counts()
        .join(
            previous_log.select("file_name", F.col("tracking_rows").alias("held")),
            "file_name",
            "left",
        )
        .withColumns({"poll_no": F.lit(poll_no), "tracking_rows": row_count})
    )
    return polls.save(f"poll-{poll_no}", log.select(*previous_log.columns))


@scratch_scope()
def fetch_tracking_files(
    workspace: Workspace,
    inbox: str,
    run_id: str | None = None,
    day: date | None = None,
    until: date | None = None,
    arrivals: DataFrame | None = None,
) -> FetchResult:
    """Apply the unprocessed tracking files for one day, a date range, or by default all dates.

    A file belongs to a day if its name contains that date and it arrived by the end of that day.
    Late-arriving files are picked up by a catch-up run without ``day``. Files are selected from the
    folder listing and the processed-file registry, and no other file is opened. Arrival time is the
    file's modification time. If copying has reset those times, pass ``arrivals`` with ``file_name``
    and ``received_at`` for every file.
    """
    if until and not day:
        raise ValueError("a range of days needs a first day")
    run_id, folder, until = (
        run_id or new_run_id(),
        workspace.folder(inbox),
        until or day,
    )
    file_filter = tracking.is_finished()
    if day:
        date_strings = [bound.isoformat().replace("-", "") for bound in (day, until)]
        file_filter &= F.col("file_name").contains(commonprefix(date_strings))
    listing = list_csv_files(workspace.spark, folder, file_filter)
    if arrivals is not None:
        listing = listing.drop("received_at").join(arrivals, "file_name", "left")

    missing_days = []
    if day:
        covered_dates = tracking.get_covered_dates(day, until)
        listing = materialize(listing.filter(F.size(covered_dates) > 0))
        # Safe to collect: at most one row per day in the range.
        found_days = {
            d for (d,) in listing.select(F.explode(covered_dates)).distinct().collect()
        }
        missing_days = sorted(
            {day + timedelta(offset) for offset in range((until - day).days + 1)}
            - found_days
        )
    if missing_days:
        logger.warning("no tracking file for %s", ", ".join(map(str, missing_days)))
    processed = get_files_to_read(
        apply_listed_tracking_files(workspace, run_id, listing, folder).counts()
    )
    return FetchResult(
        workspace.output("polls/fetches").save(run_id, processed), missing_days
    )


class Inbox:
    """A streaming source for an inbox, needed as Spark's file source reads each path only once."""

    def __init__(self, workspace: Workspace, feed: feeds.FeedSpec, folder: str):
        self.spark = workspace.spark
        self.feed = feed
        self.folder = workspace.folder(folder)
        self._register = FileRegistry(workspace, f"inbox/{feed.name}")
        self._landed = workspace.output(f"landed/{feed.name}")

    @scratch_scope()
    def land(self) -> None:
        """Copy new and changed files to the landing area that ``stream`` reads.

        Stock snapshots are dated by day, so identical content on a different day counts as changed.
        """
        run_id = new_run_id()
        is_stock = self.feed is feeds.STOCK_FEED
        listing = list_csv_files(self.spark, self.folder, by_day=is_stock)
        extra_columns = ["received_at"] * is_stock
        files, new_lines = self._register.claim_listed(
            run_id, listing, self.folder, *extra_columns
        )
        if not get_files_to_read(files).isEmpty():
            self._landed.save(
                run_id, new_lines.withColumn(feeds.DELIVERY_COLUMN, F.lit(run_id))
            )
        if not get_files_to_register(files).isEmpty():
            self._register.register(run_id, files)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and future landed lines, each tagged with its delivery id."""
        schema = f"{FEED_LINES_SCHEMA}, {feeds.DELIVERY_COLUMN} string"
        return stream_table(
            self.spark, f"{self._landed.path}/*/*.parquet", schema, files_per_batch
        )


def _listing_digest(folder: Folder, pattern: str) -> str | None:
    """Hash the matching files' names, sizes and stamps, or return None if any is too new to trust."""
    files = sorted(folder.visible_files(lambda name: fnmatchcase(name, pattern)))
    if any(file.stamp is None for file in files):
        return None
    return hashlib.sha256(repr(files).encode()).hexdigest()


def _listing_label(digest: str, current_version: Version | None) -> str:
    return f"{current_version.number if current_version else 0}-{digest}"


def _land_if_new(
    deliveries: VersionedOutput, lines: DataFrame, delivered_at: datetime | None
) -> Delivery | None:
    """Store a feed's lines as a delivery, unless they are empty or duplicate the latest one."""
    content_hash = multiset_fingerprint("file_name", "line_no", "line_text").cast(
        "string"
    )
    fingerprint, modified_at = lines.select(
        F.md5(content_hash), F.max("received_at")
    ).first()
    latest_version = deliveries.latest()
    if modified_at is None or (
        latest_version and latest_version.label.endswith(fingerprint)
    ):
        return None
    received_at = delivered_at or modified_at
    timestamped_lines = lines.withColumn("received_at", timestamp_literal(received_at))
    version = deliveries.publish(
        f"{new_run_id()}-{fingerprint}", timestamped_lines.write.parquet
    )
    return Delivery(version, received_at)


def _apply_delivery_once(
    workspace: Workspace,
    feed: feeds.FeedSpec,
    delivery: Delivery,
    apply_fn: ApplyDelivery,
) -> None:
    log = change_log(workspace)
    label = delivery.version.label
    if not log.output.find(label):
        lines = scan_table(workspace.spark, delivery.version.path, FEED_LINES_SCHEMA)
        changes = apply_fn(workspace.reading(**{feed.name: lines}), delivery)
        # All lines in a delivery share the same timestamp, so reading one row is enough.
        log.upsert(
            label,
            changes.withColumn(
                "delivered_at", feeds.latest_received_at(lines.limit(1))
            ),
        )


def _replace_stock(workspace: Workspace, delivery: Delivery) -> DataFrame:
    label = delivery.version.label
    new_snapshot = loads.load_stock_snapshot(workspace, label, delivery.received_at)
    stock_output = workspace.output(loads.CURRENT_STOCK_PATH)
    previous_paths = [
        version.path for version in stock_output.versions() if version.label != label
    ]
    old_snapshot = scan_folders(
        workspace.spark, previous_paths[-1:], "sku string, warehouse_stock bigint"
    )
    return stock.diff_stock_snapshots(old_snapshot, new_snapshot).select(
        F.lit("stock").alias("target"),
        F.col("sku").alias("target_id"),
        "action",
        F.col("old_level").cast("string").alias("old_value"),
        F.col("new_level").cast("string").alias("new_value"),
    )


def _apply_sku_changes(workspace: Workspace, delivery: Delivery) -> DataFrame:
    label = delivery.version.label
    outcomes = sku_updates.update_skus(workspace, label).filter(
        F.col("outcome") != "unchanged"
    )
    column_mapping = {"outcome": "action", "old_sku": "old_value", "sku": "new_value"}
    return outcomes.drop("handle").withColumnsRenamed(column_mapping)
