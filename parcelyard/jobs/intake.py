"""Ingestion state for incoming files: quarantined records and the processed-file registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.fingerprints import multiset_fingerprint
from parcelyard.functions.text import empty_if_null
from parcelyard.functions.times import TIMESTAMP_TYPE
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import feeds
from parcelyard.operators.joins import lookup
from parcelyard.sources.csv_files import read_listed_lines
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.order_xml import BATCH_KEY
from parcelyard.sources.schemas import FEED_LINES_SCHEMA
from parcelyard.sources.scratch import materialize
from parcelyard.sources.tables import scan_table
from parcelyard.sources.versions import KeyedTable

PROCESSED_FILES_SCHEMA = """
    file_name string, fingerprint string, line_count bigint, size bigint, stamp bigint
"""


class Intake:
    """Parses the lines of one feed and writes malformed lines to its quarantine table."""

    def __init__(
        self, workspace: Workspace, feed: feeds.FeedSpec, base_path: str = "quarantine"
    ):
        self.feed = feed
        # Append-only files redeliver their old lines; other files reuse their name for new content.
        self._key = (
            "file_name",
            "line_no",
            "line_text" if feed.grows else "received_at",
        )
        self._quarantine = workspace.table(
            f"{base_path}/{feed.name}",
            f"{FEED_LINES_SCHEMA}, problem string",
            self._key,
        )

    def take(
        self, run_id: str, lines: DataFrame, is_retry: Column | bool = False
    ) -> DataFrame:
        """Parse lines once, quarantine malformed ones verbatim, and return the valid records.

        A line marked ``is_retry`` is released from quarantine if it now parses.
        """
        is_malformed = F.col("kind") == "malformed"
        needs_upsert = is_malformed | F.lit(is_retry)
        parsed = materialize(
            feeds.parse_lines(lines, self.feed).select(
                *feeds.ARRIVAL_ORDER_COLUMNS,
                *self.feed.headings,
                "kind",
                F.when(needs_upsert, F.col("line_text")).alias("line_text"),
                F.when(is_malformed, F.col("problem")).alias("problem"),
            )
        )
        updates = parsed.select(
            *feeds.ARRIVAL_ORDER_COLUMNS, "line_text", "problem"
        ).dropna(subset="line_text")
        self._quarantine.upsert(run_id, updates.dropDuplicates(list(self._key)))
        return feeds.filter_valid_records(parsed, self.feed)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated malformed lines, each with its ``problem``."""
        return self._quarantine.read().dropna(subset="problem")


class FileRegistry:
    """Tracks processed files by name and content fingerprint.

    For files in a folder it also stores size and modification stamp, to skip unmodified files.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.processed = workspace.table(
            f"processed/{name}", PROCESSED_FILES_SCHEMA, ("file_name",)
        )
        self._claims = workspace.output(f"claimed/{name}")

    def claim(self, run_id: str, lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Persist the ``action`` for each file in this run: new, changed or unchanged.

        A file has changed if its lines or their ``extra_columns`` differ. Data that arrives while
        the run is interrupted is deferred to the next run. Otherwise the resumed run would register
        it without repeating the steps that it has already completed.
        """
        files = self._with_record(_fingerprint_files(lines, *extra_columns))
        return self._save(run_id, files.withColumn("is_touched", F.lit(False)))

    def claim_listed(
        self, run_id: str, listing: DataFrame, folder: Folder, *extra_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Claim the files in a folder listing, as ``claim`` does, and also return the lines to apply.

        Only files whose size or modification stamp differs from the registry are opened.
        """
        if existing_claim := self._claims.find(run_id):
            schema = f"{PROCESSED_FILES_SCHEMA}, received_at {TIMESTAMP_TYPE}, is_touched boolean, action string"
            claimed = scan_table(listing.sparkSession, existing_claim.path, schema)
            return claimed, read_listed_lines(get_files_to_read(claimed), folder)

        previous = F.col("before")
        is_touched = F.col("is_touched")
        is_unmodified = (F.col("size") == previous["size"]) & (
            F.col("stamp") == previous["stamp"]
        )
        listed = self._with_record(listing).withColumn(
            "is_touched", ~is_unmodified.eqNullSafe(True)
        )
        listed = materialize(listed)
        lines = read_listed_lines(listed.filter(is_touched), folder)
        new_stats = {
            "fingerprint": empty_if_null("fingerprint"),
            "line_count": F.zeroifnull("line_count"),
        }
        files = listed.join(
            _fingerprint_files(lines, *extra_columns), "file_name", "left"
        ).withColumns(
            {
                name: F.when(is_touched, value).otherwise(previous[name])
                for name, value in new_stats.items()
            }
        )
        claimed = self._save(run_id, files)
        return claimed, lookup(
            lines, get_files_to_read(claimed), "file_name", "left_semi"
        )

    def register(self, run_id: str, claimed: DataFrame) -> None:
        """Record claimed files as processed, and update the stamps of touched but unchanged files."""
        self.processed.upsert(run_id, get_files_to_register(claimed))

    def _with_record(self, files: DataFrame) -> DataFrame:
        previous = F.struct("fingerprint", "line_count", "size", "stamp").alias(
            "before"
        )
        return files.join(
            self.processed.read().select("file_name", previous), "file_name", "left"
        )

    def _save(self, run_id: str, files: DataFrame) -> DataFrame:
        action = (
            F.when(F.col("before").isNull(), "new")
            .when(F.col("before.fingerprint") != F.col("fingerprint"), "changed")
            .otherwise("unchanged")
        )
        return self._claims.save(
            run_id, files.withColumn("action", action).drop("before")
        )


def _fingerprint_files(lines: DataFrame, *extra_columns: str) -> DataFrame:
    fingerprint = multiset_fingerprint("line_no", "line_text", *extra_columns).cast(
        "string"
    )
    return lines.groupBy("file_name").agg(
        fingerprint.alias("fingerprint"), F.count("*").alias("line_count")
    )


def get_files_to_register(claimed: DataFrame) -> DataFrame:
    """Return the claimed files whose registry entry is missing or stale."""
    return claimed.filter((F.col("action") != "unchanged") | F.col("is_touched"))


def get_files_to_read(claimed: DataFrame) -> DataFrame:
    """Return the claimed files that are new or changed."""
    return claimed.filter(F.col("action") != "unchanged")


def unreadable_batches(workspace: Workspace) -> KeyedTable:
    """Return the quarantine table of malformed batch files."""
    schema = "folder string, file_name string"
    return workspace.table("quarantine/order_batches", schema, BATCH_KEY)


def quarantine_batches(workspace: Workspace, run_id: str, parsed: DataFrame) -> None:
    """Upsert the batch files that failed to parse into the quarantine table."""
    unreadable = parsed.filter(~F.col("is_readable")).select(*BATCH_KEY)
    unreadable_batches(workspace).upsert(run_id, unreadable)
