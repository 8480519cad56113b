"""Versioned outputs that support safe replacement and upserts on plain Parquet.

Nothing is overwritten or deleted. Every write goes to a new numbered folder, which becomes visible
to readers only once its commit marker exists. Each write has a label that acts as an idempotency
key, so a restarted job or a replayed micro-batch skips writes that are already published. Each
output supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.sources.filesystem import get_folder_size, create_marker, list_names
from parcelyard.sources.skipping import SMALL_PAGE_OPTIONS, prune_by_keys
from parcelyard.sources.tables import scan_folders

LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
VERSION_ENTRY_PATTERN = re.compile(
    rf"(?P<number>[0-9]+)_(?P<label>{LABEL_PATTERN.pattern})(?P<marker>\.published)?"
)

# A table compacts its newer change sets into one when it has more than this many live versions.
COMPACT_AFTER = 24
# Matches a compaction label, which holds the first and last version numbers that it supersedes.
COMPACTED_LABEL_PATTERN = re.compile(r"compacted-(?:(?P<first>[0-9]+)-)?[0-9]+")


class Version(NamedTuple):
    """A single published write."""

    number: int
    label: str
    path: str


class VersionedOutput:
    """A folder of versions, where the latest published version is the current content."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _entries(self) -> list[re.Match]:
        return [
            entry
            for entry in map(
                VERSION_ENTRY_PATTERN.fullmatch, list_names(self.spark, self.path)
            )
            if entry
        ]

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, f"{self.path}/{number:09d}_{label}")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        published = [entry for entry in self._entries() if entry["marker"]]
        return sorted(
            self._version(int(entry["number"]), entry["label"]) for entry in published
        )

    def attempts(self) -> list[str]:
        """Return the folder paths of all writes, including those that were never published."""
        return [
            f"{self.path}/{entry[0]}"
            for entry in self._entries()
            if not entry["marker"]
        ]

    def live_versions(self) -> list[Version]:
        """Return the published versions not superseded by a compaction, oldest first."""
        live: list[Version] = []
        for version in self.versions():
            if compaction_match := COMPACTED_LABEL_PATTERN.fullmatch(version.label):
                live = [
                    v for v in live if v.number < int(compaction_match["first"] or 0)
                ]
            live.append(version)
        return live

    def latest(self) -> Version | None:
        """Return the latest published version, if any."""
        return max(self.versions(), default=None)

    def find(self, label: str) -> Version | None:
        """Return the published version with this label, if any."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def publish(self, label: str, write: Callable[[str], None]) -> Version:
        """Call ``write`` on a new folder and commit it, unless the label is already published."""
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label is made of letters, digits, '-' and '_', not {label!r}"
            )
        if version := self.find(label):
            return version
        number = 1 + max((int(entry["number"]) for entry in self._entries()), default=0)
        version = self._version(number, label)
        write(version.path)
        create_marker(self.spark, f"{version.path}.published")
        return version

    def save(
        self, label: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a DataFrame as Parquet and return the data stored under the label."""
        version = self.publish(
            label, partial(df.write.parquet, partitionBy=partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(version.path)

    def compact(
        self,
        write_merged: Callable[[Sequence[Version], str], None],
        whole: bool = False,
    ) -> None:
        """Compact newer versions with ``write_merged`` once over ``COMPACT_AFTER`` are live.

        An old version is skipped while it is larger than all later ones combined, so small updates
        never rewrite the bulk of a table. ``whole`` forces an immediate full compaction.
        """
        live = self.live_versions()
        if not live or not (whole or len(live) > COMPACT_AFTER):
            return
        sizes = [get_folder_size(self.spark, version.path) for version in live]
        num_skipped = 0
        while (
            not whole
            and num_skipped < len(live) // 2
            and sizes[num_skipped] > sum(sizes[num_skipped + 1 :])
        ):
            num_skipped += 1
        to_compact = live[num_skipped:]
        self.publish(
            f"compacted-{to_compact[0].number}-{to_compact[-1].number}",
            partial(write_merged, to_compact),
        )


class KeyedTable:
    """A merge-on-read table that is upserted by key. Each upsert writes only its own rows.

    ``merge_exprs`` lists one aggregate per non-key column to combine rows with the same key. Each
    must be associative and commutative, like sum or max. Without them, the last write wins. Files
    are sorted by key so that lookups can skip most of them.
    """

    def __init__(
        self,
        output: VersionedOutput,
        schema: str,
        key: Sequence[str],
        merge_exprs: Sequence[Column] = (),
    ):
        self.output = output
        self.schema = schema
        self.key = list(key)
        self.merge = list(merge_exprs)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return scan_folders(
            self.output.spark, [version.path for version in versions], self.schema
        )

    def _merged(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(versions)
        columns = df.columns
        if len(versions) > 1:
            df = df.withColumn("_path", F.col("_metadata.file_path"))
        if versions and only is not None:
            df = prune_by_keys(df, only.select(only.columns[0]))
            df = df.join(only.distinct(), only.columns, "left_semi")
        if len(versions) > 1:
            value_columns = [name for name in columns if name not in self.key]
            merge_exprs = self.merge or [
                F.max_by(name, "_path").alias(name) for name in value_columns
            ]
            df = (
                df.groupBy(*self.key).agg(*merge_exprs)
                if merge_exprs
                else df.dropDuplicates(self.key)
            )
        return df.select(*columns)

    def exists(self) -> bool:
        """Return whether anything has been upserted yet."""
        return self.output.latest() is not None

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table with one row per key, unaffected by later upserts.

        If ``only`` is given, a DataFrame of some or all key columns, just the matching rows are
        merged and returned.
        """
        return self._merged(self.output.live_versions(), only)

    def unmerged(self) -> DataFrame:
        """Return the stored rows without merging duplicate keys, which avoids a shuffle."""
        return self._scan(self.output.live_versions())

    def merged_with(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows that a change set's keys would have after upserting it."""
        if not (self.merge and self.exists()):
            return changes_df
        combined_df = changes_df.unionByName(self.read(changes_df.select(*self.key)))
        return combined_df.groupBy(*self.key).agg(*self.merge)

    def upsert(self, label: str, changes_df: DataFrame) -> DataFrame:
        """Upsert a change set with at most one row per key, and return it as stored."""
        writer = changes_df.sortWithinPartitions(*self.key).write.options(
            **SMALL_PAGE_OPTIONS
        )
        version = self.output.publish(label, writer.parquet)
        self.output.compact(self._write_merged)
        return self._scan([version])

    def _write_merged(self, versions: Sequence[Version], path: str) -> None:
        self._merged(versions).sort(*self.key).write.options(
            **SMALL_PAGE_OPTIONS
        ).parquet(path)
