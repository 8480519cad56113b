"""Order tables, partitioned and bucketed so that jobs read only the orders they need.

These are regular Spark tables, partitioned by month and bucketed and sorted by ``order_id``:

* Filtering or joining on the month prunes partitions.
* Filtering on order IDs prunes buckets, and Parquet statistics allow file and page skipping.
* Grouping by order needs no shuffle, nor does joining two such tables with equal bucket counts.

Upserts are merge-on-read: only changed rows are written, as new partitions with the same bucketing,
and they supersede earlier rows with the same key. The files are the source of truth, so any session
can re-register the table in its catalog.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.times import month_key
from parcelyard.sources.filesystem import create_marker, list_names, resolve_hadoop_path
from parcelyard.sources.schemas import STORED_MONTH_COLUMN
from parcelyard.sources.skipping import SMALL_PAGE_OPTIONS
from parcelyard.sources.tables import estimate_input_bytes, scan_folders, scan_table
from parcelyard.sources.versions import VersionedOutput, Version

# A new table gets one bucket per BUCKET_BYTES of initial input, with a minimum of MIN_BUCKETS.
BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 4

_LAYOUT_MARKER = re.compile(
    r"_(?P<table>parcelyard_[0-9a-f]+)-in-(?P<buckets>[0-9]+)-buckets"
)


class _BucketLayout(NamedTuple):
    """The catalog table name and bucket count shared by a set of versions."""

    table: str
    buckets: int

    @classmethod
    def new(cls, num_buckets: int) -> _BucketLayout:
        return cls(f"parcelyard_{uuid.uuid4().hex}", num_buckets)


class OrderTable:
    """A table with ``order_id`` and ``date_added``, upserted on a key that includes ``order_id``.

    Each upserted row has a ``change`` type: ``inserted`` if the key has never been stored,
    ``removed`` if it should be deleted, and ``updated`` otherwise.
    """

    def __init__(self, output: VersionedOutput, schema: str, key: Sequence[str]):
        self.spark, self.output = output.spark, output
        self.schema, self.key = schema, list(key)
        self.file_schema = f"{schema}, change string"
        self._declared: set[tuple[_BucketLayout, Version]] = set()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.output.latest() is not None

    def buckets(self) -> int | None:
        """Return the bucket count, or ``None`` if the table does not exist yet."""
        return self._layout().buckets if self.exists() else None

    def read(self) -> DataFrame:
        """Return the current snapshot, with ``stored_month``. Later upserts do not affect it."""
        if live_versions := self.output.live_versions():
            return _exclude_removed(self._newest(live_versions)).drop("change")
        return scan_folders(self.spark, [], f"{self.schema}, {STORED_MONTH_COLUMN} int")

    def upsert(
        self,
        label: str,
        build_changes: Callable[[], DataFrame],
        num_buckets: int | None = None,
    ) -> DataFrame:
        """Write changes unless ``label`` is already published; return its inserted or updated rows.

        ``num_buckets`` applies only to the first upsert and defaults to an estimate based on the
        input size.
        """

        def write_version(path: str) -> None:
            df = build_changes()
            layout = (
                self._layout()
                if self.exists()
                else _BucketLayout.new(num_buckets or _estimate_bucket_count(df))
            )
            self._write(df, path, layout)

        version = self.output.publish(label, write_version)
        self.output.compact(self._merge)
        published_df = scan_table(
            self.spark, version.path, f"{self.file_schema}, {STORED_MONTH_COLUMN} int"
        )
        return _exclude_removed(published_df)

    def compact(self, num_buckets: int | None = None) -> None:
        """Rewrite the whole table without superseded or deleted rows, optionally rebucketing it."""
        self.output.compact(
            lambda versions, path: self._merge(versions, path, num_buckets), whole=True
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file metadata after files have been replaced."""
        if self.exists() and self.spark.catalog.tableExists(
            table := self._layout().table
        ):
            self.spark.catalog.refreshTable(table)

    def _layout(self) -> _BucketLayout:
        matches = map(
            _LAYOUT_MARKER.fullmatch, list_names(self.spark, self.output.latest().path)
        )
        marker = next(filter(None, matches))
        return _BucketLayout(marker["table"], int(marker["buckets"]))

    def _merge(
        self, versions: Sequence[Version], path: str, num_buckets: int | None = None
    ) -> None:
        df = self._newest(versions)
        layout = self._layout()
        if versions[0] == self.output.live_versions()[0]:
            df = _exclude_removed(df)
            layout = _BucketLayout.new(num_buckets or layout.buckets)
        self._write(df, path, layout)

    def _newest(self, versions: Sequence[Version]) -> DataFrame:
        """Return the latest row per key, using an anti join so filters push down to the scan."""
        layout = self._layout()
        self._declare(versions, layout)
        version_col = F.col("version")
        version_numbers = [version.number for version in versions]
        df = self.spark.table(layout.table).filter(version_col.isin(version_numbers))
        if len(versions) > 1:
            updates_df = df.filter(
                (version_col > version_numbers[0]) & (F.col("change") != "inserted")
            ).select(
                *[F.col(name).alias(f"later_{name}") for name in (*self.key, "version")]
            )
            key_conditions = [
                F.col(name) == F.col(f"later_{name}") for name in self.key
            ]
            df = df.join(
                updates_df,
                [*key_conditions, version_col < F.col("later_version")],
                "left_anti",
            )
        return df.drop("version")

    def _write(self, df: DataFrame, path: str, layout: _BucketLayout) -> None:
        bucket_id = F.pmod(F.hash("order_id"), layout.buckets)
        # Bucketed writes require a named table. It is external, so dropping it keeps the files.
        temp_table = _BucketLayout.new(layout.buckets).table
        (
            df.withColumns(
                {STORED_MONTH_COLUMN: month_key("date_added"), "bucket": bucket_id}
            )
            # Rebalance to write few files per month and bucket while splitting skewed partitions.
            .hint("rebalance", STORED_MONTH_COLUMN, "bucket")
            .drop("bucket")
            .write.options(**SMALL_PAGE_OPTIONS)
            .partitionBy(STORED_MONTH_COLUMN)
            .bucketBy(layout.buckets, "order_id")
            .sortBy(*self.key)
            .saveAsTable(temp_table, "parquet", path=self._qualified(path))
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        create_marker(self.spark, f"{path}/_{layout.table}-in-{layout.buckets}-buckets")

    def _declare(self, versions: Sequence[Version], layout: _BucketLayout) -> None:
        """Register the table and the given versions' partitions in the session catalog."""
        new_versions = [
            version for version in versions if (layout, version) not in self._declared
        ]
        if not new_versions:
            return
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {layout.table}
            ({self.file_schema}, version int, {STORED_MONTH_COLUMN} int) USING parquet
            PARTITIONED BY (version, {STORED_MONTH_COLUMN})
            CLUSTERED BY (order_id) SORTED BY ({", ".join(self.key)}) INTO {layout.buckets} BUCKETS
            {self._location(self.output.path)}""")
        partition_specs = [
            f"PARTITION (version={number}, {month_dir}) {self._location(f'{path}/{month_dir}')}"
            for number, _, path in new_versions
            for month_dir in list_names(self.spark, path)
            if month_dir.startswith(f"{STORED_MONTH_COLUMN}=")
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {layout.table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self._declared |= {(layout, version) for version in new_versions}

    def _qualified(self, path: str) -> str:
        filesystem, hadoop_path = resolve_hadoop_path(self.spark, path)
        return filesystem.makeQualified(hadoop_path).toString()

    def _location(self, path: str) -> str:
        escaped = self._qualified(path).replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{escaped}'"


def _exclude_removed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("change") != "removed")


def _estimate_bucket_count(df: DataFrame) -> int:
    max_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(ceil(estimate_input_bytes(df) / BUCKET_BYTES), MIN_BUCKETS), max_buckets
    )
