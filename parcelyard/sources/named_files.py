"""List, read and write files by their exact names using the folder data source."""

from __future__ import annotations

from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.times import TIMESTAMP_TYPE
from parcelyard.sources.arrow_batches import limit_arrow_batch_size
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.folder_source import (
    FORMAT,
    LISTING_SCHEMA,
    FolderSource,
    build_folder_options,
)

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def scan_files(
    spark: SparkSession,
    folders: Mapping[str, Folder],
    where: Column | bool = True,
    with_content: bool = False,
) -> DataFrame:
    """Scan the non-hidden files in labelled folders, listing them each time a query is planned.

    Each row has ``folder``, ``file_name``, ``size``, ``written_at`` and a ``stamp`` that changes on
    every write. A null stamp means the file is too recent for reliable change detection. Files are
    opened only if ``with_content`` is set and their names match ``where``.
    """
    _register(spark)
    files = spark.read.load(
        format=FORMAT,
        schema=f"{LISTING_SCHEMA}, content binary" if with_content else LISTING_SCHEMA,
        pushdown=spark.conf.get("spark.sql.python.filterPushdown.enabled").lower(),
        parallelism=spark.sparkContext.defaultParallelism,
        **build_folder_options(folders),
    )
    written_at = F.timestamp_micros("modified").cast(TIMESTAMP_TYPE)
    # All queries on a Python scan share the most recently pushed filters. A non-deterministic
    # predicate blocks pushdown, which stops a later query's filters from leaking into the others.
    pushdown_barrier = F.spark_partition_id() >= 0
    timestamped_df = files.withColumn("written_at", written_at).drop("modified")
    return timestamped_df.filter(F.lit(where)).filter(pushdown_barrier)


def list_files(
    spark: SparkSession, folder: Folder, where: Column | bool = True
) -> DataFrame:
    """Run ``scan_files`` on a single folder without opening any files."""
    return scan_files(spark, {"": folder}, where).drop("folder")


def write_files(
    chunks_df: DataFrame,
    folder: Folder,
    *sort_cols: str,
    envelope: tuple[str, str] = ("", ""),
) -> None:
    """Write one file per ``file_name`` by concatenating its ``content`` chunks in sort order.

    ``envelope`` is the header and footer of each file. Chunks only pass through a sort, which can
    spill to disk, so file size is not limited by memory. No file is created or replaced until all
    have been written, and temp files are removed on both success and failure.
    """
    _register(chunks_df.sparkSession)
    header, footer = envelope
    (
        limit_arrow_batch_size(chunks_df)
        .repartition("file_name")
        .sortWithinPartitions("file_name", *sort_cols)
        .select("file_name", F.col("content").cast("binary"))
        .write.save(
            format=FORMAT,
            mode="append",
            start=header,
            end=footer,
            **build_folder_options(folder),
        )
    )


def spread(files: DataFrame, *also_by: str) -> DataFrame:
    """Repartition to the default parallelism by ``file_name`` and any ``also_by`` columns.

    The rows are small but expensive to process, so Spark would choose too few partitions.
    """
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(num_partitions, "file_name", *also_by)


def _register(spark: SparkSession) -> None:
    # Spark resolves Python data sources from the thread's active session, which new threads lack.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    if spark not in _registered_sessions:
        spark.dataSource.register(FolderSource)
        _registered_sessions.add(spark)
