"""SparkSession factory tuned for these jobs. The settings affect only performance, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Joins on hot product or order keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow tables bucketed by order to be joined on order and line without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Push file name filters down to the folder data source.
    "spark.sql.python.filterPushdown.enabled": "true",
    # Scratch tables truncate lineage, so upstream shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams never drop late data, so keep their state on disk in RocksDB, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Enlarge the codegen cache: jobs run many plans, and streams rerun the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "parcelyard", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    spark_conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(name).config(map=spark_conf).getOrCreate()
