"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, using the scheme and host Spark would assume for the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()
