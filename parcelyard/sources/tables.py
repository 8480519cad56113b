"""Readers for Parquet and JDBC tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def scan_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def scan_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read zero or more Parquet folders as one DataFrame."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def scan_checked_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like ``scan_table``, but raise on a schema mismatch rather than null-fill missing columns."""
    stored_types = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
    df = scan_table(spark, path, schema)
    mismatches = [
        f"{name} should be {declared_type} but is {stored_types.get(name, 'absent')}"
        for name, declared_type in df.dtypes
        if stored_types.get(name) != declared_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return df


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table, reading its existing files and then any new ones."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob. Using a glob also supports single-file paths.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        f"{parent or '.'}/{{{name}}}"
    )


def scan_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: str,
    partition_column: str,
    id_range: range,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from the shop's live database over JDBC, partitioned by a numeric ID column.

    ``id_range`` only sets the partition boundaries; rows outside it are still read.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=id_range.start,
        upperBound=id_range.stop,
        numPartitions=num_partitions,
        properties={"preferTimestampNTZ": "true", **(properties or {})},
    )
    return df.select(
        *[df[field.name].cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold.

    This uses the sizes of the scanned files and does not run a job. ``mapInArrow`` tasks can open
    files themselves and read any amount of data, so a plan that contains one never counts as small.
    """
    if estimate_input_bytes(df) > broadcast_limit(df.sparkSession):
        return False
    return "MapInArrow" not in df._jdf.queryExecution().analyzed().toString()
