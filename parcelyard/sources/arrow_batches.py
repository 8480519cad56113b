"""Limit the size of the Arrow batches that Spark sends to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES`` and return ``df`` unchanged.

    Use this when rows may contain entire files; individual rows are never split or truncated.
    A Python worker holds several copies of a batch and retains that memory while idle. Spark reads
    the limit from the session config at execution time, so it is lowered there and not restored.
    """
    spark = df.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > MAX_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES)
    return df
