"""Helpers for measuring the Arrow batches that Spark sends to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

LARGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}


def measure_max_batch_bytes(spark) -> int:
    """Return the largest batch size under the current config, for 40 MB of text in one task."""

    def compute_max_size(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    texts_df = spark.range(0, 400, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x")
    )
    return (
        texts_df.toDF("text").mapInArrow(compute_max_size, "size long").first()["size"]
    )
