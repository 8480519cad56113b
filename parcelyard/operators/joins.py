"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.sources.scratch import materialize
from parcelyard.sources.tables import has_small_inputs, estimate_input_bytes

# Maximum input file bytes per task for the build side of a hash join, which cannot spill.
MAX_HASHED_BYTES = 32 << 20


def opaque_join_key(name: str) -> Column:
    """Return a column's value as an expression that hides its existing partitioning from Spark."""
    return F.greatest(name, name)


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table, tolerating skewed join keys in ``rows``.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution
    splits a hot key across tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A table aggregated by its key violates the first
    condition and a subsequent ``groupBy`` the second. Joining on an opaque copy of the key
    satisfies both.
    """
    keys = [key] if isinstance(key, str) else list(key)
    join_keys = {f"_join_{name}": opaque_join_key(name) for name in keys}
    joined = rows.withColumns(join_keys).join(
        table.withColumns(join_keys).drop(*keys), list(join_keys), how
    )
    return joined.drop(*join_keys)


def mark_matches(rows: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``table``, which must be key-unique."""
    marked = lookup(rows, table.select(key, F.lit(True).alias(name)), key)
    return marked.withColumn(name, F.col(name).isNotNull())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a table derived from fixed-size reference data, such as countries or rates.

    Spark overestimates the size of such a table after a join or aggregation, and would shuffle the
    large side before finding out. The hint is applied only if the table's inputs are small;
    otherwise Spark chooses the join strategy.
    """
    return F.broadcast(table) if has_small_inputs(table) else table


def hint_hash_join_if_fits(table: DataFrame) -> DataFrame:
    """Hint a shuffled hash join on a lookup table so the large side is streamed, not sorted.

    When a table is too large to broadcast, Spark uses a sort-merge join, where task memory grows
    with the row count. With this hint each task holds only its partition of the table. If even
    that is too large, the hint is omitted, since Spark's sort can spill to disk.
    """
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        has_small_inputs(table)
        or estimate_input_bytes(table) > num_partitions * MAX_HASHED_BYTES
    ):
        return table
    return table.hint("shuffle_hash")


def materialize_with_stats(table: DataFrame) -> DataFrame:
    """Materialize a table that may be far smaller than its inputs, so Spark knows its actual size.

    Spark estimates a feed's headers or today's order IDs at the size of their source table, and
    would shuffle the entire other side of the join before correcting the estimate. Once
    materialized, the table is broadcast if it is below the broadcast threshold and shuffled
    otherwise. The write is skipped if the inputs are already below the threshold.
    """
    return F.broadcast(table) if has_small_inputs(table) else materialize(table)
