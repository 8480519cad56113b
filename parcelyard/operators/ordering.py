"""Skew-tolerant row numbers, running totals and lag/lead values.

A window function processes each group in a single task, which fails for a best-selling SKU or an
entire catalogue. Here rows are range-partitioned evenly, so a large group spans many partitions.
Each partition is processed independently and combined with summaries of the others. Only groups
at a partition boundary need a summary, so there are at most two per partition regardless of data
size, and they can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelyard.functions.text import column
from parcelyard.sources.scratch import checkpoint


class WindowMeasure(NamedTuple):
    """A window calculation over the other rows of a group.

    ``summarise`` aggregates a group's rows in one partition to a single value. ``scan`` evaluates
    the measure over a window of either rows or partition summaries. ``combine`` merges the
    partition-local result with the result carried over from other partitions.
    """

    value: Column
    summarise: Callable[[Column], Column]
    scan: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col("_place"))


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows, which is 0 for the first row."""
    return WindowMeasure(
        column(value),
        F.sum,
        lambda col, window: F.sum(col).over(_preceding_rows_frame(window)),
        lambda local, carried: F.zeroifnull(local) + F.zeroifnull(carried),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        column(value),
        F.max,
        lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        F.greatest,
    )


def last_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value among the preceding rows."""
    return WindowMeasure(
        column(value),
        lambda col: F.max_by(col, _position_if_not_null(col)),
        lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        F.coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value. Only a group's first row may hold a null."""
    return WindowMeasure(
        column(value),
        lambda col: F.min_by(col, "_place"),
        lambda col, window: F.lead(col).over(window),
        F.coalesce,
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, then checkpoint because the sampled bounds are nondeterministic."""
    return checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _filter_boundary_groups(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of the first and last group in each partition."""
    if not keys:
        return partitioned
    hashed = partitioned.withColumn("_group", F.xxhash64(*keys))
    boundary_groups = hashed.groupBy("_slice").agg(
        F.array(F.min_by("_group", "_place"), F.max_by("_group", "_place")).alias(
            "_edges"
        )
    )
    is_boundary_group = F.array_contains("_edges", F.col("_group"))
    return hashed.join(F.broadcast(boundary_groups), "_slice").filter(is_boundary_group)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each group of ``keys`` sorted by ``order``."""
    partitioned = _range_partition(df, [*keys, *order])
    local_keys = ["_slice", *keys]
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    local_window = Window.partitionBy(*local_keys).orderBy("_place")

    carried_columns = {
        f"_far_{name}": measure.scan(F.col(name), summary_window)
        for name, measure in measures.items()
    }
    summaries = (
        _filter_boundary_groups(partitioned, keys)
        .groupBy(*local_keys)
        .agg(
            *[
                measure.summarise(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        .withColumns(carried_columns)
        .select(F.struct(*local_keys).alias("_piece"), *carried_columns)
    )
    local_columns = {
        name: measure.scan(measure.value, local_window)
        for name, measure in measures.items()
    }
    result_columns = [
        measure.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return (
        partitioned.withColumns({**local_columns, "_piece": F.struct(*local_keys)})
        .join(F.broadcast(summaries), "_piece", "left")
        .select(*df.columns, *result_columns)
    )


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add consecutive row numbers from 1 using a single shuffle. Output is sorted by ``order``."""
    partitioned = _range_partition(df, order)
    # The unpartitioned window and the broadcast hold only one row per range partition.
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(_preceding_rows_frame(Window.orderBy("_slice")))
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_slice", (preceding_count + 1 - F.col("_first")).alias("_shift"))
    )
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        (F.col("_place") + F.col("_shift")).alias(name), *df.columns
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time.

    Unmatched events are dropped. Both sides are unioned into one timeline, so no event is compared
    with more than one state.
    """
    event_columns = [name for name in events.columns if name != key]
    state_columns = [name for name in states.columns if name != key]
    timeline = events.select(
        key, F.col(event_time).alias("_time"), F.struct(*event_columns).alias("_event")
    ).unionByName(
        states.select(
            key,
            F.col(state_time).alias("_time"),
            F.struct(*state_columns).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    timeline = timeline.filter(F.col(key).isNotNull() & F.col("_time").isNotNull())
    is_event = F.col("_event").isNotNull()
    return (
        with_window_measures(
            timeline, [key], ["_time", is_event], _in_force=last_before("_state")
        )
        .filter(is_event & F.col("_in_force").isNotNull())
        .select(key, "_event.*", "_in_force.*")
    )
