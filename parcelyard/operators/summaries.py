"""Shared reporting helpers: subtotals, date gap filling, unpivoted counts and group sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import total
from parcelyard.operators.joins import lookup


def with_subtotals(
    df: DataFrame, grains: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Roll up numeric measures, labelling each level in a ``grain`` column.

    ``grains`` maps each grouping column, coarsest first, to the name of its level. The grand total
    is labelled ``total`` and is always present, with zeros if the input is empty.
    """
    level_names = F.lit([*reversed(grains.values()), "total"])
    rolled_up = df.rollup(*grains).agg(
        F.get(level_names, F.bit_count(F.grouping_id())).alias("grain"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    empty_total = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("grain")
    )
    dtypes = dict(rolled_up.dtypes)
    return (
        rolled_up.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *grains)
        .agg(*[total(name).cast(dtypes[name]).alias(name) for name in measures])
    )


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row for each missing date in a daily table, with nulls in all other columns."""
    calendar = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return calendar.select(F.explode("days").alias(date_col)).join(df, date_col, "left")


def unpivot_counts(
    df: DataFrame, key: str, variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot count columns into one row per key and column, dropping zero counts."""
    count_cols = [name for name in df.columns if name != key]
    return df.unpivot(key, count_cols, variable_col, value_col).filter(
        F.col(value_col) > 0
    )


def with_group_size(
    df: DataFrame, key: str | Sequence[str], output_col: str
) -> DataFrame:
    """Add the row count per key. Aggregating first keeps a skewed key spread across partitions."""
    return lookup(df, df.groupBy(key).agg(F.count("*").alias(output_col)), key)
