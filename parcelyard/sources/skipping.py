"""Data skipping: read only the parts of a table that may contain a given set of keys.

Join keys are not pushed down to a Parquet scan, but filters are. The keys are therefore summarized
as a few range predicates, which let Spark prune buckets and Parquet skip files, row groups and
pages. This is effective when a table is sorted by the key or was appended in increasing key order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parcelyard.sources.tables import has_small_inputs, estimate_input_bytes

MAX_RANGES = 48

# Every scanned row is tested against every range. Large key sets scan more rows, so use few ranges.
MANY_KEYS, RANGES_OF_MANY_KEYS = 10_000, 6
# Above this input size, keys are sorted only for a likely suffix length rather than for each one.
_LONG_LIST_BYTES = 1 << 20

# Write options for sorted tables. A file with two ID formats spans almost the whole ID range, so
# only page-level statistics can show that it contains none of the requested keys.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Keys share a range if they differ only in a suffix of this length. The last value groups all keys.
_SUFFIX_LENGTHS = (0, 1, 2, 3, 4, 5, 6, 8, 12, 1 << 30)
# Numeric key prefixes are hashed (by modulo) into this many slots per suffix length.
_NUM_SLOTS = 1009


class _KeyRange(NamedTuple):
    low: Any
    high: Any
    keys: int


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a filter matching every key in a single-column DataFrame, with few false positives.

    Keys are grouped by prefix, so an outlier such as an old order among today's gets its own range.
    At most ``MAX_RANGES`` + 1 rows per suffix length are collected, regardless of the key count.
    """
    (key_name,) = keys.columns
    key, keys = F.col(key_name), keys.dropna()
    if keys.schema[key_name].dataType == LongType():
        ranges = _find_numeric_ranges(keys, key)
    else:
        candidates = (
            _find_finest_ranges(keys, key, lengths)
            for lengths in _candidate_suffix_lengths(keys, key)
        )
        ranges = next(filter(None, candidates), [])
    if sum(key_range.keys for key_range in ranges) >= MANY_KEYS:
        ranges = _merged(ranges, RANGES_OF_MANY_KEYS)
    predicates = [
        key == low if low == high else key.between(low, high) for low, high, _ in ranges
    ]
    return reduce(Column.__or__, predicates, F.lit(False))


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a DataFrame to a superset of the rows that match ``keys``.

    A DataFrame small enough to broadcast is not worth pruning and is returned unchanged.
    """
    return df if has_small_inputs(df) else df.filter(build_key_range_filter(keys))


def _stem(key: Column, suffix_length: int) -> Column:
    key_str = key.cast("string")
    return F.left(key_str, F.length(key_str) - suffix_length)


def _candidate_suffix_lengths(keys: DataFrame, key: Column) -> list[Sequence[int]]:
    """Return the groups of suffix lengths to try, in order.

    Small key sets try all lengths in one pass. Large ones try one length at a time, and only those
    estimated to produce at most ``MAX_RANGES`` ranges.
    """
    if estimate_input_bytes(keys) <= _LONG_LIST_BYTES:
        return [_SUFFIX_LENGTHS]
    estimates = [
        F.approx_count_distinct(_stem(key, length), 0.1) for length in _SUFFIX_LENGTHS
    ]
    prefix_counts = zip(_SUFFIX_LENGTHS, keys.agg(*estimates).first())
    return [[length] for length, count in prefix_counts if 0 < count <= MAX_RANGES]


def _find_finest_ranges(
    keys: DataFrame, key: Column, suffix_lengths: Sequence[int]
) -> list[_KeyRange]:
    """Return the ranges for the first suffix length that stays within ``MAX_RANGES``, if any."""
    ranges_by_level = _collect_ranges_within_limit(
        keys, key, [_stem(key, length) for length in suffix_lengths]
    )
    return ranges_by_level[min(ranges_by_level)] if ranges_by_level else []


def _find_numeric_ranges(keys: DataFrame, key: Column) -> list[_KeyRange]:
    """Like ``_find_finest_ranges``, but try all suffix lengths in one pass over integer keys.

    Hashing prefixes into slots bounds the groups per task for any number of keys, so no cardinality
    estimate is needed first. A suffix length is skipped if distant prefixes collide in one slot.
    """
    divisors = [10**length for length in _SUFFIX_LENGTHS[:-1]]
    slots = [
        F.call_function("div", key, F.lit(divisor)) % _NUM_SLOTS for divisor in divisors
    ]
    for level, ranges in sorted(
        _collect_ranges_within_limit(keys, key, [*slots, F.lit(0)]).items()
    ):
        if level == len(divisors) or all(
            high - low < 2 * divisors[level] for low, high, _ in ranges
        ):
            return ranges
    return []


def _collect_ranges_within_limit(
    keys: DataFrame, key: Column, prefixes: Sequence[Column]
) -> dict[int, list[_KeyRange]]:
    """Map the index of each prefix expression to its ranges, omitting any over ``MAX_RANGES``."""
    candidates = (
        keys.select(key, F.posexplode(F.array(*prefixes)).alias("_level", "_stem"))
        .groupBy("_level", "_stem")
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("keys"),
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("_level").orderBy("low"))
        )
        .filter(F.col("place") <= MAX_RANGES + 1)
        .select("_level", *_KeyRange._fields)
        .collect()
    )
    ranges_by_level = defaultdict(list)
    for level, *range_values in candidates:
        ranges_by_level[level].append(_KeyRange(*range_values))
    return {
        level: ranges
        for level, ranges in ranges_by_level.items()
        if len(ranges) <= MAX_RANGES
    }


def _merged(ranges: Sequence[_KeyRange], max_ranges: int) -> list[_KeyRange]:
    """Merge adjacent ranges down to ``max_ranges``, longest common boundary prefix first."""
    ranges = sorted(ranges)

    def common_prefix_length(i: int) -> int:
        return len(commonprefix([str(ranges[i].high), str(ranges[i + 1].low)]))

    while len(ranges) > max_ranges:
        i = max(range(len(ranges) - 1), key=common_prefix_length)
        left, right = ranges[i], ranges.pop(i + 1)
        ranges[i] = _KeyRange(
            left.low, max(left.high, right.high), left.keys + right.keys
        )
    return ranges
