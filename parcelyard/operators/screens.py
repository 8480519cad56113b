"""Bloom filter pre-filtering to keep non-matching rows out of a join's shuffle.

A table may be too large to broadcast yet match only a small fraction of the rows it is joined to.
In that case a size-bounded Bloom filter of its join keys is broadcast instead. All bits for a key
fall in one 64-bit word (a blocked Bloom filter), so the filter is a plain table and a probe is one
hash lookup. False positives may reach the join, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.joins import lookup
from parcelyard.sources.tables import broadcast_limit, has_small_inputs

# The filter has one row per word, so this caps it at about 40 MB per executor.
MAX_BLOOM_WORDS = 1 << 20
# Target load until the size cap is reached, giving a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
# At this load the false positive rate exceeds 50%, and the filter is not worth its cost.
_MAX_KEYS_PER_WORD = 32
# Offsets into a key's hash for its four bit positions and its word index.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24

_KEEPS_UNMATCHED_ROWS = {
    "left": True,
    "left_anti": True,
    "inner": False,
    "left_semi": False,
}


class BloomSplit(NamedTuple):
    """Rows split into candidate matches (``possible``) and definite non-matches (``strangers``)."""

    possible: DataFrame
    strangers: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    max_words: int = MAX_BLOOM_WORDS,
) -> BloomSplit:
    """Split ``df`` with a Bloom filter of a stored table's join keys, without shuffling ``df``.

    Null is treated as an ordinary key. Each output rescans ``df`` and keeps all of its columns,
    regardless of their names. All rows are returned as candidates when a filter would not help: the
    table is small enough to broadcast, it would saturate the filter, or broadcasts are disabled for
    the session.
    """
    unfiltered = BloomSplit(df, df.filter(F.lit(False)))
    if broadcast_limit(table.sparkSession) < 0 or has_small_inputs(table):
        return unfiltered
    key_count = table.count()
    if key_count >= _MAX_KEYS_PER_WORD * max_words:
        return unfiltered

    join_keys = [key] if isinstance(key, str) else list(key)
    # Cast keys to a common type, because equal numbers of different types hash differently.
    common_schema = df.select(join_keys).union(table.select(join_keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
    word_index, mask = _bloom_word_and_mask(
        key_hash, min(key_count // _KEYS_PER_WORD + 1, max_words)
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )

    probed = df.alias("_own").join(
        F.broadcast(bloom_filter).alias("_bloom"),
        word_index == F.col("_bloom._word"),
        "left",
    )
    might_match = F.zeroifnull("_bloom._bits").bitwiseAND(mask) == mask
    return BloomSplit(
        *(
            probed.filter(condition).select("_own.*")
            for condition in (might_match, ~might_match)
        )
    )


def bloom_filtered_lookup(
    df: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` against a stored table that few rows match, shuffling only the candidates."""
    if how not in _KEEPS_UNMATCHED_ROWS:
        raise ValueError(
            f"the join is one of {', '.join(_KEEPS_UNMATCHED_ROWS)}, not {how!r}"
        )
    candidates, unmatched = split_by_bloom_filter(df, table, key)
    joined = lookup(candidates, table, key, how)
    if _KEEPS_UNMATCHED_ROWS[how]:
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index and bitmask for a hash in a filter of ``num_words`` words."""

    def single_bit_mask(shift: int) -> Column:
        bit_position = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    word_index = F.shiftrightunsigned(key_hash, _WORD_SHIFT) % num_words
    return word_index, reduce(Column.bitwiseOR, map(single_bit_mask, _BIT_SHIFTS))
