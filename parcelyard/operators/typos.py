"""Fuzzy matching of mistyped SKUs, using blocking keys to avoid a cross join.

Two strings one edit apart share the prefix before the edit and the suffix after it. Each shop SKU
is therefore indexed once per position by the surrounding prefix and suffix, and unknown SKUs are
joined on the same keys. Levenshtein distance is computed only for the resulting candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.text import trim_upper
from parcelyard.operators.joins import lookup
from parcelyard.sources.scratch import checkpoint

# Each position is one character. Longer strings are split into this many segments instead, which
# loses no matches and keeps the work per string linear in its length.
MAX_EDIT_POSITIONS = 64


def _build_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Hash the prefix and suffix of ``text_col`` around each position in a string of ``length``."""
    length = F.col("length").cast("bigint")
    position = F.col("place")
    num_positions = F.greatest(F.least(length, F.lit(MAX_EDIT_POSITIONS)), F.lit(1))
    prefix_len = F.floor(position * length / num_positions).cast("int")
    suffix_len = (length - F.floor((position + 1) * length / num_positions)).cast("int")
    key = F.xxhash64(
        length, position, F.left(text_col, prefix_len), F.right(text_col, suffix_len)
    )
    return df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), num_positions - 1))
    ).withColumn("key", key)


def suggest_skus(listed_skus: DataFrame, known_skus: DataFrame) -> DataFrame:
    """For each unknown listed ``sku``, count the known SKUs within one edit and pick the closest.

    Both inputs must be unique by SKU. Case and surrounding whitespace do not count as edits.
    """
    unknown_skus = checkpoint(
        listed_skus.join(known_skus, "sku", "left_anti").select(
            "sku", trim_upper("sku").alias("typed")
        )
    )
    index = (
        known_skus.groupBy(trim_upper("sku").alias("meant"))
        .agg(F.count("*").alias("spellings"), F.min("sku").alias("suggested_sku"))
        .withColumn("length", F.length("meant"))
    )
    probe_length = F.length("typed")
    probes = (
        unknown_skus.select("typed")
        .distinct()
        .withColumn("length", F.explode(F.sequence(probe_length - 1, probe_length + 1)))
    )
    best_matches = (
        _build_blocking_keys(probes, "typed")
        .join(_build_blocking_keys(index, "meant"), "key")
        .select(
            "typed",
            "suggested_sku",
            "spellings",
            F.levenshtein("typed", "meant", 1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
        .groupBy("typed")
        .agg(
            F.sum("spellings").alias("candidates"),
            F.min(F.struct("distance", "suggested_sku")).alias("best"),
        )
    )
    return lookup(unknown_skus, best_matches, "typed").select(
        "sku",
        F.zeroifnull("candidates").alias("candidate_count"),
        "best.suggested_sku",
        "best.distance",
    )
