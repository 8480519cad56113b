"""Tests that key range filters match every key and stay cheap to build and evaluate at scale."""

import pytest
from pyspark.sql import functions as F

from parcelyard.sources import skipping


@pytest.fixture(params=[0, 1 << 40], ids=["long list", "short list"], autouse=True)
def either_search(request, monkeypatch):
    monkeypatch.setattr(skipping, "_LONG_LIST_BYTES", request.param)


@pytest.mark.parametrize("key", ["id", "concat('WS-', id)"])
def test_dense_keys_merge_into_few_ranges_and_outlier_gets_its_own(spark, key):
    ids_df = spark.range(100_000, 500_000).select("id", F.expr(key).alias("key"))
    keys_df = ids_df.filter("id = 100007 OR id BETWEEN 450000 AND 489999").select("key")
    range_filter = skipping.build_key_range_filter(keys_df)
    assert str(range_filter).count(">=") <= 6
    assert (
        keys_df.filter(range_filter).count()
        == ids_df.filter(range_filter).count()
        == 40_001
    )


def test_merged_ranges_cover_all_variable_length_keys(spark):
    keys_df = spark.range(30_000).select((F.col("id") * 7).cast("string").alias("key"))
    assert keys_df.filter(skipping.build_key_range_filter(keys_df)).count() == 30_000


def test_null_keys_match_no_rows(spark):
    keys_df = spark.range(3).select(F.lit(None).cast("long").alias("id"))
    assert spark.range(3).filter(skipping.build_key_range_filter(keys_df)).isEmpty()
