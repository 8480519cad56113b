"""Test that consistent-hash sharding is balanced, stable when shards change and shuffle-free."""

from collections import Counter

import pytest
import xxhash

from parcelyard.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_tuples


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_lookup_table_is_balanced_and_order_independent(shards, size):
    names = shard_names(shards)
    slot_counts = Counter(build_lookup_table(names, size))
    assert sorted(slot_counts) == names and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1
    assert build_lookup_table(names[::-1], size) == build_lookup_table(names, size)


def test_lookup_table_matches_round_robin_reference():
    names, size = shard_names(5), 53
    preferences, slots = {}, [None] * size
    for name in names:
        offset, skip = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
        preferences[name] = [
            (offset + i * (skip % (size - 1) + 1)) % size for i in range(size)
        ]
    for turn in range(size):
        name = names[turn % len(names)]
        slots[[slot for slot in preferences[name] if slots[slot] is None][0]] = name
    assert build_lookup_table(names, size) == slots


def test_adding_shard_rebalances_with_minimal_reassignment():
    before, after = (build_lookup_table(shard_names(count)) for count in (50, 51))
    moved_to_new_shard = Counter(
        new == "shard-00050" for old, new in zip(before, after) if old != new
    )
    assert moved_to_new_shard[True] == len(before) // 51
    assert moved_to_new_shard[False] < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_rows_evenly_without_shuffle(spark):
    names = shard_names(8)
    sharded_df = assign_shards(spark.range(40_000).toDF("doc_id"), names)
    lookup_table = build_lookup_table(names)
    rows = collect_tuples(sharded_df, "slot", "shard")
    assert len(rows) == 40_000 and all(
        lookup_table[slot] == shard for slot, shard in rows
    )
    assert all(
        abs(n - 5000) < 300 for n in Counter(shard for _, shard in rows).values()
    )
    assert "hashpartitioning" not in get_executed_plan(sharded_df)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 10**6]),
        (1, "again"),
        (None, "a"),
        (None, "b"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    write_shards(
        assign_shards(documents_df, shard_names(3), table_size=307),
        str(tmp_path / "out"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        stored_df.drop("slot", "shard"), documents_df.drop("slot", "shard")
    )
    assert len(set(collect_tuples(stored_df, "doc_id", "shard"))) == len(dict(rows))
    assert collect_tuples(assign_shards(table(spark, []), ["only"])) == []
