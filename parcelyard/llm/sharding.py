"""Stable, balanced sharding using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Slot counts differ
by at most one, and adding or removing a shard moves few documents between the other shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# The lookup table is broadcast, so its size is capped independently of the data.
MAX_TABLE_SIZE = 1 << 22


def shard_names(num_shards: int) -> list[str]:
    """Return numbered shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(
    shards: Sequence[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard for each slot. The result depends on shard names but not on their order.

    With at least 100 slots per shard, slot counts differ by at most one percent.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("there must be at least one shard, and no name twice")
    if not (len(shards) <= table_size <= MAX_TABLE_SIZE and _is_prime(table_size)):
        raise ValueError(
            f"the table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}"
        )
    permutations = [
        (name, _slot_permutation(name, table_size)) for name in sorted(shards)
    ]
    shard_by_slot: dict[int, str] = {}
    for name, permutation in islice(cycle(permutations), table_size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Each row needs one hash and one broadcast table lookup, with no shuffle. Rows with equal keys
    share a shard, as do all rows with a null key. Empty input returns no rows.
    """
    table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    base_df = df.drop("slot", "shard")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size))
    return (
        base_df.select(F.struct("*").alias("row"), slot.alias("slot"))
        .join(F.broadcast(df.sparkSession.createDataFrame(table)), "slot")
        .select("row.*", "slot", "shard")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Large shards are split across several files."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(name: str, table_size: int):
    """Generate a shard's slot permutation. The size is prime, so any step visits every slot."""
    start, step = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
    return (
        slot % table_size
        for slot in count(start % table_size, step % (table_size - 1) + 1)
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % factor for factor in range(2, isqrt(number) + 1))
