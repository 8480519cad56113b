"""Hash aggregates for comparing groups of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def multiset_fingerprint(*cols: Column | str, where: Column | bool = True) -> Column:
    """Return an order-independent aggregate that is equal for groups containing the same rows.

    Sums two differently seeded 64-bit hashes of each row matching ``where``, so it supports map-side
    aggregation and has a fixed size regardless of group size. Different groups match only if both
    sums collide.
    """
    # Spark's hash skips nulls, so add null indicators to distinguish (null, 'a') from ('a', null).
    hash_inputs = [expr for col in cols for expr in (F.isnull(col), col)]
    hash_sums = [
        F.sum(
            F.when(F.lit(where), F.xxhash64(F.lit(seed), *hash_inputs)).cast(
                "decimal(20,0)"
            )
        )
        for seed in range(2)
    ]
    return F.struct(*hash_sums)
