"""Compute the changes needed to upsert a shop extract into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.sources.skipping import prune_by_keys


def merge_changes(
    stored: DataFrame, extract: DataFrame, key: str, sticky_flags: Sequence[str] = ()
) -> DataFrame:
    """Return the extract's new and modified rows, with the change type in ``change``.

    A new row is ``inserted`` as is. An existing row is ``updated`` to the extract's values, except
    that ``sticky_flags`` stay true once set. A row that moved to another order also produces a
    ``removed`` record for the old order. The scan of ``stored`` is pruned by the extract's keys.
    """
    columns, before = extract.columns, F.col("before")
    existing_rows = prune_by_keys(stored, extract.select(key)).select(
        key, F.struct(*columns).alias("before")
    )
    merged_flags = {
        flag: F.when(before[flag], True).otherwise(F.col(flag)) for flag in sticky_flags
    }

    change_type = F.when(before.isNull(), "inserted").otherwise("updated")
    has_moved = before["order_id"] != F.col("order_id")
    change_records = F.array(
        F.struct(*columns, change_type.alias("change")),
        F.when(has_moved, before.withField("change", F.lit("removed"))),
    )
    return (
        extract.join(existing_rows, key, "left")
        .withColumns(merged_flags)
        .filter(~F.struct(*columns).eqNullSafe(before))
        .select(F.inline(change_records))
        .filter(F.col("change").isNotNull())
    )
