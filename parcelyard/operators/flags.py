"""The four flags that say how far an order has got: setting them, and reporting on them.

Setting a flag touches every line of an order, needs no earlier flag, ignores unknown orders and
never clears anything. So updates can be repeated and applied in any order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.lines import is_flag_set
from parcelyard.functions.numbers import total
from parcelyard.operators.joins import mark_matches, materialize_with_stats
from parcelyard.operators.orders import filter_lines_by_order_ids
from parcelyard.operators.summaries import unpivot_counts
from parcelyard.sources.tables import has_small_inputs

LINE_KEY = ("line_id", "order_id")
FLAG_COLUMNS = tuple(f"is_{step}" for step in rules.FULFILMENT_STEPS)

# Approval is the shop's own decision; the later steps are recorded here.
WAREHOUSE_STEPS = ("exported", "sent", "dispatched")


def build_flag_changes(
    lines: DataFrame, orders: DataFrame, step: str, earlier: DataFrame | None = None
) -> DataFrame:
    """The lines of the given orders that lack a step's flag: that flag true, the others null.

    Lines that ``earlier`` changes have given the flag are left out as well.
    """
    listed = _ids_of(orders)
    lacking = _filter_unflagged_lines(lines, listed, step)
    if earlier is not None:
        given = filter_lines_by_order_ids(earlier.filter(is_flag_set(step)), listed)
        lacking = lacking.join(given, "line_id", "left_anti")
    raised = [
        F.lit(each == step or None).cast("boolean").alias(f"is_{each}")
        for each in WAREHOUSE_STEPS
    ]
    return lacking.select(*LINE_KEY, *raised)


def build_flagged_lines(
    lines: DataFrame, orders: DataFrame, step: str, among: DataFrame | None = None
) -> DataFrame:
    """The lines of the given orders that lack a step's flag, whole and with that flag set.

    Given ``among``, only the lines that it has as well.
    """
    lacking = _filter_unflagged_lines(lines, _ids_of(orders), step)
    if among is not None:
        lacking = lacking.join(among, list(LINE_KEY), "left_semi")
    return lacking.withColumn(f"is_{step}", F.lit(True))


def _ids_of(orders: DataFrame) -> DataFrame:
    """The ids for a semi join. Repeats do no harm there unless they have to be shuffled."""
    ids = orders.select("order_id")
    return materialize_with_stats(ids if has_small_inputs(ids) else ids.distinct())


def _filter_unflagged_lines(lines: DataFrame, ids: DataFrame, step: str) -> DataFrame:
    if step not in WAREHOUSE_STEPS:
        raise ValueError(
            f"the step is one of {', '.join(WAREHOUSE_STEPS)}, not {step!r}"
        )
    return filter_lines_by_order_ids(lines.filter(~is_flag_set(step)), ids)


def apply_flag_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The order lines after changes that name each line at most once.

    Flags only rise. Written as an OR, a test for a flag that is false also runs before the join.
    """
    raised = {f"is_{step}": f"now_{step}" for step in WAREHOUSE_STEPS}
    return (
        lines.join(changes.withColumnsRenamed(raised), list(LINE_KEY), "left")
        .withColumns(
            {flag: F.col(flag) | F.isnotnull(new) for flag, new in raised.items()}
        )
        .select(*lines.columns)
    )


def mark_orders(lines: DataFrame, orders: DataFrame, step: str) -> DataFrame:
    """The order lines with the given orders marked ``exported``, ``sent`` or ``dispatched``."""
    marked = mark_matches(
        lines,
        materialize_with_stats(orders.select("order_id").distinct()),
        "order_id",
        "hit",
    )
    flag = F.when(F.col("hit"), True).otherwise(F.col(f"is_{step}"))
    return marked.withColumn(f"is_{step}", flag).drop("hit")


def count_flag_changes(lines: DataFrame, listed: Mapping[str, DataFrame]) -> DataFrame:
    """For each step and its list of orders, how much marking them would really change."""
    named = [
        ids.select(F.lit(step).alias("flag"), "order_id")
        for step, ids in listed.items()
    ]
    orders = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        *[F.count_if(~is_flag_set(s)).alias(s) for s in listed],
    )
    unflagged = F.coalesce(
        *[F.when(F.col("flag") == step, F.col(step)) for step in listed]
    )
    matched = (
        reduce(DataFrame.union, named)
        .filter(F.col("order_id") != "")
        .distinct()
        .join(orders, "order_id", "left")
    )
    every_step = _single_row_df(lines).select(
        F.explode(F.lit(list(listed))).alias("flag")
    )
    return (
        matched.unionByName(every_step, allowMissingColumns=True)
        .groupBy("flag")
        .agg(
            F.count("order_id").alias("listed_orders"),
            (F.count("order_id") - F.count("lines")).alias("unknown_orders"),
            total("lines").alias("matched_lines"),
            total(unflagged).alias("changed_lines"),
            F.count_if(unflagged > 0).alias("changed_orders"),
        )
    )


def count_by_flag_filter(lines: DataFrame) -> DataFrame:
    """How many lines and orders pass each of the 81 filters of true, false or any per flag.

    Orders are first grouped by the set of flag states among their lines. There are few such
    sets, so trying all filters on them costs nothing beside the one pass over the lines.
    """
    state = F.concat(
        *[
            F.coalesce(F.col(f).cast("int").cast("string"), F.lit("-"))
            for f in FLAG_COLUMNS
        ]
    )
    by_order = (
        lines.groupBy("order_id")
        .agg(F.sort_array(F.collect_set(state)).alias("states"))
        .groupBy("states")
        .agg(F.count("*").alias("order_count"))
    )
    by_line = lines.groupBy(F.array(state).alias("states")).agg(
        F.count("*").alias("line_count")
    )
    nothing = _single_row_df(lines).select(
        F.array().cast("array<string>").alias("states")
    )

    # A filter is a LIKE pattern over the four-character state.
    meanings = {"1": "true", "0": "false", "_": "any"}
    patterns = ["".join(marks) for marks in product(meanings, repeat=len(FLAG_COLUMNS))]
    passes = F.exists("states", lambda each: F.like(each, F.col("pattern")))
    counts = ("line_count", "order_count")
    marks = [
        F.substring("pattern", at, 1).alias(step)
        for at, step in enumerate(rules.FULFILMENT_STEPS, 1)
    ]
    return (
        by_order.unionByName(by_line, allowMissingColumns=True)
        .unionByName(nothing, allowMissingColumns=True)
        .withColumn("pattern", F.explode(F.lit(patterns)))
        .groupBy("pattern")
        .agg(*[total(F.when(passes, F.col(count))).alias(count) for count in counts])
        .select(*marks, *counts)
        .replace(meanings, subset=list(rules.FULFILMENT_STEPS))
    )


def find_state_anomalies(lines: DataFrame) -> DataFrame:
    """Orders whose flags skip a step, are null or differ between lines, with the lines affected."""
    shown = {
        "exported_unapproved": is_flag_set("exported") & ~is_flag_set("approved"),
        "sent_unexported": is_flag_set("sent") & ~is_flag_set("exported"),
        "dispatched_unsent": is_flag_set("dispatched") & ~is_flag_set("sent"),
        "null_flag": reduce(
            Column.__or__, [F.col(flag).isNull() for flag in FLAG_COLUMNS]
        ),
    }
    # A line is up to date if it has every flag that any line of its order has. Counting the lines
    # per combination of flags finds those in the same pass.
    bits = sum(
        is_flag_set(step).cast("int") * 2**at
        for at, step in enumerate(rules.FULFILMENT_STEPS)
    )
    per_combination = F.array(
        *[F.count_if(bits == each) for each in range(2 ** len(FLAG_COLUMNS))]
    )
    counts = lines.groupBy("order_id").agg(
        *[F.count_if(shows).alias(name) for name, shows in shown.items()],
        (F.count("*") - F.get(per_combination, F.bit_or(bits))).alias("left_behind"),
    )
    return unpivot_counts(counts, "order_id", "anomaly", "line_count")


def _single_row_df(beside: DataFrame) -> DataFrame:
    """A row to hang a report's fixed categories on, so that they appear even without data."""
    return beside.sparkSession.range(1, numPartitions=1)
