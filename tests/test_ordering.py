"""Tests that range-partitioned window measures match a plain window, including for skewed keys."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelyard.operators import ordering
from tests.support.compare import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 4 + ["", "a", "z"]
    data = [
        (
            rng.choice(keys),
            number,
            rng.randrange(-9, 99) if rng.random() < 0.1 else None,
        )
        for number in rng.sample(range(400), 400)
    ]
    return spark.createDataFrame(data, "key string, number int, value int")


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_native_window_functions(rows, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("number"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.row_number().over(window) - 1,
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.lead("number").over(window),
    )
    actual_df = ordering.with_window_measures(
        rows,
        keys,
        [F.desc("number")],
        ahead=ordering.count_before(),
        total=ordering.sum_before("value"),
        greatest=ordering.max_before("value"),
        last=ordering.last_before("value"),
        following=ordering.next_value("number"),
    )
    assert_same_rows(actual_df, expected_df)


def test_row_numbers_are_consecutive_and_output_is_sorted(rows):
    numbered_df = ordering.numbered(rows, [F.desc("number")], "place")
    assert collect_tuples(numbered_df, "place", "number") == list(
        enumerate(range(399, -1, -1), 1)
    )


def test_as_of_join_matches_latest_state_at_or_before_event(spark):
    events = [
        ("a", 0),
        ("a", 10),
        ("a", 19),
        ("a", 20),
        ("a", 99),
        ("a", None),
        ("b", 50),
    ]
    states = [
        ("a", 10, "first"),
        ("a", 20, None),
        ("c", 1, "other"),
        (None, 1, "keyless"),
    ]
    joined_df = ordering.as_of_join(
        spark.createDataFrame([*events, (None, 5)], "key string, at int"),
        spark.createDataFrame(states, "key string, since int, state string"),
        "key",
        "at",
        "since",
    )
    expected = [(10, 10, "first"), (19, 10, "first"), (20, 20, None), (99, 20, None)]
    assert_same_rows(joined_df.drop("key"), expected)
