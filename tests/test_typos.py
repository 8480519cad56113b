"""Check that SKU suggestions include every candidate found by brute-force pairwise comparison."""

from random import Random

from parcelyard.operators.typos import MAX_EDIT_POSITIONS, suggest_skus
from parcelyard.plans import stock
from tests.support.brute_force import sku_suggestions
from tests.support.compare import assert_same_rows, run_named_sql_as_dicts


def get_sku_suggestions(spark, listed_skus, known_skus):
    dfs = [
        spark.createDataFrame([(s,) for s in skus], "sku string")
        for skus in (listed_skus, known_skus)
    ]
    return suggest_skus(*dfs)


def test_suggestions_match_brute_force_for_short_random_skus(spark):
    rng = Random(4)
    listed_skus, known_skus = (
        {"".join(rng.choices("aAß😀 s", k=rng.randrange(6))) for _ in range(150)}
        for _ in "ab"
    )
    assert_same_rows(
        get_sku_suggestions(spark, listed_skus, known_skus),
        sku_suggestions(listed_skus, known_skus),
    )


def test_single_edit_is_found_at_any_position_in_long_sku(spark):
    sku = "".join(Random(6).choices("ABCDEFG", k=2 * MAX_EDIT_POSITIONS + 1))
    one_edit_skus = {sku + "#"}
    for i in range(len(sku)):
        one_edit_skus |= {
            sku[:i] + suffix
            for suffix in (sku[i + 1 :], "#" + sku[i + 1 :], "#" + sku[i:])
        }
    two_edit_skus = {"##" + sku[2:], sku[:-2], "#" + sku + "#"}
    expected = [(typo, 1, sku, 1) for typo in one_edit_skus] + [
        (typo, 0, None, None) for typo in two_edit_skus
    ]
    assert_same_rows(
        get_sku_suggestions(spark, one_edit_skus | two_edit_skus, {sku}), expected
    )


def test_suggestions_match_brute_force_for_unknown_warehouse_skus(spark, data_dir):
    listed_skus = {
        row["sku"] for row in run_named_sql_as_dicts("read_stock_snapshot", data_dir)
    }
    items = run_named_sql_as_dicts("items", data_dir)
    known_skus = {
        item[column] for item in items for column in ("sku", "variant_sku")
    } - {None, "", "0"}
    assert_same_rows(
        stock.unknown_sku_suggestions(spark, data_dir),
        sku_suggestions(listed_skus, known_skus),
    )
