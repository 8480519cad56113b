"""Tests that models outperform their baselines on held-out data without target leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from parcelyard.functions.text import TRIM_CHARS
from parcelyard.models import (
    categories,
    demand,
    dispatch_time,
    stock_anomalies,
    weights,
)
from parcelyard.operators import catalogue
from parcelyard.plans import analytics, predictions
from parcelyard.sources.shop import Shop
from tests.support import tables as rows
from tests.support.compare import (
    assert_same_rows,
    run_named_sql_as_dicts,
    collect_tuples,
)

WEEK = timedelta(weeks=1)


def get_eligible_product_lines(folder):
    return [
        line
        for line in run_named_sql_as_dicts("goods", folder)
        if line["product_id"] is not None
        and not line["is_pseudo"]
        and line["date_added"]
    ]


def test_forecasts_cover_every_product_with_sales(spark, data_dir):
    sales_by_product = defaultdict(Counter)
    for line in get_eligible_product_lines(data_dir):
        if (line["quantity"] or 0) > 0:
            day = line["date_added"].date()
            sales_by_product[line["product_id"]][
                day - timedelta(day.weekday())
            ] += line["quantity"]
    next_week = max(map(max, sales_by_product.values())) + WEEK
    expected = [
        (
            product_id,
            week,
            None if week == next_week else weekly_units[week],
            weekly_units[week - WEEK],
        )
        for product_id, weekly_units in sales_by_product.items()
        for week in (next_week - lag * WEEK for lag in range(9))
        if min(weekly_units) < week
    ]
    result = predictions.forecast_product_demand(spark, data_dir).collect()
    assert_same_rows([(*row[:2], *row[3:]) for row in result], expected)
    assert all(0 <= row.forecast_units < math.inf for row in result)


def test_forecasts_beat_naive_baseline_without_lookahead(spark, sample_dir):
    lines_df = Shop(spark, sample_dir).order_lines
    backtest_rows = demand.forecast_demand(lines_df).dropna().collect()
    total_abs_error = sum(
        abs(row.forecast_units - row.actual_units) for row in backtest_rows
    )
    assert total_abs_error < 0.95 * sum(
        abs(row.previous_units - row.actual_units) for row in backtest_rows
    )
    totals = [
        sum(row[name] for row in backtest_rows)
        for name in ("forecast_units", "actual_units")
    ]
    assert 0.8 < totals[0] / totals[1] < 1.25

    cutoff_week = max(row.week_start for row in backtest_rows) - 3 * WEEK
    multiplier = F.when(F.col("date_added").cast("date") >= cutoff_week, 9).otherwise(1)
    perturbed_df = demand.forecast_demand(
        lines_df.withColumn("quantity", F.col("quantity") * multiplier)
    )
    assert_same_rows(
        [row[:3] for row in perturbed_df.collect() if row.week_start <= cutoff_week],
        [row[:3] for row in backtest_rows if row.week_start <= cutoff_week],
    )


def test_dispatch_predictions_beat_mean_baseline(spark, sample_dir):
    actual_hours, training_hours = {}, []
    for order in run_named_sql_as_dicts("order_times", sample_dir):
        placed_at = order["placed_at"]
        dispatched_at = order["dispatched_at"]
        hours = (
            (dispatched_at - placed_at) / timedelta(hours=1)
            if placed_at and dispatched_at and dispatched_at >= placed_at
            else None
        )
        if placed_at and placed_at >= dispatch_time.TRAIN_BEFORE:
            actual_hours[order["order_id"]] = hours
        elif hours is not None and dispatched_at < dispatch_time.TRAIN_BEFORE:
            training_hours.append(hours)

    predictions_df = predictions.predict_dispatch_hours(spark, sample_dir)
    baseline = mean(training_hours)
    assert_same_rows(
        predictions_df.drop("predicted_hours"),
        [(*item, baseline) for item in actual_hours.items()],
    )
    assert predictions_df.filter("predicted_hours >= 0").count() == len(actual_hours)
    holdout_rows = predictions_df.dropna().collect()
    mae = mean(abs(row.predicted_hours - row.actual_hours) for row in holdout_rows)
    assert mae < 0.5 * mean(abs(baseline - row.actual_hours) for row in holdout_rows)


@pytest.mark.parametrize(
    ("left", "hours"), [("2017-06-22 12:00:00", 24.0), ("never", None)]
)
def test_dispatch_predictions_with_one_or_no_training_orders(make_shop, left, hours):
    holdout_line = rows.line("new", None, date_added=dispatch_time.TRAIN_BEFORE)
    shop = make_shop(
        order_lines=[rows.line("old"), holdout_line],
        tracking_feed=rows.make_csv_file(
            "t.csv", "Client Reference,Dispatch Date", f"old,{left}"
        ),
    )
    predictions_df = predictions.predict_dispatch_hours(shop.spark, shop.folder)
    assert collect_tuples(predictions_df) == [("new", hours, None, hours)]


def test_most_weight_estimates_are_within_tolerance(spark, sample_dir):
    labelled_rows = (
        predictions.estimate_missing_weights(spark, sample_dir).dropna().collect()
    )
    assert (
        mean(
            abs(row.estimated_grams / row.known_grams - 1) <= 0.3
            for row in labelled_rows
        )
        > 0.7
    )


def test_category_suggestions_are_mostly_correct_and_more_confident_when_correct(
    spark, sample_dir
):
    labelled_rows = (
        predictions.suggest_product_categories(spark, sample_dir).dropna().collect()
    )
    correct_scores = [
        row.confidence
        for row in labelled_rows
        if row.suggested_category == row.known_category
    ]
    incorrect_scores = [
        row.confidence
        for row in labelled_rows
        if row.suggested_category != row.known_category
    ]
    assert len(correct_scores) > 0.7 * len(labelled_rows)
    assert mean(correct_scores) > mean(incorrect_scores)


def test_predicts_weight_and_category_for_every_product(spark, data_dir):
    products = run_named_sql_as_dicts("assemble_catalogue", data_dir)
    weight_estimates = predictions.estimate_missing_weights(spark, data_dir).collect()
    known_grams = [
        (p["product_id"], max(int((p["weight"] or 0) * 1000), 0) or None)
        for p in products
    ]
    assert_same_rows([row[:2] for row in weight_estimates], known_grams)
    assert all(0 < row.estimated_grams < math.inf for row in weight_estimates)

    suggestions = predictions.suggest_product_categories(spark, data_dir).collect()
    known_categories = [
        (product["product_id"], product["category"]) for product in products
    ]
    assert_same_rows([row[:2] for row in suggestions], known_categories)
    assert {row.suggested_category for row in suggestions} <= set(
        dict(known_categories).values()
    ) - {None}
    assert all(0 < row.confidence <= 1 for row in suggestions)


@pytest.mark.parametrize(
    ("model", "column", "other_value"),
    [
        (weights.estimate_weights, "weight", 900),
        (categories.suggest_categories, "category", "New"),
    ],
)
def test_product_label_does_not_leak_into_own_prediction(
    spark, messy_dir, model, column, other_value
):
    shop = Shop(spark, messy_dir)
    products_df = catalogue.assemble_catalogue(shop.entry_fields, shop.lookup_entries)
    selected_row = (
        products_df.filter("weight > 0 AND category IS NOT NULL")
        .agg(F.min("product_id"))
        .first()
    )
    is_selected = F.col("product_id") == selected_row[0]
    perturbed_df = products_df.withColumn(
        column, F.when(is_selected, other_value).otherwise(F.col(column))
    )
    before, after = (
        model(df).filter(is_selected).first() for df in (products_df, perturbed_df)
    )
    assert before[1] != after[1]
    assert before[2:] == after[2:]


def test_single_labelled_product_yields_predictions_only_for_other_products(make_shop):
    shop = make_shop(
        entry_fields=rows.make_product("0", weight="0.25", category_id="c")
        + [
            row
            for number in range(1, 20)
            for row in rows.make_product(str(number), product_name=None)
        ],
        lookup_entries=rows.make_lookups("category", c="Bags"),
    )
    weight_estimates_df = predictions.estimate_missing_weights(shop.spark, shop.folder)
    assert set(collect_tuples(weight_estimates_df.drop("product_id"))) == {
        (250, None),
        (None, 250.0),
    }
    suggestions_df = predictions.suggest_product_categories(shop.spark, shop.folder)
    assert set(collect_tuples(suggestions_df.drop("product_id"))) == {
        ("Bags", None, None),
        (None, "Bags", 1.0),
    }


def test_injected_losses_and_miscounts_rank_highest(spark):
    rng = Random(9)
    changes_by_sku = {
        f"plain{n}": rng.choices([0] * 8 + [-1, -2, 30, 40], k=8) for n in range(60)
    }
    changes_by_sku |= {
        "stolen": [0, -1, 0, 0, -25, 0, 0, 0],
        "miscounted": [0, 0, -50, 50, 0, 0, 0, 0],
        "flooded": [0, 30, 0, 0, 0, 4000, 0, 0],
        "always breaks": [-24, -26, -25, -27, -23, -25, -26, -24],
    }
    movements_df = spark.createDataFrame(
        [
            (sku, rows.DEFAULT_TIMESTAMP + timedelta(day), 100, 0, change)
            for sku, changes in changes_by_sku.items()
            for day, change in enumerate(changes)
        ],
        "sku string, snapshot_at timestamp_ntz, stock_level long, dispatched_units long, "
        "unexplained long",
    )
    anomalies_df = stock_anomalies.detect_anomalies(movements_df)
    assert sorted(
        collect_tuples(anomalies_df, "anomaly_rank", "sku", "kind", "unexplained")
    ) == [
        (1, "miscounted", "miscount", -50),
        (2, "stolen", "loss", -25),
        (3, "flooded", "unusual_delivery", 4000),
    ]


def test_anomalies_are_subset_of_movements_with_consecutive_ranks(spark, sample_dir):
    anomalies = predictions.detect_stock_anomalies(spark, sample_dir).collect()
    assert anomalies
    assert sorted(row.anomaly_rank for row in anomalies) == list(
        range(1, len(anomalies) + 1)
    )
    key_columns = ("sku", "snapshot_at", "unexplained")
    movement_keys = {
        tuple(map(row.get, key_columns))
        for row in run_named_sql_as_dicts("stock_movements", sample_dir)
    }
    assert {
        tuple(row[name] for name in key_columns) for row in anomalies
    } <= movement_keys


def test_buyer_estimates_are_close_to_exact_counts(spark, data_dir):
    email_by_order = {
        contact["order_id"]: (contact["email"] or "").strip(TRIM_CHARS).lower()
        for contact in rows.read_stored_rows(data_dir, "order_contacts")
    }
    buyers = defaultdict(list)
    for line in get_eligible_product_lines(data_dir):
        if email := email_by_order.get(line["order_id"]):
            for month in (line["date_added"].date().replace(day=1), None):
                buyers[line["product_id"], month].append(email)

    result = analytics.approx_product_buyers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(buyers[key])) for key in buyers]
    )
    for product_id, month, _, estimate in result:
        assert estimate == pytest.approx(len(set(buyers[product_id, month])), rel=0.05)
