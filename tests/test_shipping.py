"""Tests for shipping quotes, parcel packing and weight quantiles."""

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from parcelyard.jobs import quotes
from parcelyard.jobs.workspace import Workspace
from parcelyard.plans import shipping
from tests.support import tables as rows
from tests.support.brute_force import cheapest_price, pack_unit_by_unit
from tests.support.compare import (
    assert_same_rows,
    run_named_sql_as_dicts,
    collect_tuples,
)

CARRIER_TABLES = {
    "shipping_countries": [rows.make_country("GB", "1")],
    "lookup_entries": [
        *rows.make_lookups("tier", s="Standard", e="Express"),
        *rows.make_lookups("estimate", soon="Next day", later="A week"),
    ],
    "shipping_rates": [
        rows.make_rate("1", "s", "1000", "3.00", "later"),
        rows.make_rate("1", "s", "2000", "4.95", "later"),
        rows.make_rate("1", "s", "5000", "8.00", "later"),
        rows.make_rate("1", "e", "1306", "9.00"),
    ],
}


def test_quotes_include_options_and_are_partitioned_by_outcome(make_shop, tmp_path):
    shop = make_shop(
        **CARRIER_TABLES,
        shipments=[
            rows.make_shipment(
                1, "GB", "1306", free_shipping=True, chosen_tier="STANDARD"
            ),
            rows.make_shipment(2, "GB", "1306.001", chosen_tier="express"),
            rows.make_shipment(3, "GB", "5001", free_shipping=True),
        ],
    )
    workspace = Workspace(shop, tmp_path / "work")
    free, paid, unrated = (
        quotes.quote_shipments(workspace).orderBy("shipment_id").collect()
    )

    prices = {key: str(option.price) for key, option in free.options.items()}
    assert prices == {"free": "0.00", "standard": "4.95", "express": "9.00"}
    assert (free.lowest_tier_key, free.lowest_delivery) == ("free", "A week")
    assert free.chosen_price == Decimal("4.95")
    assert (list(paid.options), paid.chosen_tier_key) == (["standard"], None)
    assert (unrated.option_count, unrated.options) == (0, None)

    unrated_path = Path(workspace.output("quotes").latest().path) / "outcome=unrated"
    assert collect_tuples(
        shop.spark.read.parquet(str(unrated_path)), "shipment_id", "error_message"
    ) == [(3, "No rates found for the supplied shipment")]


def test_overweight_order_packing_matches_brute_force(spark, data_dir):
    rates_by_zone = defaultdict(list)
    unit_weights_by_order = defaultdict(list)
    for rate in run_named_sql_as_dicts("complete_rates", data_dir):
        rates_by_zone[rate["zone_code"]].append(rate)
    for line in run_named_sql_as_dicts("ready_goods", data_dir):
        if line["is_digital"] == "no" and not line["is_pseudo"]:
            grams = max(int((line["weight"] or 0) * 1000), 0)
            unit_weights_by_order[line["order_id"]] += [grams] * (line["quantity"] or 0)

    expected = []
    for quote in run_named_sql_as_dicts("quote_ready_orders", data_dir):
        order_id, rate_card = quote["order_id"], rates_by_zone[quote["zone_code"]]
        weight_limit = max((rate["max_weight"] for rate in rate_card), default=None)
        if rate_card and quote["weight_grams"] > weight_limit:
            for parcel_no, parcel in enumerate(
                pack_unit_by_unit(unit_weights_by_order[order_id], weight_limit), 1
            ):
                weight = sum(parcel)
                expected.append(
                    (
                        order_id,
                        parcel_no,
                        len(parcel),
                        weight,
                        cheapest_price(rate_card, weight),
                    )
                )
    assert expected
    assert_same_rows(shipping.split_overweight_orders(spark, data_dir), expected)


def test_large_quantity_is_packed_without_exploding_units(make_shop):
    shop = make_shop(
        **CARRIER_TABLES,
        entry_fields=[
            *rows.make_product("pin", weight="0.001"),
            *rows.make_product("anvil", weight="9"),
        ],
        order_lines=[
            rows.line("A", "pin", quantity=125_000_001),
            rows.line("A", "anvil"),
        ],
        order_contacts=[{"order_id": "A", "delivery_country": "GB"}],
    )
    parcels_df = shipping.split_overweight_orders(shop.spark, shop.folder)
    summary_df = parcels_df.groupBy("units", "weight_grams", "price").agg(
        F.min("parcel_no"), F.count_distinct("parcel_no")
    )
    expected = [
        (1, 9000, None, 1, 1),
        (5000, 5000, Decimal("8.00"), 2, 25_000),
        (1, 1, Decimal("3.00"), 25_002, 1),
    ]
    assert_same_rows(summary_df, expected)


def test_weight_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    weights_by_zone = defaultdict(list)
    for request in run_named_sql_as_dicts("requests", data_dir):
        if (request["weight"] or 0) > 0:
            weights_by_zone[request["zone_code"]].append(request["weight"])

    quantiles = shipping.approx_parcel_weight_quantiles(spark, data_dir).collect()
    expected = [
        (zone, pct, len(weights_by_zone[zone]))
        for zone in weights_by_zone
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in quantiles], expected)
    for zone, pct, count, quantile in quantiles:
        assert quantile in weights_by_zone[zone]
        assert (
            100 * sum(weight < quantile for weight in weights_by_zone[zone])
            <= (pct + 0.5) * count
        )
        assert (
            100 * sum(weight <= quantile for weight in weights_by_zone[zone])
            >= (pct - 0.5) * count
        )
