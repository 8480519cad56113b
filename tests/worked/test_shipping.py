"""Tests for shipment rating and parcel consolidation using a small shared rate card."""

from datetime import date, timedelta

from parcelyard.plans import shipping
from tests.support.compare import collect_tuples
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_country,
    line,
    make_lookups,
    make_product,
    make_rate,
    make_shipment,
)

WEIGHT_BANDS = [
    ("post", "500", "4"),
    ("post", "500", "5"),
    ("post", "2000", "3"),
    ("van", "1000", "9"),
]
RATE_CARD_TABLES = dict(
    lookup_entries=make_lookups("tier", post="Post", van="Van")
    + make_lookups("estimate", soon="2 days"),
    shipping_countries=[make_country("GB", "1"), make_country("FR", "2")],
    shipping_rates=[
        *(
            make_rate("1", *band) | {"rate_id": rate_id}
            for rate_id, band in enumerate(WEIGHT_BANDS, 1)
        ),
        make_rate("2", "soon", "9000", "1") | {"rate_id": 5},
    ],
)


def build_order_contact(order_id, street, postcode="N1", country="GB"):
    address = {"address_1": street, "postcode": postcode, "country": country}
    return {
        "order_id": order_id,
        **{f"delivery_{name}": value for name, value in address.items()},
    }


def test_shadowed_status_takes_precedence_over_undercut(expect):
    expect(
        "rate_card",
        RATE_CARD_TABLES,
        (1, "1", "Post", "post", None, 500, 4, "2 days", "undercut"),
        (2, "1", "Post", "post", None, 500, 5, "2 days", "shadowed"),
        (3, "1", "Post", "post", 500, 2000, 3, "2 days", "ok"),
        (4, "1", "Van", "van", None, 1000, 9, "2 days", "ok"),
    )


def test_weight_band_upper_bound_is_inclusive(make_shop):
    weights = ["1000", "1000.001", "-1", None]
    shipments = [
        make_shipment(shipment_id, "GB", weight)
        for shipment_id, weight in enumerate(weights)
    ]
    shop = make_shop(**RATE_CARD_TABLES, shipments=shipments)
    actual = collect_tuples(
        shipping.candidate_rates(shop.spark, shop), "shipment_id", "rate_id"
    )
    assert sorted(actual) == [(0, 3), (0, 4), (1, 3), (2, 1), (2, 2), (2, 3), (2, 4)]


def test_unrated_shipment_reports_first_matching_reason(expect):
    shipments = [
        make_shipment(1, "gb", None),
        make_shipment(2, "FR", None),
        make_shipment(3, "GB", None),
    ]
    shipments += [make_shipment(4, "GB", "2001", free_shipping=True)] * 2 + [
        make_shipment(5, "GB", "2000")
    ]
    message = "No rates found for the supplied shipment"
    expect(
        "unrated_shipments",
        dict(RATE_CARD_TABLES, shipments=shipments),
        (1, "gb", None, None, None, "no_zone", message),
        (2, "FR", None, "2", None, "no_rates", message),
        (3, "GB", None, "1", 2000, "no_weight", message),
        (4, "GB", 2001, "1", 2000, "too_heavy", message),
    )


def test_smallest_matching_band_is_offered_even_if_larger_band_is_cheaper(expect):
    shipments = [make_shipment(1, "GB", "400", chosen_tier="VAN")] * 2
    shipments += [make_shipment(2, "GB", "800", chosen_tier="post ")]
    expect(
        "rate_band_usage",
        dict(RATE_CARD_TABLES, shipments=shipments),
        (1, "1", "post", 500, 1, 1, 1, 0),
        (2, "1", "post", 500, 1, 0, 0, 0),
        (3, "1", "post", 2000, 2, 1, 1, 0),
        (4, "1", "van", 1000, 2, 2, 0, 1),
    )


def test_shipping_cost_uses_latest_request_even_with_free_shipping(expect):
    def make_request(shipment_id, order_id, **overrides):
        return make_shipment(
            shipment_id,
            "GB",
            "400",
            ship_options={"invoice_number": order_id},
            **overrides,
        )

    tables = dict(
        RATE_CARD_TABLES,
        shipments=[
            make_request(1, "A", chosen_tier="Van"),
            make_request(2, "A", requested_at=DEFAULT_TIMESTAMP - timedelta(days=30)),
            make_request(3, "B", chosen_tier="free", free_shipping=True),
            make_request(4, "C"),
            make_request(5, "unknown"),
        ],
        order_lines=[
            *[line("A", "shipping", "6")] * 2,
            line("B"),
            line("C", "shipping", "4"),
        ],
    )
    june = date(2017, 6, 1)
    expected = [(june, "1", False, 2, 10, 13, -3, 1), (june, "1", True, 1, 0, 4, -4, 1)]
    expect("shipping_cost_recovery", tables, *expected)


def test_order_weight_sums_physical_items_and_counts_missing_weights(expect):
    tables = dict(
        RATE_CARD_TABLES,
        entry_fields=[
            *make_product("1", weight="0.25"),
            *make_product("2", weight="-1"),
            *make_product("3", weight="9", is_digital="yes"),
        ],
        order_contacts=[
            build_order_contact("A", "Quay"),
            build_order_contact("heavy", "Quay"),
        ],
        order_lines=[
            *[
                line("A", quantity=2),
                line("A", quantity=-1),
                line("A", "2"),
                line("A", "3"),
            ],
            *[line("heavy", quantity=9), line("headless")],
        ],
    )
    expect(
        "quote_ready_orders",
        tables,
        ("A", 500, 1, "1", "post", 4),
        ("heavy", 2250, 0, "1", None, None),
        ("headless", 250, 0, None, None, None),
    )


def test_parcels_are_consolidated_by_normalised_address_even_if_no_rate_matches(expect):
    street_by_order = {
        "9": "1 Quay",
        "10": " 1 QUAY ",
        "X": "Hill",
        "Y": "Hill",
        "P": "",
        "Q": "",
    }
    tables = dict(
        RATE_CARD_TABLES,
        entry_fields=make_product("1", weight="0.4"),
        order_contacts=[
            build_order_contact(order_id, street)
            for order_id, street in street_by_order.items()
        ],
        order_lines=[
            line(order_id, quantity=3 if order_id in "XY" else 1)
            for order_id in street_by_order
        ],
    )
    expected = [("10", 2, 800, 8, 3, 5), ("X", 2, 2400, 6, None, None)]
    expect("parcel_consolidation", tables, *expected)
