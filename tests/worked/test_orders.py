"""Tests for order selection and status flag audits."""

from datetime import timedelta
from decimal import Decimal

from parcelyard.plans import orders
from tests.support.compare import collect_tuples
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_batch,
    make_country,
    make_csv_file,
    line,
    make_product,
    make_variant,
    web_order,
    web_orders,
)

ONE_HOUR_LATER = DEFAULT_TIMESTAMP + timedelta(hours=1)


def test_queue_breaks_ties_by_string_id_and_totals_all_lines(expect):
    lines = [line(str(number)) for number in range(1, 12)]
    lines += [
        line("9", date_added=ONE_HOUR_LATER, quantity=3),
        line("8", "gift", date_added=ONE_HOUR_LATER),
    ]
    lines += [
        line("9", "shipping", "4.50"),
        line("9", "shipping", "9"),
        line("9", "discount", "2"),
    ]
    tied_orders = enumerate(["1", "10", "11", "2", "3", "4", "5", "6", "7"], 2)
    expect(
        "next_orders_to_ship",
        dict(order_lines=lines, entry_fields=make_product("1")),
        ("9", 1, ONE_HOUR_LATER, 20, Decimal("4.50"), -2, Decimal("22.50")),
        *[
            (order_id, position, DEFAULT_TIMESTAMP, 10, 0, 0, 10)
            for position, order_id in tied_orders
        ],
    )


def test_flag_filters_apply_to_same_line_and_null_matches_only_any(make_shop):
    lines = [
        line("A"),
        line("A", is_approved=False, is_exported=True),
        line("B", is_approved=None),
    ]
    shop = make_shop(order_lines=lines, entry_fields=make_product("1"))
    counts = {
        row[:4]: row[4:]
        for row in collect_tuples(orders.open_orders_by_flags(shop.spark, shop))
    }
    assert len(counts) == 81
    assert counts["any", "any", "any", "any"] == (3, 2)
    assert (
        counts["true", "any", "any", "any"]
        == counts["false", "any", "any", "any"]
        == (1, 1)
    )
    assert counts["true", "true", "any", "any"] == (0, 0)
    assert counts["any", "false", "false", "false"] == (2, 2)


def test_export_blockers_count_lines_and_missing_header_suppresses_address_checks(
    expect,
):
    address = {
        "delivery_address_1": "1 Quay",
        "delivery_postcode": "X1",
        "delivery_country": "GB",
    }
    tables = dict(
        entry_fields=make_product("1") + make_product("2", is_pre_order="yes"),
        product_variants=[make_variant("2", "red", sku="RED")],
        shipping_countries=[make_country("GB", "1")],
        order_contacts=[
            {"order_id": "sound", **address},
            {
                "order_id": "bad",
                **address,
                "delivery_postcode": " ",
                "delivery_country": "gb",
            },
        ],
        order_lines=[
            *[line("sound"), line("sound", "gift"), line("headless")],
            *[line("bad", option_id="red"), line("bad", option_id="gone", quantity=0)],
            *[line("bad", None, None, quantity=None), line("bad", "2")],
        ],
    )
    expect(
        "export_blockers",
        tables,
        ("headless", "no_header", 1),
        ("bad", "no_address", 1),
        ("bad", "no_zone", 1),
        ("bad", "no_sku", 2),
        ("bad", "wrong_option", 2),
        ("bad", "bad_quantity", 2),
        ("bad", "no_amount", 1),
        ("bad", "pre_order", 1),
    )


def test_flag_audit_counts_only_lines_that_would_change(expect):
    tables = dict(
        entry_fields=make_product("1"),
        order_lines=[
            line("A"),
            line("A", "shipping", is_exported=True, is_sent=None),
            line("B", is_exported=True, is_sent=True),
        ],
        order_batches=[
            make_batch("o.xml", "outbox", web_orders(*map(web_order, [*"ABBa", ""])))
        ],
        tracking_feed=make_csv_file("draft.tmp", "Client Reference", "A"),
    )
    expect(
        "flag_change_audit",
        tables,
        ("exported", 1, 0, 2, 1, 1),
        ("sent", 3, 1, 3, 2, 1),
        ("dispatched", 0, 0, 0, 0, 0),
    )


def test_line_can_have_multiple_anomalies_but_counts_once_as_left_behind(expect):
    lines = [
        line("fine", is_exported=True),
        line("A", is_approved=None, is_exported=True, is_dispatched=True),
        *[line("B", is_sent=True, is_dispatched=True), line("B"), line("B")],
    ]
    expect(
        "order_state_anomalies",
        dict(order_lines=lines),
        ("A", "exported_unapproved", 1),
        ("A", "dispatched_unsent", 1),
        ("A", "null_flag", 1),
        ("B", "sent_unexported", 1),
        ("B", "left_behind", 2),
    )
