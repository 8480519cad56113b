"""Tests for service-level and sales analytics."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import DEFAULT_TIMESTAMP, make_csv_file, line, make_product

JUNE_START = date(2017, 6, 1)


def build_dispatch_file(**offset_seconds):
    records = [
        f"{order_id},{DEFAULT_TIMESTAMP + timedelta(seconds=n)}"
        for order_id, n in offset_seconds.items()
    ]
    return make_csv_file("t.csv", "Client Reference,Dispatch Date", *records)


def test_order_stage_is_the_furthest_stage_of_its_lines(expect):
    lines = [
        line("A", is_approved=False, is_sent=True),
        line("A", date_added=datetime(2017, 7, 2)),
    ]
    lines += [*map(line, "BCD"), line("E", date_added=None, is_approved=None)]
    expect(
        "fulfilment_funnel",
        dict(order_lines=lines),
        (JUNE_START, "sent", 1, 20, DEFAULT_TIMESTAMP, 0.25),
        (JUNE_START, "approved", 3, 30, DEFAULT_TIMESTAMP, 0.75),
        (None, "placed", 1, 10, None, 1.0),
    )


def test_lead_time_percentiles_are_not_interpolated(expect):
    tracking = build_dispatch_file(A=0, B=10, C=20, D=100, E=-1)
    tables = dict(order_lines=list(map(line, "AABCDEF")), tracking_feed=tracking)
    expect("dispatch_lead_times", tables, (JUNE_START, None, 4, 10, 100, 100, 32.5))


def test_order_cannot_leave_backlog_before_it_is_placed(expect):
    day_by_order = {"A": 21, "B": 22, "C": 22}
    lines = [
        line(order_id, date_added=datetime(2017, 6, day))
        for order_id, day in day_by_order.items()
    ]
    lines += [line("D", date_added=datetime(2017, 3, 26))]
    expect(
        "daily_backlog",
        dict(
            order_lines=lines,
            tracking_feed=build_dispatch_file(A=3 * 86_400, B=0, unknown=999_999),
        ),
        (date(2017, 6, 21), 1, 0, 1, date(2017, 6, 21)),
        (date(2017, 6, 22), 2, 1, 2, date(2017, 6, 21)),
        (date(2017, 6, 23), 0, 0, 2, date(2017, 6, 21)),
        (date(2017, 6, 24), 0, 1, 1, date(2017, 6, 22)),
    )


def test_vat_is_rounded_per_line_and_applies_only_to_taxable_products(expect):
    tables = dict(
        entry_fields=make_product("1", is_vat_free="no")
        + make_product("2", is_vat_free="No"),
        order_contacts=[{"order_id": "A", "delivery_country": " gb"}],
        order_lines=[
            *[
                line("A", amount="0.02"),
                line("A", amount="0.02"),
                line("A", "shipping"),
            ],
            *[
                line("A", "2", date_added=None, quantity=3),
                line("B", is_approved=None),
                line("C"),
            ],
        ],
    )
    gb_gross = Decimal("0.04")
    june_gross = Decimal("10.04")
    expect(
        "revenue_and_vat_rollup",
        tables,
        ("country", JUNE_START, "GB", 1, 2, gb_gross, gb_gross, 0),
        ("country", JUNE_START, None, 1, 1, 10, 8, 2),
        ("country", None, "GB", 1, 3, 10, 10, 0),
        ("month", JUNE_START, None, 2, 3, june_gross, june_gross - 2, 2),
        ("month", None, None, 1, 3, 10, 10, 0),
        ("total", None, None, 2, 6, june_gross + 10, june_gross + 8, 2),
    )


def test_abc_class_changes_exactly_at_cumulative_pick_threshold(expect):
    pick_counts = {"a": 16, "b": 2, "10": 1, "9": 1, "gift": 5}
    lines = [
        line("A", product_id, quantity=2)
        for product_id, count in pick_counts.items()
        for _ in range(count)
    ]
    expect(
        "product_abc_classes",
        dict(order_lines=[*lines, line("A", "9", quantity=0)]),
        ("a", 16, 32, 1, 0, "A"),
        ("b", 2, 4, 2, 16, "B"),
        ("10", 1, 2, 3, 18, "B"),
        ("9", 1, 2, 4, 19, "C"),
    )


def test_best_seller_requires_one_thousandth_of_monthly_lines(expect):
    line_counts = {"1": 2996, "2": 3, "3": 1, "without a SKU": 50}
    tables = dict(
        entry_fields=make_product("1") + make_product("2") + make_product("3"),
        order_lines=[
            line("A", product_id)
            for product_id, count in line_counts.items()
            for _ in range(count)
        ],
    )
    expected = [(JUNE_START, "SKU-1", 3000, 2996), (JUNE_START, "SKU-2", 3000, 3)]
    expect("approx_best_selling_skus", tables, *expected)
