"""Tests for current stock levels, stock history and allocation to orders."""

from datetime import timedelta
from decimal import Decimal

from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_csv_file,
    line,
    make_lookups,
    make_product,
    make_variant,
)


def day(offset):
    return DEFAULT_TIMESTAMP + timedelta(days=offset)


def build_stock_file(day_offset, *records):
    header = "Product Code,Available Stock"
    return make_csv_file(
        f"{day_offset}.csv", header, *records, received_at=day(day_offset)
    )


def test_discrepancy_summary_reports_surplus_and_shortage_separately(expect):
    tables = dict(
        entry_fields=[
            row
            for product_id in "123"
            for row in make_product(product_id, stock_level="5")
        ],
        order_lines=[line("A", quantity=2)],
        stock_feed=build_stock_file(0, "SKU-1,7", "SKU-2,9", "SKU-3,n/a", "sku-1,100"),
    )
    expect("stock_discrepancy_summary", tables, (4, 1, 2, 1, 3, 4, 5, "warning"))


def test_each_variant_is_reconciled_with_its_own_demand(expect):
    tables = dict(
        entry_fields=make_product("1", stock_level="5")
        + make_product("2")
        + make_product("3", is_digital="yes"),
        product_variants=[
            make_variant("1", sku, sku=sku) for sku in ("RED", "BLUE", "PINK")
        ],
        order_lines=[line("A", option_id="RED", quantity=2)],
        stock_feed=build_stock_file(0, "RED,7", "BLUE,7", "PINK,4", "SKU-3,1"),
    )
    expect(
        "stock_reconciliation_by_sku",
        tables,
        ("RED", "1", 7, 5, 2, 0, "ok"),
        ("BLUE", "1", 7, 5, 0, 2, "surplus"),
        ("PINK", "1", 4, 5, 0, -1, "short"),
        ("SKU-2", "2", None, None, 0, 0, "not_at_warehouse"),
        ("SKU-3", None, 1, None, 0, 1, "unknown_sku"),
    )


def test_unknown_skus_are_valued_at_zero_and_grouped_separately(expect):
    tables = dict(
        lookup_entries=make_lookups("category", c="Bags")
        + make_lookups("brand", b="Orla"),
        entry_fields=[
            *make_product(
                "1", category_id="c", brand_id="b", cost_price="1.255", price="4"
            ),
            *make_product("2", category_id="c", cost_price="4,95", price="10"),
        ],
        stock_feed=build_stock_file(0, "SKU-1,10", "SKU-2,2", "stray,3", "owed,-5"),
    )
    cost = Decimal("12.60")
    expect(
        "stock_valuation",
        tables,
        ("brand", "Bags", "Orla", 1, 10, cost, 40, 0),
        ("brand", "Bags", None, 1, 2, 0, 20, 2),
        ("brand", None, None, 1, 3, 0, 0, 3),
        ("category", "Bags", None, 2, 12, cost, 60, 2),
        ("category", None, None, 1, 3, 0, 0, 3),
        ("total", None, None, 3, 15, cost, 60, 5),
    )


def test_days_of_cover_uses_28_day_sales_window_ending_at_snapshot(expect):
    sales = [(-28, 100), (-27, 10), (-1, -3), (1, 100)]
    tables = dict(
        entry_fields=make_product("1"),
        order_lines=[
            *(
                line("old", date_added=day(offset), quantity=qty, is_dispatched=True)
                for offset, qty in sales
            ),
            line("pending", quantity=4),
        ],
        stock_feed=build_stock_file(0, "SKU-1,11", "idle,-2"),
    )
    expect("days_of_cover", tables, ("SKU-1", 7, 14, 14.0, 7), ("idle", -2, 0, None, 2))


def test_stockout_period_spans_missing_snapshots_but_ends_at_invalid_level(expect):
    level_by_day = {0: "0", 3: "-2", 4: "n/a", 5: "0", 6: "1"}
    feed = [
        row
        for offset, level in level_by_day.items()
        for row in build_stock_file(offset, "X,9", f"X,{level}")
    ]
    expected = [("X", day(0), day(3), 2, -2, None), ("X", day(5), day(5), 1, 0, day(6))]
    expect("stockout_spells", dict(stock_feed=feed), *expected)


def test_dispatch_at_snapshot_time_is_included_in_that_snapshot(expect):
    dispatches = [
        f"{order_id},{day(offset)}"
        for order_id, offset in (("A", 0), ("B", 1), ("C", 1.5), ("D", 4))
    ]
    levels = enumerate(["9", "7", "n/a", "3"])
    tables = dict(
        entry_fields=make_product("1"),
        order_lines=[
            line(order_id, quantity=qty) for qty, order_id in enumerate("ABCD", 1)
        ],
        tracking_feed=make_csv_file(
            "t.csv", "Client Reference,Dispatch Date", *dispatches
        ),
        stock_feed=[
            row
            for offset, level in levels
            for row in build_stock_file(offset, f"SKU-1,{level}")
        ],
    )
    expect(
        "stock_movements",
        tables,
        ("SKU-1", day(1), day(0), 7, -2, 2, 0),
        ("SKU-1", day(3), day(1), 3, -4, 3, -1),
    )


def test_stock_at_order_time_uses_latest_valid_level_without_depleting_it(expect):
    quantities_by_day = [(-1, 9), (0, 2), (1, 3), (2, None)]
    tables = dict(
        entry_fields=make_product("1"),
        order_lines=[
            line("A", line_id=offset, date_added=day(offset), quantity=qty)
            for offset, qty in quantities_by_day
        ],
        stock_feed=build_stock_file(0, "SKU-1,2")
        + build_stock_file(1, "SKU-1,")
        + build_stock_file(2, "SKU-1,-1"),
    )
    expect(
        "stock_at_order_time",
        tables,
        (0, "A", "SKU-1", day(0), 2, False),
        (1, "A", "SKU-1", day(0), 2, True),
        (2, "A", "SKU-1", day(2), -1, False),
    )


def test_stock_is_allocated_fifo_by_order_placement_time(expect):
    tables = dict(
        entry_fields=make_product("1") + make_product("2"),
        order_lines=[
            line("A", line_id=1, quantity=3),
            line("A", "2", line_id=2),
            line("B", "shipping", line_id=3, date_added=day(-1)),
            line("B", line_id=4, quantity=4, date_added=day(1)),
        ],
        stock_feed=build_stock_file(2, "SKU-1,5", "SKU-2,-1"),
    )
    expect(
        "allocate_stock_to_lines",
        tables,
        (4, "B", "SKU-1", 4, 0, 4, 0),
        (1, "A", "SKU-1", 3, 4, 1, 2),
        (2, "A", "SKU-2", 1, 0, 0, 1),
    )
