"""Tests for the business rules, using inputs small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from parcelyard.operators import catalogue, customers, flags, line_details, orders, skus
from parcelyard.plans import stock as stock_queries
from tests.support import tables as rows
from tests.support.compare import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")

STOCK_HEADER = "Product Code,Available Stock"


def test_totals_use_first_charge_of_each_type_even_if_null(make_shop):
    amounts = [
        ("1", "100.00"),
        (None, "5.00"),
        ("shipping", None),
        ("shipping", "9.95"),
    ]
    amounts += [("discount", "1200.00"), ("discount", "1.00")]
    lines = [
        rows.line("A", product_id, amount, quantity=3) for product_id, amount in amounts
    ]
    totals_df = orders.compute_order_totals(
        make_shop(order_lines=lines[::-1]).order_lines
    )
    assert collect_tuples(totals_df) == [
        ("A", 2, *map(Decimal, (105, 0, -1200, -1095)))
    ]


def test_false_flag_filter_excludes_nulls_and_none_disables_filter(make_shop):
    lines_df = make_shop(
        order_lines=[
            rows.line(str(value), is_sent=value) for value in (True, False, None)
        ]
    ).order_lines
    assert collect_tuples(orders.filter_by_flags(lines_df, sent=False), "order_id") == [
        ("False",)
    ]
    assert orders.filter_by_flags(lines_df, sent=None).count() == 3


def test_mark_orders_is_idempotent_and_order_independent(spark, make_shop):
    lines_df = make_shop(
        order_lines=[rows.line(order_id, is_sent=None) for order_id in "AAB"]
    ).order_lines
    order_ids_df = spark.createDataFrame(
        [("A",), ("A",), ("unknown",)], "order_id string"
    )
    marked_df = lines_df
    for step in ("dispatched", "sent", "dispatched"):
        marked_df = flags.mark_orders(marked_df, order_ids_df, step)
    expected = [("A", True, True), ("A", True, True), ("B", None, False)]
    assert_same_rows(marked_df.select("order_id", "is_sent", "is_dispatched"), expected)
    with pytest.raises(ValueError, match="approved"):
        flags.build_flag_changes(lines_df, order_ids_df, "approved")


def test_line_with_option_does_not_fall_back_to_product_sku(make_shop):
    shop = make_shop(
        order_lines=[
            rows.line("A", option_id=option_id) for option_id in ("0", "gone", "red")
        ],
        entry_fields=rows.make_product("1", isbn="978"),
        product_variants=[
            rows.make_variant("1", "red", sku="OLD", ean="1"),
            rows.make_variant("other product", "red", sku="NEW", ean="0"),
        ],
    )
    tables = shop.order_lines, shop.entry_fields, shop.product_variants
    enriched_df = line_details.enrich_lines(*tables).select(
        "option_id", "sku", "barcode"
    )
    expected = [("0", "SKU-1", "978"), ("gone", None, "978"), ("red", "NEW", "978")]
    assert_same_rows(enriched_df, expected)
    sku_only_df = line_details.with_line_sku(*tables).select("option_id", "sku")
    assert_same_rows(sku_only_df, enriched_df.drop("barcode"))


def test_variant_without_first_attribute_falls_back_to_parent_product(make_shop):
    shop = make_shop(
        entry_fields=rows.make_product("1", stock_level="4"),
        product_variants=[
            rows.make_variant("1", "xl", attribute2="XL", sku="V", stock_level="9")
        ],
    )
    products_df = catalogue.assemble_products(shop.entry_fields)
    items_df = catalogue.build_sellable_items(products_df, shop.product_variants)
    actual = collect_tuples(
        items_df, "description", "option_id", "product_code", "ean", "stock"
    )
    assert actual == [("Tote - XL", None, "SKU-1", "SKU-1", 4)]


@pytest.mark.usefixtures("many_partitions")
def test_new_skus_fill_gaps_between_used_numbers(spark):
    items_df = spark.createDataFrame(
        [(f"{number:03d}", None, "Tote", None, None, "0") for number in range(60)],
        "product_id string, variant_row_id long, description string, brand string, "
        "category string, product_code string",
    )
    used_numbers = {1, 2, 5, *range(9, 40, 2), 1000}
    used_skus = [f"TOT-{number}" for number in [*used_numbers, 5, "03", "4 "]] + [
        "tot-6",
        "X-TOT-7",
        None,
    ]
    used_skus_df = spark.createDataFrame([(sku,) for sku in used_skus], "sku string")
    assigned = sorted(
        collect_tuples(
            skus.assign_missing_skus(items_df, used_skus_df), "product_id", "new_sku"
        )
    )
    assert [sku for _, sku in assigned] == [
        f"TOT-{n}" for n in range(1, 200) if n not in used_numbers
    ][:60]


def test_stock_manifest_includes_variants_of_listed_parent_sku(make_shop):
    shop = make_shop(
        entry_fields=rows.make_product("1", stock_level="5")
        + rows.make_product("unlisted"),
        product_variants=[
            rows.make_variant("1", "a", sku="SOLD-OUT", stock_level="0"),
            rows.make_variant("1", "b", sku="UNCOUNTED", stock_level="n/a"),
        ],
        order_lines=[rows.line("A", option_id="b", quantity=3)],
        stock_feed=rows.make_csv_file(
            "s.csv", STOCK_HEADER, "SKU-1,8", "SOLD-OUT,1", "SOLD-OUT,3"
        ),
    )
    assert sorted(collect_tuples(stock_queries.stock_manifest(shop.spark, shop))) == [
        ("SKU-1", None, 8, None, None, "unknown_sku"),
        ("SOLD-OUT", "1", 3, 0, 3, "ok"),
        ("UNCOUNTED", "1", None, 5, 3, "mismatch"),
    ]
    tables = shop.entry_fields, shop.product_variants
    fallback_df = catalogue.build_stocked_items(*tables, zero_falls_back=True).filter(
        "sku = 'SOLD-OUT'"
    )
    assert collect_tuples(fallback_df, "shop_stock") == [(5,)]


def test_dispatches_are_counted_up_to_and_including_next_stock_reading(make_shop):
    stock_records_by_day = {0: "SKU-1,20", 1: "SKU-1,n/a", 2: "SKU-1,13"}
    dispatch_times = {
        "A": "21 12:00:00",
        "B": "21 12:00:01",
        "C": "23 12:00:00",
        "D": "23 12:00:01",
    }
    shop = make_shop(
        entry_fields=rows.make_product("1"),
        order_lines=[
            rows.line(order_id, quantity=2**index)
            for index, order_id in enumerate(dispatch_times)
        ],
        tracking_feed=rows.make_csv_file(
            "t.csv",
            "Client Reference,Dispatch Date",
            *[
                f"{order_id},2017-06-{time}"
                for order_id, time in dispatch_times.items()
            ],
        ),
        stock_feed=[
            line
            for day, record in stock_records_by_day.items()
            for line in rows.make_csv_file(
                f"{day}.csv",
                STOCK_HEADER,
                record,
                received_at=rows.DEFAULT_TIMESTAMP + timedelta(day),
            )
        ],
    )
    movements_df = stock_queries.stock_movements(shop.spark, shop.folder)
    assert collect_tuples(
        movements_df, "level_change", "dispatched_units", "unexplained"
    ) == [(-7, 6, -1)]


def test_duplicate_orders_require_same_items_and_line_counts(make_shop):
    baskets = {
        "a": [("1", None), ("1", None), ("2", "x")],
        "b same": [("2", "x"), ("1", "0"), ("1", ""), ("shipping", None)],
        "c other counts": [("1", None), ("2", "x"), ("2", "x")],
        "d": [("x", None)],
        "e swapped": [(None, "x")],
    }
    shop = make_shop(
        order_lines=[
            rows.line(order_id, product_id, option_id=option_id)
            for order_id, basket in baskets.items()
            for product_id, option_id in basket
        ],
        # The customer email is synthetic test data.
        order_contacts=[
            {"order_id": order_id, "email": "ash@shop.example"} for order_id in baskets
        ],
    )
    duplicates_df = customers.find_duplicate_orders(
        shop.order_lines, shop.order_contacts
    )
    assert collect_tuples(duplicates_df) == [("b same", "a", 0, 3)]
