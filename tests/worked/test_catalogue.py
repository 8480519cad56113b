"""Tests for catalogue codes, feed exclusions and SKU changes."""

from datetime import timedelta

from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_csv_file,
    make_lookups,
    make_product,
    make_variant,
)

SKU_CHANGES_HEADER = "product_id,product_attribute_id,sku"
NEXT_DAY = DEFAULT_TIMESTAMP + timedelta(days=1)


def test_feed_exclusion_reports_first_matching_reason(expect):
    tables = dict(
        entry_fields=[
            *make_product("1", available_from="2017-02-30 00:00:00", stock_level="0"),
            *make_product("2", available_from="2018-01-01 00:00:00"),
            *make_product("3", available_from="2017-12-31 23:59:59", stock_level="-1"),
        ],
        product_variants=[
            make_variant("3", "a", row_id=1, attribute1="0", stock_level="0"),
            make_variant(
                "3", "b", row_id=2, attribute1="Red", stock_level="0.9", sku="RED"
            ),
            make_variant("3", "c", row_id=3, attribute1="Blue", stock_level="n/a"),
        ],
    )
    expect(
        "feed_exclusions",
        tables,
        ("1", None, "SKU-1", "no_date"),
        ("2", None, "SKU-2", "not_yet_available"),
        ("3", 2, "RED", "sold_out"),
        ("3", 3, None, "no_stock_figure"),
    )


def test_different_names_can_share_a_code(expect):
    tables = dict(
        lookup_entries=[
            *make_lookups("brand", a="Orla & Daughters", b="Orlando & Daub"),
            *make_lookups("category", c="Große Taschen", d=" Bags"),
        ],
        entry_fields=[
            *make_product("1", brand_id="a", category_id="c"),
            *make_product("2", brand_id="b", category_id="d"),
            *make_product("3", brand_id="c", category_id="a"),
            *make_product("4"),
        ],
    )
    expect(
        "brand_and_class_codes",
        tables,
        ("brand", "Orla & Daughters", "ORL&DAU", 1, 2),
        ("brand", "Orlando & Daub", "ORL&DAU", 1, 2),
        ("brand", "House Brand", "HOUBRA", 2, 1),
        ("category", "Große Taschen", "GROSSE", 1, 1),
        ("category", " Bags", "", 1, 2),
        ("category", "", "", 2, 2),
    )


def test_sku_collisions_ignore_case_and_padding_but_not_inner_spaces(expect):
    tables = dict(
        entry_fields=[
            *make_product("9", sku="ab", stock_level="5"),
            *make_product("10", sku=" AB"),
            *make_product("11", sku="A B"),
        ],
        product_variants=[
            make_variant("9", "x", sku="0"),
            make_variant("9", "x", stock_level="2"),
        ],
    )
    expect("sku_collisions", tables, ("AB", 3, 2, 2, "10", 7))


def test_barcode_validation_strips_spaces_and_hyphens(expect):
    eans = ["9780306406157", "9780306406158", "030640615", "0"]
    tables = dict(
        entry_fields=make_product("7", isbn="978-0-306 40615-7"),
        product_variants=[
            make_variant("gone", "x", row_id=i, ean=ean) for i, ean in enumerate(eans)
        ],
    )
    expect(
        "barcode_validation",
        tables,
        ("product", "7", "9780306406157", "valid", 2),
        ("variant", "0", "9780306406157", "valid", 2),
        ("variant", "1", "9780306406158", "bad_check_digit", 1),
        ("variant", "2", "030640615", "bad_format", 1),
    )


def test_sku_history_removes_only_consecutive_duplicates(expect):
    changes = [
        *make_csv_file(
            "b.csv", SKU_CHANGES_HEADER, "1,,SKU-1", "1,,X", "1,,Y", ",unknown,Z"
        ),
        *make_csv_file(
            "a.csv", SKU_CHANGES_HEADER, "1,,Y", "1,,X", "2,,New", received_at=NEXT_DAY
        ),
    ]
    expect(
        "sku_history",
        dict(entry_fields=make_product("1"), sku_changes=changes),
        ("product", "1", 1, "SKU-1", None, DEFAULT_TIMESTAMP),
        ("product", "1", 2, "X", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
        ("product", "1", 3, "Y", DEFAULT_TIMESTAMP, NEXT_DAY),
        ("product", "1", 4, "X", NEXT_DAY, None),
        ("product", "2", 1, "New", NEXT_DAY, None),
    )


def test_stock_is_orphaned_only_when_old_sku_is_no_longer_used(expect):
    tables = dict(
        entry_fields=make_product("1") + make_product("2") + make_product("3"),
        sku_changes=make_csv_file(
            "s.csv", SKU_CHANGES_HEADER, "1,,SKU-2", "2,,SKU-3", "4,,"
        ),
        stock_feed=make_csv_file(
            "w.csv", "Product Code,Available Stock", "SKU-1,-4", "SKU-2,6"
        ),
    )
    expect(
        "sku_change_impact",
        tables,
        ("product", "1", "SKU-1", "SKU-2", 0, True, -4),
        ("product", "2", "SKU-2", "SKU-3", 1, False, 0),
        ("product", "4", None, "", 0, False, 0),
    )
