"""Tests for outbound order batches and inbound tracking files."""

from datetime import date, timedelta

from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_batch,
    make_csv_file,
    line,
    make_product,
    web_order,
    web_orders,
)

NEXT_DAY = DEFAULT_TIMESTAMP + timedelta(days=1)
BATCHES = [
    make_batch(
        "a.xml",
        "outbox",
        web_orders(web_order("A"), web_order("A"), web_order("")),
        NEXT_DAY,
    ),
    make_batch("a.xml", "sent", web_orders(web_order("A"))),
    make_batch("b.xml", "sent", web_orders(web_order("A"), web_order("B")), NEXT_DAY),
    make_batch("cut.xml", "sent", web_orders(web_order("C"))[:-4]),
    *(make_batch(name, "remote") for name in ("a.xml", "a.xml", "B.xml", "cut.xml")),
]


def test_order_is_delivered_once_per_readable_file_in_remote_listing(expect):
    expect(
        "delivered_orders",
        dict(order_batches=BATCHES),
        ("A", "a.xml", DEFAULT_TIMESTAMP),
    )


def test_remote_file_name_match_is_case_sensitive(expect):
    expected = [("A", "b.xml", NEXT_DAY), ("B", "b.xml", NEXT_DAY)]
    expect("undelivered_orders", dict(order_batches=BATCHES), *expected)


def test_drift_is_measured_against_latest_export(expect):
    latest_export = web_order(
        "A", ("SKU-1", "1"), ("SKU-1", "1.9"), ("OLD", "4"), ("", "n/a")
    )
    tables = dict(
        entry_fields=make_product("1"),
        order_lines=[line("A", quantity=2), line("A", "gift"), line("not exported")],
        order_batches=[
            make_batch(
                "z.xml",
                "sent",
                web_orders(web_order("A"), web_order("gone", ("SKU-1", "3"))),
            ),
            make_batch("a.xml", "sent", web_orders(latest_export), NEXT_DAY),
        ],
    )
    expected = [("A", "OLD", 4, 0), ("A", "", 0, 1), ("gone", "SKU-1", 3, 0)]
    expect("exported_order_drift", tables, *expected)


def test_daily_files_are_selected_by_name_not_arrival_time(expect):
    tables = dict(
        order_lines=[line("A", is_dispatched=flag) for flag in (True, False, None)],
        tracking_feed=[
            *make_csv_file(
                "x20170622y.csv", "No,Client Reference", "1,A", "2,A", "3,A ", "4,"
            ),
            *make_csv_file(
                "20170621.csv", "Client Reference", "B", received_at=NEXT_DAY
            ),
        ],
    )
    feed_date = date(2017, 6, 22)
    expect(
        "daily_tracking_feed",
        tables,
        ("A", feed_date, 2, 3, 2),
        ("A ", feed_date, 1, 0, 0),
    )


def test_tracking_calendar_fills_gaps_and_ignores_temp_files_and_invalid_dates(expect):
    feed = [
        *make_csv_file("t_20170619.csv", "Client Reference", "A", "A"),
        *make_csv_file("t_20170620.csv.tmp", "Client Reference", "B"),
        *make_csv_file("t_20170621.csv", "Client Reference"),
        *make_csv_file("t_20170631.csv", "Client Reference", "C"),
    ]
    expect(
        "missed_tracking_days",
        dict(tracking_feed=feed),
        (date(2017, 6, 19), 1, 1, 2, 2, "late"),
        (date(2017, 6, 20), 0, 0, 0, 0, "missing"),
        (date(2017, 6, 21), 1, 0, 0, 0, "on_time"),
    )


def test_order_is_suggested_only_for_unique_normalised_match(expect):
    tables = dict(
        order_lines=list(map(line, ["00A7", "8", "08", "0"])),
        tracking_feed=[
            *make_csv_file("b.csv", "Client Reference", " a7", "008", "000", "8"),
            *make_csv_file("a.csv", "Client Reference", " a7"),
        ],
    )
    expect(
        "unmatched_tracking_references",
        tables,
        (" a7", 2, "a.csv", 1, "00A7"),
        ("008", 1, "b.csv", 2, None),
        ("000", 1, "b.csv", 0, None),
    )


def test_feed_lines_are_classified_as_malformed_skipped_or_accepted(expect):
    tables = dict(
        tracking_feed=make_csv_file("t.tmp", '"Client Reference', "A"),
        stock_feed=make_csv_file(
            "w.csv", "Product Code,available stock", "X,1", "X,1", "0,1", ""
        ),
        sku_changes=make_csv_file(
            "s.csv", "product_id,product_attribute_id,sku", ",,", "0,,X"
        ),
    )
    expect(
        "feed_file_quality",
        tables,
        ("tracking_feed", "t.tmp", 1, 1, 1, 0, 0, 0),
        ("stock_feed", "w.csv", 1, 4, 1, 1, 2, 1),
        ("sku_changes", "s.csv", 0, 2, 0, 0, 2, 0),
    )
