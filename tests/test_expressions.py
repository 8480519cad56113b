"""Example-based and property-based tests for column expressions."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelyard.functions import cells, codes, numbers, text, times


@pytest.fixture(scope="module")
def evaluate(spark):
    """Provide a function that applies an expression to strings and returns the results keyed by input."""

    def evaluate_expression(expression, values):
        df = spark.createDataFrame([(value,) for value in values], "text string")
        return dict(df.select("text", expression(F.col("text"))).collect())

    return evaluate_expression


def cell_values(line):
    return F.transform(cells.split_csv_line(line), cells.unquoted)


CASES = {
    "blank": (
        text.is_blank,
        {None: True, "": True, "0": True, "00": False, " ": False},
    ),
    "trimmed": (
        text.trimmed,
        {"\t\x0b\r\n\x00 a b \n": "a b", "\xa0a\x0c": "\xa0a\x0c"},
    ),
    "xml_safe": (text.xml_safe, {None: "", "a\x00\x0b￿\t\r\n😀": "a\t\r\n😀"}),
    "count": (
        numbers.as_count,
        {"12.00": 12, " 12\n": 12, "-1.9": -1, "007": 7, "999999999": 999999999}
        | dict.fromkeys(
            ["1000000000", "1.2345", "1.", ".5", "+1", "1e3", "4,95", "١٢", "", None]
        ),
    ),
    "money": (numbers.as_money, {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")}),
    "money_text": (
        lambda col: numbers.money_text(numbers.as_money(col)),
        {
            "1234.565": "1,234.57",
            "-1294.95": "-1,294.95",
            "-0.001": "0.00",
            None: "0.00",
        },
    ),
    "time": (
        times.as_time,
        {"2017-03-26 01:30:00": datetime(2017, 3, 26, 1, 30)}
        | dict.fromkeys(
            ["2017-02-29 00:00:00", "2017-01-01 24:00:00", "2017-01-01T00:00:00"]
        )
        | dict.fromkeys(["0000-01-01 00:00:00", "2017-01-01 00:00:00\n", "2017-01-01"]),
    ),
    "skipped_hour_is_kept": (
        lambda col: times.format_timestamp(times.truncate_to_hour(times.as_time(col))),
        {"2017-03-26 01:30:00": "2017-03-26 01:00:00"},
    ),
    "stamped_day": (
        times.stamped_day,
        {
            "a_7_201703270.csv": date(2017, 3, 27),
            "20170231_20170301.csv": None,
            "x.csv": None,
        },
    ),
    "brand_code": (
        codes.brand_code,
        {
            "Acme & Sons Ltd": "ACM&SONLTD",
            " Maße  😀😀😀😀": "MASS😀😀😀",
            "a\tbcd": "A\tB",
        },
    ),
    "classification_code": (
        codes.classification_code,
        {"Home and Living": "HOME", " Bags": "", None: ""},
    ),
    "barcode": (
        lambda col: codes.barcode_status(codes.normalize_barcode(col)),
        {
            "978-0-306 40615-7": "valid",
            "9780306406158": "bad_check_digit",
            "978": "bad_format",
        },
    ),
    "loose_order_id": (codes.loose_order_id, {" 00ws-10 ": "WS-10", "000": None}),
    "cells": (
        cell_values,
        {"": [""], "a,, b ,": ["a", "", " b ", ""], '"a,""b""",""': ['a,"b"', ""]}
        | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a"""b"']),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(evaluate, name):
    expression, expected = CASES[name]
    assert evaluate(expression, expected) == expected


def test_generate_sku(spark):
    cases = [
        (
            "Boston Bag No. 2 - Navy Blue - XL - Old",
            "Acme",
            None,
            "ACM-BOSBAGNO2-NAVYBLUE-XL",
        ),
        ("Salt & Pepper Mill", None, "Home", "SALPEPMIL"),
        ("Tote", "A Co", None, "A C-TOT"),
        ("Tote - ", "0", None, "TOT-"),
        ("Issue 104 - UK", "Acme", "Magazine", "MON-ISSUE-104---UK"),
        ("", None, None, ""),
    ]
    df = spark.createDataFrame(
        cases, "text string, brand string, category string, sku string"
    )
    result_df = df.withColumn("sku", codes.generate_sku("text", "brand", "category"))
    assert [tuple(row) for row in result_df.collect()] == cases


def test_very_long_csv_line_is_split_without_truncation(evaluate):
    long_value = 'a "b", ' * 50_000
    line = '"' + long_value.replace('"', '""') + '"' + ",x" * 20_000
    assert evaluate(cell_values, [line])[line] == [long_value, *"x" * 20_000]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\té😀'), min_size=2, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_cells_round_trip_through_standard_csv_writer(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert evaluate(cell_values, expected) == expected
