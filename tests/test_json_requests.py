"""Tests for quoting loosely typed JSON requests and quarantining invalid ones. All messages are synthetic."""

from decimal import Decimal

import pytest

from parcelyard.jobs.quotes import quote_json_requests, rejected_requests
from parcelyard.jobs.workspace import Workspace
from parcelyard.sources.json_requests import MESSAGE_SCHEMA, parse_requests
from tests.support import tables as rows
from tests.support.compare import get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")

MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{",
        '{"a":1',
        '{"a":1,}',
        "{a:1}",
        "{'a':1}",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{},"b":2',
        '{"a":NaN}',
        '{"a":"\n"}',
        '{"a":01}',
    ),
]
WEIGHT_CASES = {
    "500": Decimal(500),
    "1.5e3": Decimal(1500),
    "999999999.999": Decimal("999999999.999"),
    '" -12.50 "': Decimal("-12.5"),
    "null": None,
}
BAD_WEIGHTS = ['"heavy"', '""', '"4,5"', '"1e3"', "true", "[5]", '{"grams":5}', "1e30"]


def parse_request_bodies(spark, bodies, *columns):
    messages_df = spark.createDataFrame(
        list(enumerate(bodies)), MESSAGE_SCHEMA
    ).coalesce(1)
    requests_df = parse_requests(messages_df)
    assert "Python" not in get_physical_plan(requests_df).partition("\n\n")[0]
    return collect_tuples(requests_df, *columns)


def test_body_must_be_single_valid_json_object(spark):
    parsed = parse_request_bodies(
        spark,
        [*MALFORMED_BODIES, " {}\n", '{"broken":1,"a":1,"a":2}'],
        "body",
        "reason",
    )
    assert [
        body for body, reason in parsed if reason == "malformed"
    ] == MALFORMED_BODIES


def test_weight_accepts_numbers_and_numeric_strings(spark):
    bodies = [
        f'{{"parcel":{{"weight":{weight}}}}}'
        for weight in [*WEIGHT_CASES, *BAD_WEIGHTS]
    ]
    assert parse_request_bodies(spark, bodies, "parcel.weight", "reason") == [
        *((weight, None) for weight in WEIGHT_CASES.values()),
        *[(None, "bad_weight")] * len(BAD_WEIGHTS),
    ]


def test_codes_parse_as_strings_and_type_mismatches_do_not_affect_other_fields(spark):
    bodies = [
        '{"to_address":{"zip":"007"},"options":{"invoice_number":1200},"free_shipping":"1"}',
        '{"options":[],"from_address":[{"zip":[1]}],"parcel":5,"to_address":{"zip":10115}}',
    ]
    columns = "to_address.zip", "ship_options.invoice_number", "free_shipping", "reason"
    assert parse_request_bodies(spark, bodies, *columns) == [
        ("007", "1200", True, None),
        ("10115", *[None] * 3),
    ]


def test_deduplicates_responses_and_rejected_messages(make_shop, tmp_path):
    shop = make_shop(
        shipping_countries=[rows.make_country("GB", "1")],
        shipping_rates=[rows.make_rate("1", "post", "1000", "4.50")],
        lookup_entries=rows.make_lookups("tier", post="Post")
        + rows.make_lookups("estimate", soon="Soon"),
    )
    valid_template = (
        '{"to_address":{"name":"Zo\\u00eb","country":"GB"},"parcel":{"weight":"%d"}}'
    )
    bad_weight_body = '{"parcel":{"weight":"heavy"}}'
    messages = [
        (1, valid_template % 1000),
        (1, "{"),
        (2, valid_template % 1001),
        (3, bad_weight_body),
        (4, "[]"),
    ] * 2
    shop.spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(
        path := str(tmp_path / "messages")
    )
    workspace = Workspace(shop, tmp_path / "work")

    responses_df = quote_json_requests(workspace, path)
    assert sorted(
        collect_tuples(
            responses_df, "shipment_id", "status", "recipient", "lowest_price"
        )
    ) == [
        (1, "quoted", "Zoë", Decimal("4.50")),
        (2, "unrated", "Zoë", None),
        (3, "bad_weight", None, None),
        (4, "malformed", None, None),
    ]
    expected_rejected = [
        (1, "{", "malformed"),
        (3, bad_weight_body, "bad_weight"),
        (4, "[]", "malformed"),
    ]
    assert (
        sorted(collect_tuples(rejected_requests(workspace).read())) == expected_rejected
    )
    quotes_df = shop.spark.read.parquet(workspace.output("quotes").latest().path)
    assert sorted(collect_tuples(quotes_df, "shipment_id", "outcome")) == [
        (1, "rated"),
        (2, "unrated"),
    ]
