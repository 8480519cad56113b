"""Test generated order documents with an independent XML parser, and test batch parsing."""

import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest

from parcelyard.functions.text import INVALID_XML_CHARS_PATTERN
from parcelyard.jobs.order_export import build_documents
from parcelyard.operators import documents
from parcelyard.plans import orders
from parcelyard.sources.order_xml import parse_batches
from tests.support import tables as rows
from tests.support.compare import (
    assert_same_rows,
    run_named_sql_as_dicts,
    collect_tuples,
)


def texts(element):
    return {child.tag: child.text or "" for child in element}


def test_every_ready_order_has_a_document_matching_its_columns(spark, data_dir):
    products_by_order = defaultdict(list)
    for product in run_named_sql_as_dicts("ready_products", data_dir):
        summary = f"{product['attribute1']} {product['attribute2']}"
        product["summary"] = summary if product["has_attribute"] else ""
        products_by_order[product["order_id"]].append(product)
    headers = run_named_sql_as_dicts("order_headers", data_dir)
    delivery_names = {
        row["order_id"]: re.sub(INVALID_XML_CHARS_PATTERN, "", row["delivery_fullname"])
        for row in headers
    }
    expected = []
    for ready_order in run_named_sql_as_dicts("send_orders", data_dir):
        order_id = ready_order["order_id"]
        items = sorted(
            products_by_order[order_id], key=lambda item: item["product_position"]
        )
        fields = ("product_id", "sku", "total_text", "summary")
        joined_values = ["|".join(item[field] for item in items) for field in fields]
        expected.append(
            (
                order_id,
                delivery_names.get(order_id, " "),
                ready_order["grand_total_inc"],
                len(items),
                *joined_values,
            )
        )

    result = orders.order_documents(spark, data_dir).collect()
    assert_same_rows([(row.order_id, *row[2:]) for row in result], expected)

    parsed = []
    for row in result:
        order, customer, payment, items = ElementTree.fromstring(row.xml_text)
        assert (len(order), len(customer), len(payment)) == (24, 35, 8)
        assert {len(item) for item in items} == {17}
        fields = ("line", "reference", "price_inc", "attribute_summary")
        joined_values = [
            "|".join(texts(item)[field] for item in items) for field in fields
        ]
        header = texts(order)
        delivery_name = texts(customer)["delivery_fullname"]
        parsed.append(
            (
                header["order_id"],
                delivery_name,
                header["grand_total_inc"],
                len(items),
                *joined_values,
            )
        )
    assert_same_rows(parsed, expected)


@pytest.fixture
def document(make_shop):
    # The customer details are synthetic test data.
    shop = make_shop(
        order_lines=[
            rows.line("007", "1", "100.00", quantity=3),
            rows.line("007", "shipping", "4.95"),
            rows.line("007", "2", "1200.00", option_id="xl"),
            rows.line("007", "shipping", "9.95"),
            rows.line("007", "discount", "10.00"),
        ],
        entry_fields=[
            *rows.make_product("1", product_name="Salt & <Pepper>", isbn="978"),
            *rows.make_product("2", is_digital="yes"),
        ],
        product_variants=[
            rows.make_variant("2", "xl", attribute1="Navy", sku="V-1", ean="50")
        ],
        order_contacts=[
            {
                "order_id": "007",
                "date_added": rows.DEFAULT_TIMESTAMP,
                "email": "ash@shop.example",
                "billing_surname": "Ash",
                "delivery_address_3": "Upper\r\nQuay\x00",
                "delivery_country": "GB",
            }
        ],
        shipping_countries=[rows.make_country("GB", "1", "Britain")],
    )

    def build_document(layout):
        documents_df = build_documents(shop, shop.order_contacts, layout)
        return ElementTree.fromstring(
            documents.nest_order_lines(documents_df).first().xml_text
        )

    return build_document


def get_populated_fields(element):
    return {tag: text for tag, text in texts(element).items() if text not in ("", "?")}


def test_export_layout_populates_expected_fields(document):
    order, customer, payment, (first_product, second_product) = document("export")
    assert get_populated_fields(order) == {
        "order_state": "Payment Received",
        "order_date": "2017-06-21 12:00:00",
        "grand_total_inc": "1,294.95",
        "order_currency": "GBP",
        "order_id": "007",
        "order_type": "WEB",
        "courier_name": "Dispatched next business day (UPS)",
    }
    assert get_populated_fields(customer) == {
        **dict.fromkeys(
            ["customer_id", "email_address", "billing_email"], "ash@shop.example"
        ),
        "billing_lastname": "Ash",
        "billing_fullname": " Ash",
        "delivery_fullname": " ",
        "delivery_town": "Upper\r\nQuay",
        "delivery_country": "GB",
        "delivery_country_name": "Britain",
    }
    assert get_populated_fields(payment) == {"payment_amount": "1,294.95"}
    assert get_populated_fields(first_product) == {
        "line": "1",
        "reference": "SKU-1",
        "barcode": "978",
        "title": "Salt & <Pepper>",
        "quantity": "3",
        "price_inc": "100.00",
        "tax_rate": "20.000",
    }
    expected_variant_fields = {
        "reference": "V-1",
        "barcode": "50",
        "attribute_summary": "Navy ",
    }
    assert expected_variant_fields.items() <= texts(second_product).items()


def test_preview_layout_has_extra_elements_and_unit_prices(document):
    preview = document("preview")
    assert [child.tag for child in preview][3:] == [
        "products",
        *documents.PREVIEW_ELEMENTS,
    ]
    expected_fields = {"line": "", "price_inc": "33.33", "attribute_summary": " "}
    assert expected_fields.items() <= texts(preview.find("products/product")).items()


def test_malformed_batches_are_marked_unreadable(make_shop):
    # These files are intentionally malformed.
    valid_xml = rows.web_orders(rows.web_order("A"), rows.web_order("B"))
    malformed_cases = {
        "cut off": valid_xml[: valid_xml.rindex("<web_order>")],
        "crossed tags": valid_xml.replace("</order>", "</products>", 1),
        "bare ampersand": valid_xml.replace(">B<", ">B&C<"),
        "control character": valid_xml.replace(">B<", ">B\x01<"),
        "trailing text": valid_xml + "more",
        "other root": valid_xml.replace("web_orders", "orders"),
        "outside entity": '<!DOCTYPE a [<!ENTITY e SYSTEM "x.txt">]><web_orders>&e;</web_orders>',
    }
    malformed_batches = [
        rows.make_batch(name, "outbox", xml_text)
        for name, xml_text in malformed_cases.items()
    ]
    shop = make_shop(
        order_batches=[
            *malformed_batches,
            rows.make_batch("no orders", "outbox", "<web_orders/>"),
        ]
    )
    parsed_df = parse_batches(shop.order_batches)
    expected = [(name, False, None) for name in malformed_cases] + [
        ("no orders", True, None)
    ]
    assert_same_rows(
        collect_tuples(parsed_df, "file_name", "is_readable", "order_id"), expected
    )


def test_element_text_is_parsed_without_normalization(make_shop):
    fragments = [
        "<order_id> 007 </order_id>",
        "<order_id><![CDATA[a<b]]>&amp;&#233;</order_id>",
        "<order_id>first</order_id><order_id>second</order_id>",
        "<order_id/>",
        "<notes><order_id>too deep</order_id></notes>",
    ]
    xml_text = rows.web_orders(
        *[f"<web_order><order>{fragment}</order></web_order>" for fragment in fragments]
    )
    shop = make_shop(order_batches=[rows.make_batch("a.xml", "sent", xml_text)] * 2)
    parsed = collect_tuples(
        parse_batches(shop.order_batches), "order_position", "order_id"
    )
    assert sorted(parsed) == list(enumerate([" 007 ", "a<b&é", "first", "", ""], 1))
