"""Check that XML batches are parsed incrementally and rejected if any part is malformed."""

from io import StringIO

import pytest

from parcelyard.sources.xml_stream import XML_PARSE_ERRORS, web_orders

# All batches in this module, including the malformed ones, are synthetic test data.
PRODUCT_XML = "<product><title>Mug</title><quantity>2</quantity></product>"


def build_batch_xml(*product_counts):
    orders = (
        f"<web_order><products>{PRODUCT_XML * count}</products></web_order>"
        for count in product_counts
    )
    return f"<web_orders><note/>{''.join(orders)}</web_orders>"


def test_first_order_is_yielded_before_most_of_the_file_is_read():
    stream = StringIO(text := build_batch_xml(*[1] * 5000))
    next(web_orders(stream))
    assert stream.tell() < len(text) / 10


def test_large_order_keeps_all_products_and_prunes_most_unrequested_fields():
    product_counts = [1, 9000, 0, 7000, 3]
    orders = list(web_orders(StringIO(build_batch_xml(*product_counts)), ["quantity"]))
    assert [
        len(order.findall("products/product/quantity")) for order in orders
    ] == product_counts
    assert max(len(order.findall("products/product/title")) for order in orders) < 1000


@pytest.mark.parametrize(
    "text",
    [
        "",
        build_batch_xml(*[1] * 500)[:-3],
        build_batch_xml(1) * 2,
        "<other><web_order/></other>",
    ],
    ids=["empty", "cut off", "doubled", "foreign"],
)
def test_rejects_malformed_xml_or_unexpected_root(text):
    with pytest.raises(XML_PARSE_ERRORS):
        list(web_orders(StringIO(text)))
