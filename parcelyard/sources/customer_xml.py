"""Detect and redact PII in ``web_orders`` XML, given as a string or bytes.

This module is pickled by value and shipped to the executors, so it imports only ``xml_stream``
from this package.
"""

from __future__ import annotations

import sys
from io import BytesIO, StringIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelyard.sources.xml_stream import XML_PARSE_ERRORS, web_orders

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CUSTOMERS_ARROW_TYPE = pa.list_(
    pa.struct({"order_id": pa.string(), "personal_values": pa.int64()})
)


def extract_customers(xml: Column | str) -> Column:
    """Return each order's ``order_id`` and ``personal_values`` count, or null for invalid XML."""

    def parse_document(text: str | bytes | None) -> list[tuple[str, int]] | None:
        orders = web_orders(
            BytesIO(text) if isinstance(text, bytes) else StringIO(text)
        )
        try:
            return [
                (order.findtext("order/order_id", ""), len(_find_pii_elements(order)))
                for order in orders
            ]
        except XML_PARSE_ERRORS:
            return None

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(text.as_py()) for text in texts], _CUSTOMERS_ARROW_TYPE
        )

    return F.arrow_udf(parse_batch, from_arrow_type(_CUSTOMERS_ARROW_TYPE))(xml)


def redact_customers(xml: Column | str, positions: Column | str) -> Column:
    """Clear the PII elements of the orders at the given 1-based positions in well-formed XML.

    All other values are preserved. Returns null where ``positions`` is null or empty.
    """

    def redact_document(text: str | bytes, indices: list[int]) -> str:
        root = ElementTree.fromstring(text)
        orders = root.findall("web_order")
        for element in (
            field
            for index in indices
            for field in _find_pii_elements(orders[index - 1])
        ):
            element.text, element[:] = None, []
        # Escape carriage returns, which would otherwise be parsed back as line feeds.
        body = ElementTree.tostring(root, "unicode").replace("\r", "&#13;")
        return f'<?xml version="1.0" encoding="UTF-8"?>\n{body}\n'

    def redact_batch(texts: pa.Array, index_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, index_lists.to_pylist())
        redacted = [
            redact_document(text.as_py(), indices).encode() if indices else None
            for text, indices in pairs
        ]
        return pa.array(redacted, pa.string())

    return F.arrow_udf(redact_batch, "string")(xml, positions)


def _find_pii_elements(order: ElementTree.Element) -> list[ElementTree.Element]:
    """Return an order's non-empty customer elements, excluding country fields."""
    fields = order.iterfind("customer/*")
    return [
        field
        for field in fields
        if "country" not in field.tag and any(field.itertext())
    ]
