"""Incremental parser for the orders in a ``web_orders`` file.

This module is pickled by value and sent to executors, so it imports nothing from this package.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from typing import IO
from xml.etree import ElementTree

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The parser also raises LookupError or ValueError when a file declares an unsupported encoding.
XML_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

_CHUNK_BYTES = 16 << 10


def web_orders(
    stream: IO, product_fields: Collection[str] = ()
) -> Iterator[ElementTree.Element]:
    """Yield each ``web_order`` once parsed. Products may be pruned to just ``product_fields``.

    Raises one of ``XML_PARSE_ERRORS`` if the file is malformed or has an unexpected root element,
    possibly after yielding its last order.
    """
    builder = ElementTree.TreeBuilder()
    # A wrapper element exposes the partially built tree without needing an event for every tag.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    products, num_pruned = None, 0
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for root in document:
            yield from (child for child in root[:-1] if child.tag == "web_order")
            del root[:-1]
        if (current_products := document.find("*/*/products")) is not products:
            products, num_pruned = current_products, 0
        elif products is not None:
            for product in products[num_pruned:-1]:
                product[:] = [child for child in product if child.tag in product_fields]
                num_pruned += 1
    parser.close()
    (root,) = document
    if root.tag != "web_orders":
        raise ValueError(f"the outermost element is {root.tag!r}, not 'web_orders'")
    yield from root.findall("web_order")
