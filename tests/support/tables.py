"""Row builders for the shop tables, with defaults so that tests set only the relevant fields."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.operators.catalogue import field_id
from parcelyard.sources.shop import Shop

DEFAULT_TIMESTAMP = datetime(2017, 6, 21, 12)

_ids = count(1)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(Shop.schema_of(table)))


def append_rows(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(table)), path / f"{next(_ids)}.parquet"
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every shop table, leaving those not provided empty."""
    for table in {*Shop.table_names(), *tables}:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def read_stored_rows(folder: str, table: str) -> list[dict]:
    """Read a stored table's rows as dictionaries."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def line(order_id: str, product_id="1", amount="10.00", **other) -> dict:
    """Build an order line that, by default, makes its order ready if the product is physical."""
    return {
        "line_id": next(_ids),
        "order_id": order_id,
        "product_id": product_id,
        "option_id": "",
        "quantity": 1,
        "line_amount": amount and Decimal(amount),
        "date_added": DEFAULT_TIMESTAMP,
        "fulfilment_status": "New order",
        "is_approved": True,
        "is_exported": False,
        "is_sent": False,
        "is_dispatched": False,
        **other,
    }


def make_product(product_id: str, **fields: str | None) -> list[dict]:
    """Build the field rows for a physical product with a default name and the SKU ``SKU-<id>``."""
    values = {
        "product_name": "Tote",
        "sku": f"SKU-{product_id}",
        "is_digital": "no",
        **fields,
    }
    return [
        {"entry_id": product_id, "field_id": field_id(name), "field_value": value}
        for name, value in values.items()
    ]


def make_variant(product_id: str, option_id: str | None, **other) -> dict:
    return {
        "row_id": next(_ids),
        "product_id": product_id,
        "option_id": option_id,
        **other,
    }


def make_csv_file(
    name: str, *lines: str, received_at: datetime = DEFAULT_TIMESTAMP
) -> list[dict]:
    """Build the feed rows for a CSV file; the first line is the header."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "received_at": received_at,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def web_order(
    order_id: str, *products: tuple[str, str], date: str = "", total: str = ""
) -> str:
    """Build the XML for an order, with products given as (SKU, quantity) pairs."""
    products_xml = "".join(
        f"<product><reference>{escape(sku)}</reference><quantity>{quantity}</quantity></product>"
        for sku, quantity in products
    )
    return (
        f"<web_order><order><order_date>{date}</order_date>"
        f"<grand_total_inc>{total}</grand_total_inc><order_id>{escape(order_id)}</order_id></order>"
        f"<products>{products_xml}</products></web_order>"
    )


def web_orders(*orders: str) -> str:
    return f'<?xml version="1.0"?>\n<web_orders>{"".join(orders)}</web_orders>\n'


def make_batch(
    name: str,
    folder: str,
    xml_text: str | None = None,
    at: datetime = DEFAULT_TIMESTAMP,
) -> dict:
    return {"file_name": name, "folder": folder, "written_at": at, "xml_text": xml_text}


def make_rate(
    zone: str | None, tier_id: str | None, max_weight, price, estimate_id="soon"
) -> dict:
    return {
        "rate_id": next(_ids),
        "zone_code": zone,
        "tier_id": tier_id,
        "max_weight": max_weight and Decimal(max_weight),
        "price": price and Decimal(price),
        "estimate_id": estimate_id,
    }


def make_lookups(kind: str, **names: str | None) -> list[dict]:
    return [
        {"entry_id": entry_id, "entry_kind": kind, "entry_name": names[entry_id]}
        for entry_id in names
    ]


def make_country(code: str | None, zone: str | None, name: str | None = None) -> dict:
    return {
        "entry_id": next(_ids),
        "country_code": code,
        "country_name": name,
        "zone_code": zone,
    }


def make_shipment(
    shipment_id: int, to_country: str | None, weight: str | None, **other
) -> dict:
    return {
        "shipment_id": shipment_id,
        "requested_at": DEFAULT_TIMESTAMP,
        "to_address": {"country": to_country},
        "parcel": {"weight": weight and Decimal(weight)},
        **other,
    }
