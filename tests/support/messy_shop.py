"""A small shop dataset sampled from edge-case values, so that rare cases often occur together.

All names, emails, phone numbers and malformed files here are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from parcelyard.sources.schemas import PARTIES, PARTY_FIELDS
from tests.support import tables as rows

ORDER_IDS = [
    "007",
    "7",
    "0",
    "",
    "ws-1",
    " WS-1",
    "A&B",
    "Éa",
    *[f"WS-{n}" for n in range(1, 90)],
]
PRODUCT_IDS = ["01", "", "é", "gift", *map(str, range(1, 26))]
OPTION_IDS = ["", "0", " ", None, *[f"o{n}" for n in range(14)]]
SKUS = [
    *[f"AB-{n}" for n in range(14)],
    *[
        "ab-1",
        " AB-1",
        "AB-2\t",
        "AB1",
        "AB-100",
        "ÉB-1",
        "A,B",
        'A"B',
        "A&B",
        "A",
        " ",
        "",
        "0",
    ],
    *["TOT-1", "TOT-3", "TOT-02", "-1", "-2", "ORL-TOT-2", "MON-TOTE-1"],
]
NUMBERS = [*"123579", "12", "40", "0", "-2", "-0.5", " 12 ", "3.995"]
NUMBERS += ["4,95", "1e3", ".5", "n/a", ""]
TEXTS = [
    "Ash",
    " ash ",
    "O'Neil & <Co>",
    'Say "hi", twice',
    "two\r\nlines",
    "Zoë 😀",
    "",
    " ",
    None,
]
NAMES = [
    "Tote",
    "Tote",
    "Salt & Pepper No. 2",
    "A - B c - D e - F",
    " Straße  Bag",
    *TEXTS,
]
COUNTRIES = ["GB", "GB", "GB", "FR", "FR", "US", "gb", " GB", "NZ", "XX", "", None]
ISBNS = ["978-0-306-40615-7", "9780306406158", "97803064061 57", "-", "0", "", None]
YES_NO = ["no"] * 6 + ["yes", "No", "", None]
INVALID_TIMESTAMPS = [
    "0000-00-00 00:00:00",
    "2017-02-30 10:00:00",
    "2017-4-01 10:00:00",
    "2017-04-01",
    "",
]

# The cutover, a time in London's DST gap that night, and the last microsecond of a month.
BOUNDARY_TIMESTAMPS = [
    datetime(2017, 3, 26),
    datetime(2017, 3, 26, 1, 30),
    datetime(2017, 3, 31, 23, 59, 59, 999_999),
]
SNAPSHOT_TIMESTAMPS = [
    datetime(2017, 3, 26, 1, 30) + timedelta(days=days) for days in (0, 2, 3, 7, 8, 28)
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every shop table, keyed by table name."""
    rng = Random(seed)
    return {
        "order_lines": _generate_order_lines(rng),
        "order_contacts": [
            _generate_contact(rng, order_id)
            for order_id in [*ORDER_IDS[:-6], "no lines"]
        ],
        "entry_fields": [
            row
            for product_id in PRODUCT_IDS[:-1]
            for row in _generate_product(rng, product_id)
        ],
        "product_variants": [_generate_variant(rng) for _ in range(40)],
        "lookup_entries": _generate_lookups(),
        "shipping_countries": _generate_countries(),
        "shipping_rates": [_generate_rate(rng) for _ in range(70)],
        "shipments": _generate_shipments(rng),
        "tracking_feed": _generate_tracking_feed(rng),
        "stock_feed": _generate_stock_feed(rng),
        "sku_changes": _generate_sku_changes(rng),
        "order_batches": _generate_batches(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.25:
        return rng.choice(BOUNDARY_TIMESTAMPS + SNAPSHOT_TIMESTAMPS)
    return datetime(2017, 3, 25) + timedelta(hours=6 * rng.randrange(50))


def _generate_order_lines(rng: Random) -> list[dict]:
    lines: list[dict] = []
    basket: list[dict] = []
    placed_at = BOUNDARY_TIMESTAMPS[0]
    for order_id in ORDER_IDS:
        if basket and rng.random() < 0.25:
            placed_at += timedelta(seconds=rng.choice([0, 0.5, 600, 1800, 1800.5]))
        else:
            placed_at = _generate_timestamp(rng)
            basket = [
                _generate_line_item(rng) for _ in range(rng.choice([1, 2, 3, 5, 8, 20]))
            ]
        completed_steps = rng.choice([0, 1, 1, 1, 1, 2, 3, 3, 4])
        for line_item in basket:
            flags = ("is_approved", "is_exported", "is_sent", "is_dispatched")
            state = {flag: completed_steps > i for i, flag in enumerate(flags)} | {
                "date_added": placed_at
            }
            if rng.random() < 0.15:
                state[rng.choice(flags)] = rng.choice([True, False, None])
                state["date_added"] = rng.choice([None, placed_at + timedelta(days=9)])
                state["fulfilment_status"] = rng.choice(
                    ["New order", "new order", None]
                )
            lines.append(rows.line(order_id, **line_item, **state))
    rng.shuffle(lines)
    return lines


def _generate_line_item(rng: Random) -> dict:
    return {
        "product_id": rng.choice(
            [*PRODUCT_IDS, *["1", "shipping", "discount"] * 4, "none", None]
        ),
        "option_id": rng.choice(OPTION_IDS + [""] * 20 + ["unknown"]),
        "quantity": rng.choice([1, 1, 1, 2, 3, 8, 0, -3, None]),
        "amount": rng.choice(
            ["10.00", "0.05", "4.95", "1200.01", "-0.01", "-7.50", "0.00", None]
        ),
    }


def _generate_contact(rng: Random, order_id: str) -> dict:
    contact = {
        f"{party}_{name}": rng.choice(TEXTS)
        for party in PARTIES
        for name in PARTY_FIELDS
    }
    emails = ["a@x.example", " A@X.example\n", f"{rng.randrange(25)}@x.example"] * 3
    phones = [f"+99 {rng.randrange(30):05d}", f"(99){rng.randrange(30):05d}"]
    return contact | {
        "order_id": order_id,
        "transaction_id": rng.choice(["T1", "bell\x07", None]),
        "date_added": rng.choice([*BOUNDARY_TIMESTAMPS, None]),
        "email": rng.choice([*emails, "nobody", " ", None]),
        "payment_method": rng.choice(["card", None]),
        "billing_phone": rng.choice([*phones, "000 0000", "123456", None]),
        "billing_country": rng.choice(COUNTRIES),
        "delivery_country": rng.choice(COUNTRIES),
        "delivery_surname": rng.choice([*TEXTS, "nul\x00 and ￾"]),
        "delivery_postcode": rng.choice(["N1", "n1 "] * 6 + ["N2", "\t", None]),
        "delivery_address_1": rng.choice(
            ["1 Quay", "1 QUAY", "1 Quay\x0b"] * 4 + ["", "0"]
        ),
        "delivery_address_2": rng.choice(["", " ", None, "Flat 2"]),
    }


def _generate_product(rng: Random, product_id: str) -> list[dict]:
    timestamps = ["2017-03-26 01:30:00", "2017-12-31 23:59:59"] * 6 + [
        "2018-01-01 00:00:00"
    ]
    fields = rows.make_product(
        product_id,
        product_name=rng.choice([*NAMES, "back\\slash\\", "\x00ctrl\x1f", "cr\rend\r"]),
        sku=rng.choice([*SKUS, *[None] * 8]),
        isbn=rng.choice(ISBNS),
        available_from=rng.choice(timestamps + INVALID_TIMESTAMPS),
        weight=rng.choice(
            ["0.1", "0.25", "0.333", "0.5", "1", "2.5", "0", "-1", "heavy"]
        ),
        brand_id=rng.choice(["b1", "b2", "b3", "b4", "b5", "b6", "c1", "gone"]),
        category_id=rng.choice(["c1", "c2", "c3", "c4", "c5", "b1", "gone"]),
        **{
            name: rng.choice(YES_NO)
            for name in ("is_digital", "is_pre_order", "is_vat_free")
        },
        **{
            name: rng.choice([*NUMBERS, "999999999.999", "1000000000", None])
            for name in (
                "price",
                "cost_price",
                "stock_level",
                "width",
                "height",
                "depth",
            )
        },
    )
    return [{**field, "handle": "old"} for field in fields if rng.random() < 0.93]


def _generate_variant(rng: Random) -> dict:
    return rows.make_variant(
        rng.choice(PRODUCT_IDS[::2] + ["deleted"]),
        rng.choice(OPTION_IDS),
        attribute1=rng.choice(["Deep Blue", "Red", "Red", " ", "0", "", None]),
        attribute2=rng.choice(["X L", "0", "", None]),
        stock_level=rng.choice([*NUMBERS, None]),
        sku=rng.choice([*SKUS, *[None] * 8]),
        ean=rng.choice(
            ["9780306406157", "0000000000000", "٩٧٨٠٣٠٦٤٠٦١٥٧", "0", "", None]
        ),
    )


def _generate_lookups() -> list[dict]:
    return [
        *rows.make_lookups(
            "brand", b1="Orla", b2="Orlando", b3="A  Maß & Co", b4="0", b5=None, b6=" "
        ),
        *rows.make_lookups(
            "category", c1="Magazine", c2="Home Goods", c3="home", c4=" Bags", c5=None
        ),
        *rows.make_lookups(
            "tier", t1="Standard", t2="STANDARD", t3="Éco", t4="Free", t5=None, t6=""
        ),
        *rows.make_lookups("estimate", soon="1 day", later="5 days", never=None),
    ]


def _generate_countries() -> list[dict]:
    return [
        rows.make_country("GB", None, "Britain & Isles"),
        rows.make_country("GB", "1", "Albion"),
        rows.make_country("GB", "2"),
        rows.make_country("FR", "2"),
        rows.make_country("US", "03", "States"),
        rows.make_country("NZ", None, "Far Isles"),
        rows.make_country("", "3", "Nowhere"),
        rows.make_country(None, "1", "No Code"),
    ]


def _generate_rate(rng: Random) -> dict:
    return rows.make_rate(
        rng.choice(["1", "1", "1", "2", "2", "3", None]),
        rng.choice(
            ["t1", "t1", "t2", "t3", "t3", "t4", "t4", "t5", "t6", "soon", None]
        ),
        rng.choice(["250", "500", "500", "1000.5", "2000.5", "2000.5", None]),
        rng.choice(["4.10", "4.45", "4.45", "9.00", "12.50", "0.00", None]),
        rng.choice(["soon", "later"] * 4 + ["never", "t1", None]),
    )


def _generate_shipments(rng: Random) -> list[dict]:
    weights = [
        "0",
        "-5",
        "100",
        "250",
        "250.001",
        "500",
        "1000.5",
        "1500",
        "2000.501",
        None,
    ]
    requests = [
        rows.make_shipment(
            shipment_id,
            rng.choice(COUNTRIES),
            rng.choice(weights),
            requested_at=_generate_timestamp(rng),
            ship_options={"invoice_number": rng.choice([*ORDER_IDS, "unknown", None])},
            free_shipping=rng.choice([True, False, None]),
            chosen_tier=rng.choice(
                ["standard", "STANDARD", " standard", "ÉCO", "Free", "", None]
            ),
        )
        | rng.choice(
            [{}] * 12 + [{"to_address": None}, {"parcel": None}, {"ship_options": None}]
        )
        for shipment_id in range(200)
    ]
    return requests + rng.choices(requests, k=30)


def _generate_csv_file(
    rng: Random,
    name: str,
    received_at: datetime,
    column_values: dict[str, list],
    num_records: int,
):
    """Generate a CSV with shuffled columns (one may be repeated or missing) and malformed lines."""

    def format_csv_line(values: list[str]) -> str:
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if {'"', ","} & set(value) or rng.random() < 0.1
                else value
            )
            for value in values
        )

    columns = rng.sample(list(column_values), len(column_values))
    columns = rng.choice([columns] * 6 + [columns[1:], columns + columns[:1]])
    records = [
        format_csv_line([rng.choice(column_values[column]) for column in columns])
        for _ in range(num_records)
    ]
    first_record = records[0]
    bad_lines = [
        "",
        f"{first_record},",
        f'"{first_record}',
        f'a"b{first_record}',
        f'"a"b{first_record}',
        first_record,
    ]
    lines = rng.sample(records + bad_lines, num_records + len(bad_lines))
    return rows.make_csv_file(
        name, format_csv_line(columns), *lines, received_at=received_at
    )


def _generate_invalid_files(header: str, record: str) -> list[dict]:
    received_at = SNAPSHOT_TIMESTAMPS[1]
    return [
        *rows.make_csv_file(
            "only_header_20170410.csv", header, received_at=received_at
        ),
        *rows.make_csv_file("no_header.csv", header, record, received_at=received_at)[
            1:
        ],
        *rows.make_csv_file(
            "broken_header.csv", f'"{header}', record, received_at=received_at
        ),
    ]


def _generate_tracking_feed(rng: Random) -> list[dict]:
    column_values = {
        "Client Reference": [
            *ORDER_IDS[:70],
            "07",
            "ws-2",
            "WS-3 ",
            "0ws-4",
            "000",
            "éA",
            "none",
        ],
        "Dispatch Date": [
            f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S}" for _ in range(40)
        ]
        + INVALID_TIMESTAMPS,
        "Courier": ["Orl, Dunmar", "Kestrel", ""],
        "Tracking Number": ["Z1", "Z2", "0"],
        "Notes": ['left "safe"', " ", "x" * 5000],
    }
    lines = _generate_invalid_files("Client Reference", "WS-80")
    names = ["t_20170327.csv", "t_20170328_b.csv", "t20170402csv", "t_201704050.csv"]
    names += [
        "t_20170231.csv",
        "t_20170405.csv.tmp",
        "t_20170405.CSV",
        "1_20170405_20170406.csv",
    ]
    for name in names:
        received_at = rng.choice([datetime(2017, 3, 28, 23), datetime(2017, 4, 5, 22)])
        lines += _generate_csv_file(rng, name, received_at, column_values, 22)
    return lines


def _generate_stock_feed(rng: Random) -> list[dict]:
    column_values = {
        "Product Code": [*SKUS, "AB-", "AAB-3", "XB-4", "BA-5", "ab-77", "B", "UNLIKE"],
        "Available Stock": [*NUMBERS, "0", "0", "-1", "25", "60"],
        "Physical Stock": NUMBERS,
        "Aisle": ["A1", "A2", "A3", "0"],
    }
    lines = _generate_invalid_files("Product Code,Available Stock", "AB-1,5")
    for i, received_at in enumerate(SNAPSHOT_TIMESTAMPS):
        for part in "ba":
            lines += _generate_csv_file(
                rng, f"stock_{9 - i}{part}.csv", received_at, column_values, 35
            )
    # One file spans two snapshots, and one snapshot has no valid lines.
    lines[-42]["received_at"] = SNAPSHOT_TIMESTAMPS[-2]
    return lines + rows.make_csv_file(
        "blank.csv", "", received_at=SNAPSHOT_TIMESTAMPS[3] - timedelta(days=1)
    )


def _generate_sku_changes(rng: Random) -> list[dict]:
    column_values = {
        "product_id": [*PRODUCT_IDS, " 1", "1\t", "new", "0"],
        "product_attribute_id": [
            *[""] * 20,
            *OPTION_IDS[4:12],
            " o1",
            " ",
            "0",
            "unknown",
        ],
        "sku": SKUS,
        "comment": ["", "again, sorry"],
    }
    lines = _generate_invalid_files("product_id,product_attribute_id,sku", "1,,LOST")
    for name in ("c.csv", "a.csv", "b.txt"):
        lines += _generate_csv_file(
            rng, name, rng.choice(SNAPSHOT_TIMESTAMPS[:2]), column_values, 40
        )
    return lines


def _generate_batches(rng: Random) -> list[dict]:
    def generate_order_xml() -> str:
        return rows.web_order(
            rng.choice([*ORDER_IDS[:30], "unknown"]),
            *[(rng.choice(SKUS), rng.choice(NUMBERS)) for _ in range(rng.randrange(4))],
            date=rng.choice(
                ["2017-03-26 01:30:00", " 2017-04-01 10:00:00", *INVALID_TIMESTAMPS[1:]]
            ),
            total=rng.choice(["1,294.95", "-0.005", " 7 ", "?", ""]),
        )

    valid_xml = rows.web_orders(generate_order_xml(), generate_order_xml())
    xml_texts = [
        valid_xml[:-8],
        valid_xml + "<more/>",
        valid_xml.replace("web_orders", "orders"),
        "",
        None,
    ]
    xml_texts += [
        rows.web_orders(*[generate_order_xml() for _ in range(rng.randrange(6))])
        for _ in range(16)
    ]
    names = [
        "orders-2017-04-01-10:00:00.xml",
        "../up.xml",
        "_hidden.xml",
        "é +%20.xml",
        "",
    ]
    names += [f"orders-{i}.xml" for i in range(len(xml_texts) - len(names))]
    files = []
    for name, xml_text in zip(rng.sample(names, len(names)), xml_texts):
        for folder in rng.choice(
            ["outbox", "outbox", "sent", "outbox sent", "other"]
        ).split():
            files.append(
                rows.make_batch(
                    name, folder, xml_text, rng.choice(SNAPSHOT_TIMESTAMPS[:2])
                )
            )
    files += [
        rows.make_batch(name, "remote", at=_generate_timestamp(rng))
        for name in [*names[::2], "stray.xml"]
    ]
    return files + rng.choices(files, k=8)
