"""Explicit schemas for the shop's tables. Types are never inferred, so IDs keep leading zeros."""

ORDER_LINES_SCHEMA = """
    line_id bigint, order_id string, product_id string, option_id string, quantity int,
    line_amount decimal(18,2), date_added timestamp_ntz, fulfilment_status string,
    is_approved boolean, is_exported boolean, is_sent boolean, is_dispatched boolean
"""

# Partition column of the stored order history: the row's date as yyyyMM, or 0 if it is null.
STORED_MONTH_COLUMN = "stored_month"

PARTIES = ("billing", "delivery")
PARTY_FIELDS = (
    "forenames",
    "surname",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "county",
    "postcode",
    "country",
    "phone",
)
ORDER_CONTACTS_SCHEMA = """
    order_id string, transaction_id string, date_added timestamp_ntz, email string,
    payment_method string,
""" + ", ".join(
    f"{party}_{field} string" for party in PARTIES for field in PARTY_FIELDS
)

ENTRY_FIELDS_SCHEMA = "entry_id string, field_id int, field_value string, handle string"

PRODUCT_VARIANTS_SCHEMA = """
    row_id bigint, option_id string, product_id string, attribute1 string, attribute2 string,
    stock_level string, sku string, ean string
"""

LOOKUP_ENTRIES_SCHEMA = "entry_id string, entry_kind string, entry_name string"

SHIPPING_COUNTRIES_SCHEMA = (
    "entry_id bigint, country_code string, country_name string, zone_code string"
)

SHIPPING_RATES_SCHEMA = """
    rate_id bigint, zone_code string, tier_id string, max_weight decimal(12,3),
    price decimal(18,2), estimate_id string
"""

SHIPMENTS_SCHEMA = """
    shipment_id bigint,
    requested_at timestamp_ntz,
    to_address struct<
        full_name: string, street1: string, street2: string, city: string, zip: string,
        country: string, phone: string
    >,
    from_address struct<
        company: string, street1: string, street2: string, city: string, country: string,
        zip: string, phone: string
    >,
    parcel struct<weight: decimal(12,3)>,
    ship_options struct<invoice_number: string>,
    free_shipping boolean,
    chosen_tier string
"""

# Raw CSV files, one row per line of text. Line 1 is the header.
FEED_LINES_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp_ntz, line_text string"
)

# Order export files, one row per file and folder: outbox, sent, or remote (listed, no content).
ORDER_BATCHES_SCHEMA = (
    "file_name string, folder string, written_at timestamp_ntz, xml_text string"
)
