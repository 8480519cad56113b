"""Erase the PII of selected orders from order headers, quote requests and batch files.

Countries are retained because accounting and shipping reports need them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.times import timestamp_literal
from parcelyard.operators.batches import with_stored_ids
from parcelyard.operators.joins import lookup, mark_matches
from parcelyard.operators.orders import get_pending_orders, get_order_placement_times
from parcelyard.sources.arrow_batches import limit_arrow_batch_size
from parcelyard.sources.customer_xml import extract_customers, redact_customers
from parcelyard.sources.order_xml import BATCH_KEY
from parcelyard.sources.schemas import PARTIES, PARTY_FIELDS

CONTACT_PII_COLUMNS = (
    "email",
    *(
        f"{party}_{name}"
        for party in PARTIES
        for name in PARTY_FIELDS
        if name != "country"
    ),
)
ADDRESS_PII_FIELDS = ("full_name", "street1", "street2", "city", "zip", "phone")


def find_expired_orders(
    lines: DataFrame,
    entry_fields: DataFrame,
    placed_before: datetime,
    cutover: datetime = rules.CUTOVER,
) -> DataFrame:
    """Return the IDs of orders placed before ``placed_before`` that are not pending shipment."""
    old_orders = get_order_placement_times(lines).filter(
        F.col("placed_at") < timestamp_literal(placed_before)
    )
    pending_orders = get_pending_orders(lines, entry_fields, cutover)
    return old_orders.join(pending_orders, "order_id", "left_anti").select("order_id")


def erase_contacts(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all order headers, with the PII columns set to null for the given orders."""
    redacted_columns = {
        name: F.when(~F.col("is_erased"), F.col(name)) for name in CONTACT_PII_COLUMNS
    }
    marked = mark_matches(contacts, orders, "order_id", "is_erased")
    return marked.withColumns(redacted_columns).select(*contacts.columns)


def erase_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all quote requests, redacting the given orders' recipient addresses except country."""
    address = F.col("to_address")
    for name in ADDRESS_PII_FIELDS:
        address = address.withField(
            name, F.when(~F.col("is_erased"), F.col("to_address")[name])
        )
    return (
        shipments.withColumn("order_id", F.col("ship_options.invoice_number"))
        .transform(mark_matches, orders, "order_id", "is_erased")
        .withColumn("to_address", address)
        .select(*shipments.columns)
    )


def with_customers(batches: DataFrame) -> DataFrame:
    """Parse each batch's ``xml_text`` into ``customers``, which is null if parsing fails."""
    return limit_arrow_batch_size(batches).select(
        *BATCH_KEY, extract_customers("xml_text").alias("customers")
    )


def find_erasure_positions(
    parsed_batches: DataFrame, orders: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return, per batch, the ``positions`` of the given orders that still contain PII.

    ``parsed_batches`` is the output of ``with_customers``.
    """
    return (
        parsed_batches.select(
            *BATCH_KEY, F.posexplode("customers").alias("at", "customer")
        )
        .select(*BATCH_KEY, (F.col("at") + 1).alias("order_position"), "customer.*")
        .filter(F.col("personal_values") > 0)
        .transform(with_stored_ids, manifests)
        .fillna("", "order_id")
        .transform(lookup, orders, "order_id", "left_semi")
        .groupBy(*BATCH_KEY)
        .agg(F.collect_set("order_position").alias("positions"))
    )


def erase_batches(batches: DataFrame, erasure_positions: DataFrame) -> DataFrame:
    """Return all batches, with the redacted XML in ``erased_text`` for those that need erasure."""
    joined = limit_arrow_batch_size(lookup(batches, erasure_positions, BATCH_KEY))
    return joined.withColumn("erased_text", redact_customers("xml_text", "positions"))


def count_pii_values(
    contacts: DataFrame, shipments: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count PII values per ``store`` and ``record_id``. Unparseable batches get a null count."""
    zero = F.lit(0).cast("long")
    batch_pii_count = F.aggregate(
        "customers.personal_values", zero, lambda acc, x: acc + x
    )
    address_pii_count = _count_non_empty(
        F.col("to_address")[name] for name in ADDRESS_PII_FIELDS
    )
    counts_by_store = {
        "contacts": contacts.select(
            "order_id", _count_non_empty(map(F.col, CONTACT_PII_COLUMNS))
        ),
        "shipments": shipments.select(
            F.col("shipment_id").cast("string"), address_pii_count
        ).distinct(),
        "batches": with_customers(batches).select("file_name", batch_pii_count),
    }
    labelled_counts = [
        counts.select(F.lit(store), "*") for store, counts in counts_by_store.items()
    ]
    return reduce(DataFrame.union, labelled_counts).toDF(
        "store", "record_id", "personal_values"
    )


def _count_non_empty(values: Iterable[Column]) -> Column:
    return sum((value != "").eqNullSafe(True).cast("long") for value in values)
