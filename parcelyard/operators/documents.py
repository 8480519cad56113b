"""Build order documents in the warehouse's ``web_order`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.numbers import money_text
from parcelyard.functions.text import (
    is_blank,
    empty_if_null,
    concat_with_space,
    trimmed,
    xml_safe,
)
from parcelyard.functions.times import format_timestamp
from parcelyard.operators.countries import assign_zones, attach_country_names
from parcelyard.operators.line_details import enrich_lines, with_line_details
from parcelyard.operators.orders import filter_merchandise_lines, compute_order_totals
from parcelyard.operators.summaries import unpivot_counts
from parcelyard.sources.schemas import PARTIES, PARTY_FIELDS

Layout = Literal["export", "preview"]

# Placeholder for amounts that the warehouse calculates itself.
UNKNOWN_PLACEHOLDER = "?"


def order_headers(contacts: DataFrame, countries: DataFrame) -> DataFrame:
    """Build order headers with a full name and country name for billing and delivery."""
    columns = ["order_id", "transaction_id", "date_added", "email", "payment_method"]
    for party in PARTIES:
        *address, phone = [f"{party}_{field}" for field in PARTY_FIELDS]
        fullname = concat_with_space(f"{party}_forenames", f"{party}_surname").alias(
            f"{party}_fullname"
        )
        columns += [fullname, *address, f"{party}_country_name", phone]
    country_cols = [f"{party}_country" for party in PARTIES]
    return attach_country_names(contacts, countries, *country_cols).select(*columns)


class OrderDocuments(NamedTuple):
    """Order documents split across two DataFrames, so that no order has to fit in a single row.

    ``heads`` holds the ``order``, ``customer`` and ``payment`` of each order, and ``products``
    holds the ``product`` of each merchandise line. All are structs of strings.
    """

    heads: DataFrame
    products: DataFrame
    layout: Layout


def build_order_documents(
    lines: DataFrame,
    headers: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    layout: Layout = "export",
) -> OrderDocuments:
    """Build the documents for the orders in ``lines``.

    The preview layout is meant for human review and shows unit prices instead of line totals.
    """
    if layout not in get_args(Layout):
        raise ValueError(f"the layout is 'export' or 'preview', not {layout!r}")
    # Totals and headers both have one row per order, so neither is worth broadcasting.
    header_sections = (
        compute_order_totals(lines)
        .join(headers.hint("merge"), "order_id", "left")
        .fillna(" ", [f"{party}_fullname" for party in PARTIES])
        .select("order_id", *_build_header_sections())
    )
    merchandise_lines = enrich_lines(
        filter_merchandise_lines(lines), entry_fields, variants
    )
    return OrderDocuments(
        header_sections,
        merchandise_lines.select("order_id", "line_id", _build_product_section(layout)),
        layout,
    )


def build_xml_fragments(documents: OrderDocuments) -> DataFrame:
    """Build ``xml`` fragments that form each order when sorted by ``section`` and ``line_id``."""
    envelope = F.create_map(
        F.lit(0), _opening_xml(), F.lit(2), _closing_xml(documents.layout)
    )
    envelope_fragments = documents.heads.select(
        "order_id", F.explode(envelope).alias("section", "xml")
    )
    product_fragments = documents.products.select(
        "order_id",
        F.lit(1).alias("section"),
        "line_id",
        _section_to_xml("product").alias("xml"),
    )
    return product_fragments.unionByName(envelope_fragments, allowMissingColumns=True)


def nest_order_lines(documents: OrderDocuments) -> DataFrame:
    """Return one row per order with its XML text and summary columns for spot checks.

    Row size grows with the order, so the export uses ``build_xml_fragments`` instead.
    """
    summary_elements = {
        "product_lines": "line",
        "product_references": "reference",
        "product_prices": "price_inc",
        "attribute_summaries": "attribute_summary",
    }
    summary_cols = [
        F.col("product")[element].alias(name)
        for name, element in summary_elements.items()
    ]
    item = F.struct("line_id", _section_to_xml("product").alias("xml"), *summary_cols)
    xml_text = F.concat(
        _opening_xml(), F.array_join("items.xml", ""), _closing_xml(documents.layout)
    )
    return (
        documents.products.groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(item)).alias("items"),
            F.count("*").alias("product_count"),
        )
        .join(documents.heads, "order_id")
        .select(
            "order_id",
            xml_text.alias("xml_text"),
            "customer.delivery_fullname",
            "order.grand_total_inc",
            "product_count",
            *[
                F.array_join(F.col("items")[name], "|").alias(name)
                for name in summary_elements
            ],
        )
    )


def export_blockers(
    lines: DataFrame,
    contacts: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Return each ``problem`` that would block an order in ``lines`` at the warehouse."""
    product_id = F.col("product_id")
    option_matches_product = F.coalesce(
        F.col("option_product_id") == product_id, F.lit(False)
    )
    line_checks = {
        "no_sku": is_blank("sku")
        & (product_id.isNull() | ~product_id.isin(*rules.PSEUDO_PRODUCTS)),
        "wrong_option": ~is_blank("option_id") & ~option_matches_product,
        "bad_quantity": F.zeroifnull("quantity") < 1,
        "no_amount": F.col("line_amount").isNull(),
        "pre_order": F.col("is_pre_order") == "yes",
    }
    has_header = F.col("has_header").isNotNull()
    street, postcode = (
        trimmed(empty_if_null(f"delivery_{field}"))
        for field in ("address_1", "postcode")
    )
    header_checks = {
        "no_header": ~has_header,
        "no_address": has_header & ((street == "") | (postcode == "")),
        "no_zone": has_header & F.col("zone_code").isNull(),
    }
    merchandise_lines = with_line_details(
        filter_merchandise_lines(lines),
        entry_fields,
        variants,
        ["is_pre_order"],
        ["product_id"],
    )
    headers = assign_zones(contacts, countries, "delivery_country")
    problem_counts = (
        merchandise_lines.groupBy("order_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in line_checks.items()
            ]
        )
        .join(headers.withColumn("has_header", F.lit(True)), "order_id", "left")
        .select(
            "order_id",
            *line_checks,
            *[
                condition.cast("bigint").alias(name)
                for name, condition in header_checks.items()
            ],
        )
    )
    return unpivot_counts(problem_counts, "order_id", "problem", "occurrences")


def _section_to_xml(section: str) -> Column:
    return F.to_xml(section, {"rowTag": section, "indent": ""})


def _opening_xml() -> Column:
    sections = map(_section_to_xml, ("order", "customer", "payment"))
    return F.concat(F.lit("<web_order>"), *sections, F.lit("<products>"))


def _closing_xml(layout: Layout) -> Column:
    preview_tags = [f"<{name}/>" for name in PREVIEW_ELEMENTS if layout == "preview"]
    return F.lit("".join(["</products>", *preview_tags, "</web_order>"]))


def _build_section(name: str, values: Mapping[str, Column | str]) -> Column:
    """Build a struct of string elements. Plain strings are treated as literals."""
    elements = [
        (F.lit(value) if isinstance(value, str) else xml_safe(value)).alias(element)
        for element, value in values.items()
    ]
    return F.struct(*elements).alias(name)


@cache
def _build_header_sections() -> tuple[Column, ...]:
    sections = {
        "order": _order_elements(),
        "customer": _customer_elements(),
        "payment": _payment_elements(),
    }
    return tuple(_build_section(name, values) for name, values in sections.items())


@cache
def _build_product_section(layout: Layout) -> Column:
    return _build_section("product", _product_elements(layout))


# The rest of this module defines the warehouse's record schema, with elements in output order.

PREVIEW_ELEMENTS = ("amazon_order_id", "amazon_fulfillment_method")


def _order_elements() -> dict[str, Column | str]:
    return {
        "order_state": "Payment Received",
        "order_date": format_timestamp("date_added"),
        "dispatch_date": "",
        "product_total_inc": UNKNOWN_PLACEHOLDER,
        "product_total_ex": UNKNOWN_PLACEHOLDER,
        "shipping_total_inc": UNKNOWN_PLACEHOLDER,
        "shipping_total_ex": UNKNOWN_PLACEHOLDER,
        "shipping_vat": UNKNOWN_PLACEHOLDER,
        "grand_total_ex": UNKNOWN_PLACEHOLDER,
        "grand_total_inc": money_text("order_total"),
        "grand_total_vat": UNKNOWN_PLACEHOLDER,
        "discount_ex": UNKNOWN_PLACEHOLDER,
        "discount_inc": UNKNOWN_PLACEHOLDER,
        "discount_vat": UNKNOWN_PLACEHOLDER,
        "order_currency": rules.CURRENCY,
        "order_id": F.col("order_id"),
        "courier_id": "",
        "order_reference": "",
        "order_customer_comments": "",
        "order_notes": "",
        "order_type": "WEB",
        "courier_name": rules.COURIER,
        "inv_priority": "",
        "order_offer_codes_csv": "",
    }


def _party_elements(party: str) -> dict[str, Column | str]:
    header_columns = {
        "title": None,
        "company_name": None,
        "firstname": "forenames",
        "lastname": "surname",
        "fullname": "fullname",
        "address1": "address_1",
        "address2": "address_2",
        "town": "address_3",
        "city": "city",
        "county": "county",
        "country": "country",
        "country_name": "country_name",
        "postcode": "postcode",
        "telephone": "phone",
    }
    return {
        f"{party}_{element}": F.col(f"{party}_{source}") if source else ""
        for element, source in header_columns.items()
    }


def _customer_elements() -> dict[str, Column | str]:
    return {
        "customer_id": F.col("email"),
        "email_address": F.col("email"),
        **_party_elements("billing"),
        "billing_mobile": "",
        "billing_email": F.col("email"),
        **_party_elements("delivery"),
        "email_opt_in": "",
        "post_opt_in": "",
        "heard_about": "",
    }


def _payment_elements() -> dict[str, Column | str]:
    return {
        "payment_amount": money_text("order_total"),
        "payment_type": F.col("payment_method"),
        "card_holder": "",
        "auth_code": "",
        "transaction_reference": F.col("transaction_id"),
        "security_reference": "",
        "cv2_avs": "",
        "notes": "",
    }


def _product_elements(layout: Layout) -> dict[str, Column | str]:
    attributes = concat_with_space("attribute1", "attribute2")
    export_elements = {
        "line": F.col("product_id"),
        "model": "",
        "reference": F.col("sku"),
        "child_product_reference": "",
        "parent_product_reference": "",
        "barcode": F.col("barcode"),
        "title": F.col("title"),
        "summary": "",
        "quantity": F.col("quantity").cast("string"),
        "price_inc": money_text("line_total"),
        "price_ex": "",
        "price_vat": "",
        "tax_rate": "20.000",
        "manufacturer_name": "",
        "attribute_summary": F.when(~is_blank("attribute1"), attributes),
        "personalisation": "",
        "weight": "",
    }
    if layout == "export":
        return export_elements
    unit_price = money_text("unit_price")
    return {
        **export_elements,
        "line": "",
        "price_inc": unit_price,
        "attribute_summary": attributes,
    }
