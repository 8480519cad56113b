"""Quote shipment requests from a table or from JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import rates, shipping
from parcelyard.sources.json_requests import MESSAGE_SCHEMA, parse_requests
from parcelyard.sources.scratch import keeps_only_result, materialize
from parcelyard.sources.tables import scan_checked_table
from parcelyard.sources.versions import KeyedTable


def quote_shipments(
    workspace: Workspace,
    run_id: str | None = None,
    shipments: DataFrame | None = None,
    card: DataFrame | None = None,
) -> DataFrame:
    """Write a quote for every request to ``quotes``, and return the quotes.

    The requests and rate card default to the shop's; pass a different ``card`` for another carrier.
    Output is partitioned into ``outcome=rated`` and, where no rate matches, ``outcome=unrated``.
    """
    shop = workspace.source
    if shipments is None:
        shipments = shop.shipments
    if card is None:
        card = rates.rate_card(shop.shipping_rates, shop.lookup_entries)
    outcome = F.when(F.col("error_message").isNull(), "rated").otherwise("unrated")
    requests = shipping.prepare_shipping_requests(shipments, shop.shipping_countries)
    quotes = shipping.quote_requests(requests, card).withColumn("outcome", outcome)
    return workspace.output("quotes").save(
        run_id or new_run_id(), quotes, partition_by="outcome"
    )


def rejected_requests(workspace: Workspace) -> KeyedTable:
    """Return the quarantine table of deduplicated invalid messages, each with its ``reason``."""
    schema = f"{MESSAGE_SCHEMA}, reason string"
    return workspace.table("quarantine/requests", schema, ("shipment_id", "body"))


@keeps_only_result
def quote_json_requests(
    workspace: Workspace,
    messages: DataFrame | str,
    run_id: str | None = None,
    card: DataFrame | None = None,
) -> DataFrame:
    """Quote JSON requests with ``quote_shipments``, and quarantine invalid ones.

    ``messages`` is a DataFrame or Parquet path with ``shipment_id`` and ``body`` columns. Retries
    are deduplicated by ``shipment_id``, preferring a valid message. Returns one response per
    request, with a ``status`` of ``quoted``, ``unrated``, ``bad_weight`` or ``malformed``.
    """
    run_id = run_id or new_run_id()
    reason = F.col("reason")
    if isinstance(messages, str):
        messages = scan_checked_table(workspace.spark, messages, MESSAGE_SCHEMA)
    parsed = parse_requests(messages).withColumns(
        {"lot": F.xxhash64("body"), "body": F.when(reason.isNotNull(), F.col("body"))}
    )
    parsed = materialize(parsed)
    rejected = parsed.select("shipment_id", "body", "reason").filter(reason.isNotNull())
    rejected_requests(workspace).upsert(run_id, rejected.distinct())

    preferred_row = F.min_by(
        F.struct(*parsed.drop("body").columns), F.struct("reason", "lot")
    )
    requests = materialize(
        parsed.groupBy("shipment_id").agg(preferred_row.alias("best")).select("best.*")
    )
    valid_requests = requests.filter(reason.isNull())
    quotes = quote_shipments(workspace, run_id, valid_requests, card)
    responses = quotes.join(valid_requests, "shipment_id").select(
        "shipment_id",
        F.when(F.col("outcome") == "rated", "quoted")
        .otherwise("unrated")
        .alias("status"),
        F.col("to_address.full_name").alias("recipient"),
        "ship_options.invoice_number",
        "parcel.weight",
        "zone_code",
        "option_count",
        "lowest_tier_key",
        "lowest_price",
        "chosen_price",
    )
    error_responses = requests.select("shipment_id", reason.alias("status")).dropna(
        subset="status"
    )
    return responses.unionByName(error_responses, allowMissingColumns=True)
