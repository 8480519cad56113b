"""Parse JSON shipping quote requests.

Producers use inconsistent types: a weight may be a string, a postcode or invoice number may be
numeric, and an empty object may be an empty array. Every value is therefore first read as a string
or variant. Fields may appear in any order, and unknown, missing or mistyped fields are tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.numbers import MEASURE_TYPE, as_number
from parcelyard.functions.times import TIMESTAMP_TYPE

# The ID is kept outside the body so that malformed messages can still be identified.
MESSAGE_SCHEMA = "shipment_id bigint, body string"

REQUEST_SCHEMA = """
    requested_at string,
    to_address struct<
        name: string, street1: string, street2: string, city: string, zip: string,
        country: string, phone: string
    >,
    from_address struct<
        company: string, street1: string, street2: string, city: string, country: string,
        zip: string, phone: string
    >,
    parcel struct<weight: variant>,
    options struct<invoice_number: string>,
    free_shipping string,
    chosen_tier string
"""

# Spark's parser accepts non-standard JSON by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a ``shipments`` row with its ``body`` and any rejection ``reason``.

    The reason is ``malformed`` if the body is not exactly one complete JSON object, or
    ``bad_weight`` if a weight (in grams) is present but is neither a number nor a numeric string.
    """
    request = F.col("request")
    raw_weight = F.col("request.parcel.weight")
    weight_type = F.schema_of_variant(raw_weight)
    weight = F.when(weight_type == "STRING", as_number(raw_weight.cast("string"))).when(
        weight_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), raw_weight.try_cast(MEASURE_TYPE)
    )
    reason = F.when(~_is_single_json_object(F.col("body")), "malformed").when(
        (weight_type != "VOID") & weight.isNull(), "bad_weight"
    )
    recipient = request["to_address"].withField(
        "full_name", request["to_address"]["name"]
    )
    # Wrap from_json in a generator so each body is parsed once rather than once per field.
    parsed = F.explode(
        F.array(F.from_json("body", REQUEST_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    return messages_df.select("shipment_id", "body", parsed.alias("request")).select(
        "shipment_id",
        request["requested_at"].try_cast(TIMESTAMP_TYPE).alias("requested_at"),
        recipient.dropFields("name").alias("to_address"),
        "request.from_address",
        F.struct(weight.alias("weight")).alias("parcel"),
        request["options"].alias("ship_options"),
        request["free_shipping"].try_cast("boolean").alias("free_shipping"),
        "request.chosen_tier",
        "body",
        reason.alias("reason"),
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object with no trailing content.

    Spark's parsers stop after the first value, so the text is parsed inside both an object and an
    array. No trailing content can both close the array immediately and be valid in the object.
    """
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    wrapped_object = F.from_json(
        F.concat(F.lit('{"":'), text, F.lit("}")), "broken string", options
    )
    value_count = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return (
        text.rlike(r"\A\s*\{") & wrapped_object["broken"].isNull() & (value_count == 1)
    ).eqNullSafe(True)
