"""Streaming job that produces quotes for shipping requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelyard.operators import rates, shipping
from parcelyard.sources.tables import scan_table
from parcelyard.streaming.base import StreamingJob

QUOTES_SCHEMA = """
    shipment_id bigint, requested_at timestamp_ntz, zone_code string, is_rated boolean,
    lowest_tier_key string, lowest_price decimal(18,2)
"""


class ShipmentQuotes(StreamingJob):
    """Append one quote per request, with its lowest rate.

    The state store tracks the ids already quoted to deduplicate retries, and Spark's file sink
    commits each micro-batch exactly once.
    """

    name = "shipment_quotes"
    inputs = ("shipments",)

    @property
    def path(self) -> str:
        """Path of the Parquet output table."""
        return self.workspace.path_of(f"streams/{self.name}/answers")

    def writer(self, shipments_df: DataFrame) -> DataStreamWriter:
        shop = self.workspace.source
        quotes_df = shipping.quote_requests(
            shipping.prepare_shipping_requests(shipments_df, shop.shipping_countries),
            rates.rate_card(shop.shipping_rates, shop.lookup_entries),
        )
        output_df = quotes_df.select(
            "shipment_id",
            "requested_at",
            "zone_code",
            (F.col("option_count") > 0).alias("is_rated"),
            "lowest_tier_key",
            "lowest_price",
        )
        return output_df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return scan_table(self.workspace.spark, self.path, QUOTES_SCHEMA)
