"""A single access point to the shop's tables for jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.sources import schemas
from parcelyard.sources.tables import scan_checked_table, scan_table, stream_table


class _TableDescriptor:
    """Declares a ``Shop`` table and loads it on attribute access."""

    def __init__(self, schema: str):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, shop: Shop | None, owner: type) -> DataFrame | _TableDescriptor:
        if shop is None:
            return self
        if self.name in shop.given:
            return shop.given[self.name]
        return scan_table(shop.spark, shop.path_of(self.name), self.schema)


class Shop:
    """The tables in ``<folder>/<name>.parquet``, any of which can be overridden with a DataFrame.

    Use an override to read from a CSV folder or a live database instead of a stored table::

        Shop(spark, folder, tracking_feed=read_csv_lines(spark, incoming))
    """

    order_lines = _TableDescriptor(schemas.ORDER_LINES_SCHEMA)
    order_contacts = _TableDescriptor(schemas.ORDER_CONTACTS_SCHEMA)
    entry_fields = _TableDescriptor(schemas.ENTRY_FIELDS_SCHEMA)
    product_variants = _TableDescriptor(schemas.PRODUCT_VARIANTS_SCHEMA)
    lookup_entries = _TableDescriptor(schemas.LOOKUP_ENTRIES_SCHEMA)
    shipping_countries = _TableDescriptor(schemas.SHIPPING_COUNTRIES_SCHEMA)
    shipping_rates = _TableDescriptor(schemas.SHIPPING_RATES_SCHEMA)
    shipments = _TableDescriptor(schemas.SHIPMENTS_SCHEMA)
    tracking_feed = _TableDescriptor(schemas.FEED_LINES_SCHEMA)
    stock_feed = _TableDescriptor(schemas.FEED_LINES_SCHEMA)
    sku_changes = _TableDescriptor(schemas.FEED_LINES_SCHEMA)
    order_batches = _TableDescriptor(schemas.ORDER_BATCHES_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        for name in overrides:
            self.schema_of(name)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.given = overrides

    @classmethod
    def of(cls, spark: SparkSession, source: ShopSource) -> Shop:
        """Create a shop from a folder path, or return an existing shop unchanged."""
        return source if isinstance(source, Shop) else cls(spark, source)

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all tables."""
        return [
            name
            for name, member in vars(Shop).items()
            if isinstance(member, _TableDescriptor)
        ]

    @classmethod
    def schema_of(cls, name: str) -> str:
        """Return the declared schema of a table."""
        if name not in cls.table_names():
            raise ValueError(f"the shop has no table named {name!r}")
        return getattr(cls, name).schema

    def path_of(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def replacing(self, **overrides: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables overridden."""
        return Shop(self.spark, self.folder, **{**self.given, **overrides})

    def checked(self, name: str) -> DataFrame:
        """Read a stored table, validating that it has every declared column and type."""
        return scan_checked_table(self.spark, self.path_of(name), self.schema_of(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a stored table as a Parquet file stream."""
        return stream_table(
            self.spark, self.path_of(name), self.schema_of(name), files_per_batch
        )


# The input to a query: a path to the shop's tables, or a Shop such as one from a workspace.
ShopSource = str | Shop
