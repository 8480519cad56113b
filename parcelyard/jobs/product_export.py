"""Export the catalogue as the warehouse's product feed and as a wide table."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from parcelyard import rules
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import catalogue, product_feed
from parcelyard.sources.csv_files import read_csv, write_csv
from parcelyard.sources.scratch import scratch_scope


@scratch_scope()
def export_product_feed(
    workspace: Workspace,
    run_id: str | None = None,
    as_of: datetime = rules.FEED_AS_OF,
    house_brand: str = rules.HOUSE_BRAND,
    net_factor: Decimal = rules.NET_FACTOR,
) -> DataFrame:
    """Write the feed as CSV to ``product_feed``, then read it back and return it.

    The previous version remains current until the new one is fully written.
    """
    shop = workspace.shop()
    products = catalogue.assemble_catalogue(shop.entry_fields, shop.lookup_entries)
    items = catalogue.build_sellable_items(products, shop.product_variants)
    feed = product_feed.product_feed(items, as_of, house_brand, net_factor)
    write = partial(write_csv, feed, headings=product_feed.HEADINGS)
    version = workspace.output("product_feed").publish(run_id or new_run_id(), write)
    return read_csv(workspace.spark, version.path, feed.schema)


def write_products(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Overwrite the ``products`` table with one typed row per catalogue product."""
    shop = workspace.shop()
    products = catalogue.assemble_catalogue(shop.entry_fields, shop.lookup_entries)
    return workspace.output("products").save(run_id or new_run_id(), products)
