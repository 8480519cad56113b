"""Parse order batch XML and reconcile it with the warehouse listing and the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.lines import is_flag_set
from parcelyard.functions.numbers import as_count, as_money, total
from parcelyard.functions.text import empty_if_null, null_if_empty
from parcelyard.functions.times import as_time
from parcelyard.operators.joins import lookup, mark_matches
from parcelyard.operators.line_details import with_line_sku
from parcelyard.operators.orders import filter_lines_by_orders, filter_merchandise_lines
from parcelyard.sources.batch_files import (
    BatchFolders,
    sanitize_file_name,
    read_batch_folders,
)
from parcelyard.sources.named_files import scan_files
from parcelyard.sources.order_xml import BATCH_KEY, parse_batches
from parcelyard.sources.scratch import checkpoint, materialize

# The order fields and product fields needed to build a ledger.
LEDGER_FIELDS = (("order_date", "grand_total_inc"), ("quantity",))

# Maps a file's folder to the folders in which it supersedes stored rows with the same file name.
_SUPERSEDED_FOLDERS = {
    "outbox": ["outbox"],
    "quarantine": ["outbox"],
    "sent": ["outbox", "sent"],
    "remote": ["remote"],
}


def filter_written_batches(batches: DataFrame) -> DataFrame:
    """Return the batch files written by the shop, whether pending or archived."""
    return batches.filter(F.col("folder").isin("outbox", "sent"))


def get_remote_listing(batches: DataFrame) -> DataFrame:
    """Return each ``file_name`` in the warehouse listing, with the time it was first listed."""
    return (
        batches.filter(F.col("folder") == "remote")
        .groupBy("file_name")
        .agg(F.min("written_at").alias("first_listed_at"))
    )


def filter_orders_with_id(parsed: DataFrame) -> DataFrame:
    """Return the parsed orders that have a non-empty id."""
    return parsed.filter(F.col("order_id") != "")


def with_stored_ids(parsed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Resolve the original ``order_id`` of each parsed order, or null if there is none.

    Not every id round-trips through XML: an empty id reads as missing, and control characters are
    dropped. Orders in a manifest are therefore matched by position, and the rest fall back to the
    id in the XML.
    """
    stored_ids = manifests.withColumnRenamed("order_id", "stored_id")
    return (
        parsed.join(stored_ids, ["file_name", "order_position"], "left")
        .withColumn("order_id", F.coalesce("stored_id", null_if_empty("order_id")))
        .drop("stored_id")
    )


def refresh_batches(stored: DataFrame, folders: BatchFolders) -> DataFrame:
    """Return a stored ``order_batches`` table with the current folder contents upserted.

    A file on disk replaces the stored row with the same name and folder. An archived or
    quarantined file also removes the matching stored outbox row.
    """
    spark = stored.sparkSession
    listing = scan_files(spark, folders.labelled(spark, *_SUPERSEDED_FOLDERS))
    return _merge_folder_state(
        stored, listing, read_batch_folders(spark, folders)
    ).select(*stored.columns)


def refresh_batch_listing(stored: DataFrame, folders: BatchFolders) -> DataFrame:
    """Return the rows of ``refresh_batches`` with ``size`` and ``stamp`` instead of the XML text.

    Rows for files also have their ``on_disk`` name. Stored rows have neither that nor a size, and
    their stamp is a hash of ``written_at``.
    """
    spark = stored.sparkSession
    listing = scan_files(spark, folders.labelled(spark, *_SUPERSEDED_FOLDERS))
    stored_listing = (
        stored.drop("xml_text").distinct().withColumn("stamp", F.xxhash64("written_at"))
    )
    return _merge_folder_state(
        stored_listing, listing, listing.filter(F.col("folder") != "quarantine")
    )


def _merge_folder_state(
    stored: DataFrame, listing: DataFrame, updates: DataFrame
) -> DataFrame:
    superseded_map = F.create_map(
        *[F.lit(value) for entry in _SUPERSEDED_FOLDERS.items() for value in entry]
    )
    superseded_keys = listing.select(
        F.col("file_name").alias("on_disk"),
        F.explode(superseded_map[F.col("folder")]).alias("folder"),
    )
    with_disk_names = stored.withColumn("on_disk", sanitize_file_name("file_name"))
    unchanged = with_disk_names.join(
        superseded_keys, ["on_disk", "folder"], "left_anti"
    ).drop("on_disk")

    name_mapping = with_disk_names.select("on_disk", "file_name").filter(
        F.col("on_disk") != F.col("file_name")
    )
    updates = (
        updates.withColumnRenamed("file_name", "on_disk")
        .transform(lookup, name_mapping.distinct(), "on_disk")
        .withColumn("file_name", F.coalesce("file_name", "on_disk"))
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)


def get_outbox_orders(batches: DataFrame) -> DataFrame:
    """Return the orders in readable outbox files."""
    return filter_orders_with_id(
        parse_batches(batches.filter(F.col("folder") == "outbox"))
    )


def build_batch_ledger(batches: DataFrame) -> DataFrame:
    """Run ``parse_batches`` on the written files, adding each order's date, total and units."""
    return to_ledger_rows(
        parse_batches(filter_written_batches(batches), *LEDGER_FIELDS)
    )


def to_ledger_rows(parsed: DataFrame) -> DataFrame:
    """Cast orders parsed with ``LEDGER_FIELDS`` to the ledger's types and sum their units."""
    units = F.aggregate(
        "products.quantity",
        F.lit(0).cast("bigint"),
        lambda acc, quantity: acc + F.zeroifnull(as_count(quantity)),
    )
    return parsed.select(
        *BATCH_KEY,
        "is_readable",
        "order_position",
        "order_id",
        as_time("order_date").alias("order_date"),
        as_money(F.translate("grand_total_inc", ",", "")).alias("grand_total"),
        "product_count",
        units.alias("units"),
    )


def map_orders_to_files(batches: DataFrame) -> DataFrame:
    """Return one row per order and file name, flagging whether the warehouse lists that file."""
    return map_ledger_orders_to_files(
        filter_orders_with_id(parse_batches(filter_written_batches(batches))), batches
    )


def map_ledger_orders_to_files(orders: DataFrame, listing: DataFrame) -> DataFrame:
    """Like ``map_orders_to_files``, but takes ledger orders and a batch listing."""
    order_files = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "file_name")
        .agg(F.min("written_at").alias("written_at"))
    )
    return mark_matches(
        order_files, get_remote_listing(listing), "file_name", "is_delivered"
    )


def undelivered_orders(batches: DataFrame) -> DataFrame:
    """Return the orders in files missing from the warehouse listing."""
    return (
        map_orders_to_files(batches).filter(~F.col("is_delivered")).drop("is_delivered")
    )


def delivered_orders(batches: DataFrame) -> DataFrame:
    """Return the orders in files that the warehouse lists. These must not be sent again."""
    return map_orders_to_files(batches).filter("is_delivered").drop("is_delivered")


def compute_delivery_status(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each exported order's warehouse delivery count and whether it is flagged as sent."""
    delivered_count = F.count_if("is_delivered")
    status = (
        F.when(delivered_count == 0, "undelivered")
        .when(delivered_count == 1, "delivered")
        .otherwise("delivered_repeatedly")
    )
    exported_orders = materialize(
        map_orders_to_files(batches)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("batch_count"),
            delivered_count.alias("delivered_batches"),
            status.alias("status"),
            F.min("written_at").alias("first_written_at"),
        )
    )
    all_sent = F.bool_and(is_flag_set("sent")).alias("flagged_sent")
    sent_flags = (
        filter_lines_by_orders(lines, exported_orders).groupBy("order_id").agg(all_sent)
    )
    return exported_orders.join(sent_flags, "order_id", "left")


def find_lost_orders(
    expected_orders: DataFrame, ledger: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the expected orders that are in no readable delivered or pending batch.

    ``reason`` is ``never_listed`` if readable batches contain the order but none is in the outbox
    or the warehouse listing. It is ``no_batch`` if no readable batch contains the order although
    it was placed at or after the start of the archive.
    """
    pending_orders = ledger.filter(F.col("folder") == "outbox")
    files_by_order = map_ledger_orders_to_files(ledger, listing).groupBy("order_id")
    archive_start = listing.agg(F.min("written_at")).scalar()
    reason = F.when(~F.col("is_listed"), "never_listed").when(
        F.col("is_listed").isNull() & (F.col("placed_at") >= archive_start), "no_batch"
    )
    return (
        expected_orders.join(pending_orders, "order_id", "left_anti")
        .join(
            files_by_order.agg(F.bool_or("is_delivered").alias("is_listed")),
            "order_id",
            "left",
        )
        .select("order_id", reason.alias("reason"))
        .dropna()
    )


def detect_order_drift(
    batches: DataFrame, lines: DataFrame, entry_fields: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return each order's SKUs whose current quantity differs from its latest export."""
    parsed = parse_batches(
        filter_written_batches(batches), product_fields=["reference", "quantity"]
    )
    recency_key = F.struct("written_at", "file_name", "folder", "order_position")
    latest_exports = checkpoint(
        filter_orders_with_id(parsed)
        .groupBy("order_id")
        .agg(F.max_by("products", recency_key).alias("last"))
    )
    exported_lines = latest_exports.select("order_id", F.inline("last")).select(
        "order_id",
        F.col("reference").alias("sku"),
        as_count("quantity").alias("exported"),
    )
    merchandise_lines = filter_lines_by_orders(
        filter_merchandise_lines(lines), latest_exports
    )
    current_lines = with_line_sku(merchandise_lines, entry_fields, variants).select(
        "order_id", empty_if_null("sku").alias("sku"), "quantity"
    )
    return (
        exported_lines.unionByName(current_lines, allowMissingColumns=True)
        .groupBy("order_id", "sku")
        .agg(
            total("exported").alias("exported_quantity"),
            total("quantity").alias("current_quantity"),
        )
        .filter(F.col("exported_quantity") != F.col("current_quantity"))
    )
