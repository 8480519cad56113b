"""Warehouse file exchange queries: outbound order batches and inbound tracking feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.times import truncate_to_day
from parcelyard.jobs import (
    daily_cycle,
    erasure,
    ledger,
    loads,
    order_export,
    outbox,
    reports,
    warehouse_updates,
)
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators import batches, feeds, flags, tracking
from parcelyard.operators.erasure import count_pii_values
from parcelyard.sources import batch_files
from parcelyard.sources.scratch import materialize
from parcelyard.sources.shop import ShopSource, Shop


def read_order_batches(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Load the ledger that maps exported orders to their batch files."""
    return loads.load_batch_ledger(Workspace.scratch(spark, data))


def undelivered_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return each order and its batch file, for files missing from the warehouse listing."""
    return batches.undelivered_orders(Shop.of(spark, data).order_batches)


def delivered_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Return each order and its batch file, for files present in the warehouse listing."""
    return batches.delivered_orders(Shop.of(spark, data).order_batches)


def order_delivery_status(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Classify each exported order as delivered to the warehouse never, once or repeatedly."""
    shop = Shop.of(spark, data)
    return batches.compute_delivery_status(shop.order_batches, shop.order_lines)


def exported_order_drift(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Detect changes made to orders after they were delivered to the warehouse."""
    shop = Shop.of(spark, data)
    return batches.detect_order_drift(
        shop.order_batches, shop.order_lines, shop.entry_fields, shop.product_variants
    )


def _create_workspace_with_outbox(spark: SparkSession, data: ShopSource) -> Workspace:
    workspace = Workspace.scratch(spark, data)
    batch_files.restore_folders(workspace.source.order_batches, workspace.folders)
    return workspace


def resume_outbox_delivery(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Deliver the batches remaining in the outbox and return the outcome of each."""
    workspace = _create_workspace_with_outbox(spark, data)
    outcomes_df = outbox.deliver_outbox(workspace)
    file_names_df = (
        workspace.source.order_batches.filter(F.col("folder") == "outbox")
        .select(
            "file_name", batch_files.sanitize_file_name("file_name").alias("on_disk")
        )
        .distinct()
    )
    return file_names_df.join(
        outcomes_df.withColumnRenamed("file_name", "on_disk"), "on_disk"
    ).drop("on_disk")


def read_tracking_feed(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Load all tracking records into a single typed table."""
    return loads.load_tracking(Workspace.scratch(spark, data)).drop("received_at")


def daily_tracking_feed(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Summarize the orders in the most recent day's tracking files."""
    shop = Shop.of(spark, data)
    latest_day = truncate_to_day(feeds.latest_received_at(shop.tracking_feed))
    return tracking.summarize_daily_dispatches(
        shop.tracking_feed, shop.order_lines, latest_day
    )


def missed_tracking_days(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Report whether each day's tracking file was on time, late or missing."""
    return tracking.build_tracking_calendar(Shop.of(spark, data).tracking_feed)


def unmatched_tracking_references(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Find tracking references that match no order and suggest the most likely match."""
    shop = Shop.of(spark, data)
    tracking_df = tracking.read_tracking_feed(shop.tracking_feed)
    return tracking.find_unmatched_references(tracking_df, shop.order_lines)


def mark_dispatched_orders(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Apply the tracking files and return each order line's flags with a change indicator."""
    workspace = Workspace.scratch(spark, data)
    changed_df = warehouse_updates.mark_dispatched_orders(workspace)
    return (
        workspace.order_lines()
        .join(
            changed_df.select("line_id", F.lit(True).alias("changed")),
            "line_id",
            "left",
        )
        .select(
            *flags.LINE_KEY,
            *flags.FLAG_COLUMNS,
            F.col("changed").isNotNull().alias("changed"),
        )
    )


def feed_file_quality(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Report the missing headers and valid row count of each inbound CSV file."""
    return loads.check_feed_files(Workspace.scratch(spark, data))


def daily_fulfilment_cycle(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Run the daily jobs in sequence and return the counts from the run log."""
    return daily_cycle.run_daily_cycle(_create_workspace_with_outbox(spark, data))


def order_status_report(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Run the outbox, export and tracking jobs, then return the status of every order."""
    workspace = _create_workspace_with_outbox(spark, data)
    outbox.deliver_outbox(workspace)
    order_export.send_orders(workspace)
    warehouse_updates.mark_dispatched_orders(workspace)
    ledger.update_batch_ledger(workspace)
    return reports.order_status(workspace)


def erase_expired_customer_data(spark: SparkSession, data: ShopSource) -> DataFrame:
    """Erase PII for completed orders past retention and count PII values before and after."""
    workspace = Workspace.scratch(spark, data)
    source = workspace.source
    archive_folders = workspace.folders.labelled(spark, "sent")
    batch_files.restore_folders(
        source.order_batches, workspace.folders, list(archive_folders)
    )

    def count_pii(tables: Shop | erasure.ErasureResult, output_col: str) -> DataFrame:
        batch_xml_df = erasure.read_batch_xml(workspace, archive_folders)
        counts_df = count_pii_values(
            tables.order_contacts, tables.shipments, batch_xml_df
        )
        return counts_df.withColumnRenamed("personal_values", output_col)

    before_df = materialize(count_pii(source, "values_before"))
    erasure_result = erasure.erase_expired_customer_data(workspace, rules.ERASE_BEFORE)
    join_keys = {
        "store": F.lit("batches"),
        "record_id": batch_files.sanitize_file_name("file_name"),
    }
    file_names_df = (
        source.order_batches.select("file_name").distinct().withColumns(join_keys)
    )
    return (
        before_df.join(count_pii(erasure_result, "values_after"), list(join_keys))
        .join(file_names_df, list(join_keys), "left")
        .withColumn("record_id", F.coalesce("file_name", "record_id"))
        .drop("file_name")
    )
