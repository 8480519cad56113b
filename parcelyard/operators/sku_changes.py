"""Bulk SKU changes: routing, applying them to the catalogue, and reporting on their impact.

A change targets either a ``variant``, meaning all rows with a given option id, or a ``product``.
Changes to unknown variants are ignored, while product SKU rows are upserted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.text import is_blank, empty_if_null, trimmed
from parcelyard.operators import feeds
from parcelyard.operators.catalogue import field_id, is_field
from parcelyard.operators.components import connected_groups
from parcelyard.operators.joins import lookup
from parcelyard.operators.ordering import (
    with_window_measures,
    last_before,
    next_value,
    count_before,
)
from parcelyard.sources.scratch import checkpoint

TARGET_KEY = ("target", "target_id")


def _is_product_target() -> Column:
    return F.col("target") == "product"


def route_sku_changes(records: DataFrame) -> DataFrame:
    """Derive the ``target`` and the trimmed ``target_id`` and ``new_sku`` of each record.

    A record targets a variant if its ``option_id`` is non-empty, even if it is only whitespace.
    """
    has_option_id = empty_if_null("option_id") != ""
    target_id = F.when(has_option_id, F.col("option_id")).otherwise(
        empty_if_null("product_id")
    )
    return records.select(
        "file_name",
        "line_no",
        "received_at",
        F.when(has_option_id, "variant").otherwise("product").alias("target"),
        trimmed(target_id).alias("target_id"),
        trimmed(empty_if_null("sku")).alias("new_sku"),
    )


def read_sku_changes(feed_lines: DataFrame) -> DataFrame:
    """Parse and route the SKU change feed. Records with blank fields are kept."""
    return route_sku_changes(feeds.records(feed_lines, feeds.SKU_CHANGES_FEED))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each target."""
    return changes.groupBy(*TARGET_KEY).agg(
        *feeds.latest_by_arrival("new_sku", *feeds.ARRIVAL_ORDER_COLUMNS)
    )


def get_stored_skus(variants: DataFrame, entry_fields: DataFrame) -> DataFrame:
    """Return all stored variant and product SKUs, keyed by change target.

    ``stored_id`` identifies the row itself: a variant's row id, or a product's entry id.
    """
    variant_skus = variants.select(
        F.lit("variant").alias("target"),
        F.col("option_id").alias("target_id"),
        F.col("row_id").cast("string").alias("stored_id"),
        "row_id",
        "sku",
    )
    product_skus = entry_fields.filter(is_field("sku")).select(
        F.lit("product").alias("target"),
        F.col("entry_id").alias("target_id"),
        F.col("entry_id").alias("stored_id"),
        F.col("field_value").alias("sku"),
        "handle",
    )
    return variant_skus.unionByName(product_skus, allowMissingColumns=True)


def sku_edits(changes: DataFrame, variants: DataFrame) -> DataFrame:
    """Resolve routed changes to the ``sku`` and ``handle`` to write for each ``stored_id``."""
    latest_changes = checkpoint(get_latest_changes(changes))
    variant_rows = variants.select(
        F.col("option_id").alias("target_id"),
        F.col("row_id").cast("string").alias("stored_id"),
    )
    variant_edits = lookup(
        variant_rows, latest_changes.filter(~_is_product_target()), "target_id", "inner"
    )
    product_edits = latest_changes.filter(_is_product_target()).withColumn(
        "stored_id", F.col("target_id")
    )
    return variant_edits.unionByName(product_edits).select(
        "target",
        "stored_id",
        F.col("new_sku").alias("sku"),
        F.when(_is_product_target(), F.lower("new_sku")).alias("handle"),
        *feeds.ARRIVAL_ORDER_COLUMNS,
    )


def update_variant_skus(variants: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply SKU edits to the variants table. No rows are inserted."""
    updates = edits.filter(~_is_product_target()).select(
        F.col("stored_id").try_cast("bigint").alias("row_id"),
        F.col("sku").alias("new_sku"),
    )
    return (
        variants.join(updates, "row_id", "left")
        .withColumn("sku", F.coalesce("new_sku", "sku"))
        .select(*variants.columns)
    )


def upsert_product_skus(entry_fields: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert product SKU rows into the entry fields table, leaving other rows unchanged."""
    updates = edits.filter(_is_product_target()).select(
        F.col("stored_id").alias("entry_id"),
        F.lit(field_id("sku")).alias("field_id"),
        F.col("sku").alias("field_value"),
        "handle",
    )
    unchanged = entry_fields.filter(is_field("sku")).join(
        updates, "entry_id", "left_anti"
    )
    return (
        entry_fields.filter(~is_field("sku"))
        .unionByName(unchanged)
        .unionByName(updates)
    )


def compute_update_outcomes(stored_skus: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every SKU row after the edits, with its ``old_sku`` and an ``outcome``."""
    updates = edits.select(
        "target",
        "stored_id",
        F.col("sku").alias("new_sku"),
        F.col("handle").alias("new_handle"),
    )
    sku = F.coalesce("new_sku", "sku")
    outcome = (
        F.when(F.col("was_stored").isNull(), "inserted")
        .when(sku.eqNullSafe(F.col("sku")), "unchanged")
        .otherwise("updated")
    )
    return (
        stored_skus.withColumn("was_stored", F.lit(True))
        .join(updates, ["target", "stored_id"], "full")
        .select(
            "target",
            F.col("stored_id").alias("target_id"),
            F.col("sku").alias("old_sku"),
            sku.alias("sku"),
            F.coalesce("new_handle", "handle").alias("handle"),
            outcome.alias("outcome"),
        )
    )


def preview_update(
    feed_lines: DataFrame, variants: DataFrame, entry_fields: DataFrame
) -> DataFrame:
    """Compute the outcomes of the change files without applying them."""
    edits = sku_edits(read_sku_changes(feed_lines), variants)
    return compute_update_outcomes(get_stored_skus(variants, entry_fields), edits)


def dry_run_changes(changes: DataFrame, stored_skus: DataFrame) -> DataFrame:
    """Report the expected outcome of each change and the number of stored rows it matches."""
    has_single_sku = (F.count("sku") == F.count("*")) & (F.min("sku") == F.max("sku"))
    stored_summary = stored_skus.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("rows"),
        F.when(has_single_sku, F.min("sku")).alias("held_sku"),
    )
    targets = (
        changes.groupBy(*TARGET_KEY)
        .agg(F.max(feeds.arrival_order()).alias("last"))
        .join(stored_summary, list(TARGET_KEY), "left")
    )
    outcome = (
        F.when(feeds.arrival_order() < F.col("last"), "superseded")
        .when(
            F.col("rows").isNull(),
            F.when(_is_product_target(), "insert").otherwise("no_match"),
        )
        .when(F.col("held_sku") == F.col("new_sku"), "unchanged")
        .otherwise("update")
    )
    return lookup(changes, targets, TARGET_KEY).select(
        "file_name",
        "line_no",
        *TARGET_KEY,
        "new_sku",
        outcome.alias("outcome"),
        F.zeroifnull("rows").alias("matched_rows"),
    )


def sku_history(changes: DataFrame, stored_skus: DataFrame) -> DataFrame:
    """Build each changed target's SKU history as versions with validity ranges (SCD Type 2)."""
    current_skus = stored_skus.groupBy(*TARGET_KEY).agg(
        F.max_by("sku", F.zeroifnull("row_id")).alias("sku")
    )
    targets = checkpoint(
        changes.select(*TARGET_KEY)
        .distinct()
        .join(
            current_skus.withColumn("is_stored", F.lit(True)), list(TARGET_KEY), "left"
        )
        .filter(_is_product_target() | F.col("is_stored"))
        .drop("is_stored")
    )
    events = (
        lookup(changes, targets, TARGET_KEY, "left_semi")
        .withColumnRenamed("new_sku", "sku")
        .unionByName(targets.filter(F.col("sku").isNotNull()), allowMissingColumns=True)
    )
    # The stored SKU has a null arrival time, so it sorts first.
    order_by = feeds.ARRIVAL_ORDER_COLUMNS
    versions = with_window_measures(
        events, TARGET_KEY, order_by, before=last_before("sku")
    ).filter(~F.col("sku").eqNullSafe(F.col("before")))
    return with_window_measures(
        versions,
        TARGET_KEY,
        order_by,
        earlier=count_before(),
        valid_to=next_value("received_at"),
    ).select(
        *TARGET_KEY,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "sku",
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )


def assess_change_impact(outcomes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each changed row, count collisions on its new SKU and stock orphaned under the old."""
    outcomes = checkpoint(outcomes)
    sku_usage = checkpoint(
        outcomes.filter(~is_blank("sku"))
        .groupBy("sku")
        .agg(F.count("*").alias("holders"))
        .join(
            snapshot.select("sku", "warehouse_stock", F.lit(True).alias("listed")),
            "sku",
            "full",
        )
    )
    orphaned = sku_usage.filter(F.col("holders").isNull()).select(
        F.col("sku").alias("old_sku"), F.col("warehouse_stock").alias("stranded")
    )
    changed = outcomes.filter(F.col("outcome") != "unchanged")
    return lookup(lookup(changed, sku_usage, "sku"), orphaned, "old_sku").select(
        *TARGET_KEY,
        "old_sku",
        "sku",
        F.zeroifnull(F.col("holders") - 1).alias("other_holders"),
        F.col("listed").isNotNull().alias("known_to_warehouse"),
        F.zeroifnull("stranded").alias("stranded_stock"),
    )


def find_relabel_groups(outcomes: DataFrame) -> DataFrame:
    """Group SKUs linked by renames into connected components that must be relabelled together."""
    rename_edges = checkpoint(
        outcomes.filter(
            (F.col("outcome") == "updated") & ~is_blank("old_sku") & ~is_blank("sku")
        )
        .select(F.col("old_sku").alias("a"), F.col("sku").alias("b"))
        .distinct()
    )
    sku_nodes = checkpoint(
        rename_edges.select(F.posexplode(F.array("a", "b")).alias("side", "node"))
        .groupBy("node")
        .agg(
            F.count_if(F.col("side") == 0).alias("renamed_from"),
            (F.min("side") != F.max("side")).alias("is_reused"),
        )
        .join(connected_groups(rename_edges), "node")
    )
    groups = sku_nodes.groupBy("group").agg(
        F.min("node").alias("group_sku"),
        F.count("*").alias("group_size"),
        F.sum("renamed_from").alias("group_renames"),
    )
    return lookup(sku_nodes, groups, "group").select(
        F.col("node").alias("sku"),
        "group_sku",
        "group_size",
        "group_renames",
        "is_reused",
    )
