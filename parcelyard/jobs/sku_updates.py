"""Jobs that apply bulk SKU changes to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelyard.jobs.intake import Intake
from parcelyard.jobs.workspace import Workspace, new_run_id
from parcelyard.operators import feeds, sku_changes
from parcelyard.sources.scratch import scratch_scope, materialize


@scratch_scope()
def update_skus(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Update variant SKUs and upsert product SKUs, using the latest change received per target.

    The edits and their outcomes are saved first, while the old SKUs are still readable. Both
    tables are then updated in a single publish. Returns every SKU row with its outcome.
    """
    run_id = run_id or new_run_id()
    shop = workspace.shop()
    records_df = Intake(workspace, feeds.SKU_CHANGES_FEED).take(
        run_id, shop.sku_changes
    )
    # Edits never change which rows belong to an option, so the source variants are safe to use.
    variants_df = workspace.source.product_variants
    new_edits_df = sku_changes.sku_edits(
        sku_changes.route_sku_changes(records_df), variants_df
    )
    if workspace.sku_edits.exists():
        # Materialize because merging with existing edits reads the new ones several times.
        new_edits_df = materialize(new_edits_df)
    edits_df = workspace.output("skus/planned").save(
        run_id, workspace.sku_edits.merged_with(new_edits_df)
    )
    old_skus_df = sku_changes.get_stored_skus(shop.product_variants, shop.entry_fields)
    outcomes_df = workspace.output("skus/outcomes").save(
        run_id, sku_changes.compute_update_outcomes(old_skus_df, edits_df)
    )
    workspace.sku_edits.upsert(run_id, edits_df)
    return outcomes_df


@scratch_scope()
def preview_sku_changes(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Write a dry-run result for each line of the change files without updating the catalogue."""
    shop = workspace.shop()
    preview_df = sku_changes.dry_run_changes(
        sku_changes.read_sku_changes(shop.sku_changes),
        sku_changes.get_stored_skus(shop.product_variants, shop.entry_fields),
    )
    return workspace.output("skus/previews").save(run_id or new_run_id(), preview_df)


@scratch_scope()
def write_sku_history(workspace: Workspace, run_id: str | None = None) -> DataFrame:
    """Rebuild the dated SKU history of every changed target, starting from the source SKUs."""
    shop = workspace.source
    history_df = sku_changes.sku_history(
        sku_changes.read_sku_changes(shop.sku_changes),
        sku_changes.get_stored_skus(shop.product_variants, shop.entry_fields),
    )
    return workspace.output("skus/history").save(run_id or new_run_id(), history_df)
