"""Merge changes into stored tables. Readers see the previous version of a table until the merge commits."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.jobs.publish import PullRefused, validate_assets
from shelflife.operators.changes import apply_changes, compare_tables
from shelflife.operators.pulls import get_complete_pull_dates, iter_pulls
from shelflife.operators.reports import agency_scorecard, aggregate_agency_metrics
from shelflife.policy import PRODUCTION, Policy
from shelflife.pull import Pull
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.scratch import scratch_space


def merge_inventory_changes(catalog: Catalog, output: OutputFolder) -> Edition:
    """Apply the catalog's change feed to its inventory and overwrite `asset_inventory` in the output."""
    with output.next_edition() as draft:
        draft.replace(
            "asset_inventory",
            apply_changes(catalog.inventory, catalog.table("inventory_changes")),
        )
    return draft


def initialize_scorecard(
    archive: Catalog, output: OutputFolder, policy: Policy = PRODUCTION
) -> None:
    """Create `scorecard` from the latest valid pull. Do nothing if the table exists or no pull is valid."""
    if "scorecard" in output.current():
        return
    for snapshot_id, as_of in iter_pulls(
        get_complete_pull_dates(archive.manifests), newest_first=True
    ):
        pull = Pull.archived(archive, snapshot_id, as_of, policy)
        with suppress(PullRefused), scratch_space(
            output.spark
        ), output.next_edition() as draft:
            agency_metrics = aggregate_agency_metrics(
                pull.ledger(assets=validate_assets(pull))
            )
            draft.replace(
                "scorecard", agency_scorecard(agency_metrics).drop("snapshot_id")
            )
            return


def upsert_scorecard(scorecard: DataFrame, output: OutputFolder) -> Edition:
    """Sync the stored `scorecard` with the given one by inserting, updating and deleting agencies.

    The merged table has only one row per agency and is rewritten in full so that its path stays stable.
    `scorecard_changes` holds the change log of this merge; earlier logs remain in their own editions.
    """
    with output.next_edition() as draft:
        draft.declare("scorecard", scorecard.schema)
        draft.replace(
            "scorecard_changes",
            compare_tables(draft.read("scorecard"), scorecard, "agency"),
        )
        change_log = draft.read("scorecard_changes")
        draft.replace(
            "scorecard",
            change_log.filter(F.col("change_kind") != "deleted").drop("change_kind"),
        )
    return draft
