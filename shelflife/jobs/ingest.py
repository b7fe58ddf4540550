"""Ingest a raw pull into typed tables and quarantine the records that cannot be parsed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.jobs.publish import publish
from shelflife.operators import exports
from shelflife.policy import PRODUCTION, Policy
from shelflife.pull import Pull
from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.scratch import materialize, scratch_space


def ingest_inventory(export: DataFrame, output: OutputFolder) -> Edition:
    """Overwrite `inventory_records` with the accepted raw records and `quarantine` with the rejected ones.

    This reverts any earlier `replay_quarantine`, so the replay log is truncated.
    """
    with scratch_space(output.spark), output.next_edition() as draft:
        if "replayed_records" in draft:
            draft.replace(
                "replayed_records", draft.read("replayed_records").filter(F.lit(False))
            )
        records = materialize(exports.parse_records(export))
        draft.replace_all(
            {
                "inventory_records": exports.accepted_records(records),
                "quarantine": exports.rejected_records(records),
            }
        )
    return draft


def replay_quarantine(inventory: DataFrame, output: OutputFolder) -> Edition:
    """Move repairable records from the stored `quarantine` table to `inventory_records`.

    Both tables are updated in one edition, so a record is always in exactly one of them. `replayed_records` logs the
    id and original rejection reason of each moved record. Nothing is written if no record can be repaired.

    Args:
        inventory: Lookup table used to fill in a missing uid by url.
    """
    output.serve()
    edition = output.current()
    with scratch_space(output.spark):
        quarantine = edition.read("quarantine")
        repaired = materialize(exports.repair_rejected_records(quarantine, inventory))
        if repaired.isEmpty():
            return edition
        with output.next_edition() as draft:
            draft.append(
                "replayed_records",
                quarantine.join(repaired, "record_id", "semi").select(
                    "record_id", "reason"
                ),
            )
            accepted = draft.read("inventory_records").unionByName(repaired)
            draft.replace_all(
                {
                    "inventory_records": accepted,
                    "quarantine": quarantine.join(repaired, "record_id", "anti"),
                }
            )
    return draft


def ingest_tracker(pages: DataFrame, output: OutputFolder) -> Edition:
    """Overwrite `release_tracker` with the entries from usable pages and `missing_pages` with the remaining pages."""
    with scratch_space(output.spark), output.next_edition() as draft:
        draft.replace_all(_build_tracker_tables(pages))
    return draft


def _build_tracker_tables(pages: DataFrame) -> dict[str, DataFrame]:
    fetches = materialize(exports.select_best_fetches(pages))
    return {
        "release_tracker": exports.extract_tracker_entries(fetches),
        "missing_pages": exports.missing_pages(fetches),
    }


def _build_inventory_tables(export: DataFrame) -> dict[str, DataFrame]:
    records = materialize(exports.parse_records(export))
    return {
        "asset_inventory": exports.get_latest_records(
            exports.accepted_records(records)
        ),
        "quarantine": exports.rejected_records(records),
    }


def ingest_pull(raw_catalog: Catalog, output: OutputFolder) -> Edition:
    """Load both raw sources, deduplicated to one row per asset. The output folder can then be read as a `Catalog`."""
    with scratch_space(output.spark), output.next_edition() as draft:
        load_jobs = (
            lambda: draft.replace_all(
                _build_inventory_tables(raw_catalog.table("inventory_export"))
            ),
            lambda: draft.replace_all(
                _build_tracker_tables(raw_catalog.table("tracker_pages"))
            ),
        )
        run_concurrently(output.spark, load_jobs)
    return draft


def ingest_and_publish(
    raw_catalog: Catalog,
    output: OutputFolder,
    as_of: date,
    file_format: str = "parquet",
    policy: Policy = PRODUCTION,
) -> Edition:
    """Load a raw pull into `<output>/loaded`, and publish its reports to `<output>/<policy name>`.

    Rejected records and missing pages do not fail the run.

    Raises:
        PullRefused: The loaded rows have a blocking date error. They are kept for inspection, but no
            report is written.
    """
    loaded = ingest_pull(raw_catalog, output.child("loaded"))
    pull = Pull(
        loaded.read("asset_inventory"),
        loaded.read("release_tracker"),
        raw_catalog.rules,
        as_of,
        policy,
    )
    return publish(pull, output.child(policy.name), file_format)
