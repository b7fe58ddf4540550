"""Queries over archived pulls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import Catalog, Pull
from shelflife.jobs import archive, merge
from shelflife.jobs import history as stored
from shelflife.operators import history, validation
from shelflife.operators.profiling import profile_columns
from shelflife.operators.pulls import get_complete_pulls, build_pull_sequence
from shelflife.operators.releases import get_earliest_releases
from shelflife.operators.reports import agency_scorecard, overall_summary
from shelflife.plans import REPORT_DAY, resolve_output_folder
from shelflife.pull import validate_pulls


def archive_current_pull(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the earlier pulls and then the current one, and return a summary of the archive."""
    output = resolve_output_folder(spark, output_dir)
    archive.archive_pull(Catalog(spark, data_dir), output, as_of)
    return archive.summarize_archive(Catalog(spark, output.root))


def thin_pull_archive(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the pulls, apply the retention policy, and return the number of rows removed per pull.

    Only recent pulls and the last valid pull of each month are retained.
    """
    output = resolve_output_folder(spark, output_dir)
    archive.import_snapshots(Catalog(spark, data_dir), output)
    outcomes, _ = archive.thin_archive(output, as_of)
    outcomes_with_counts = outcomes.join(
        archive.count_snapshot_rows(Catalog(spark, output.root)), "snapshot_id", "left"
    ).fillna(0)
    n_removed = F.col("n_rows") - F.col("n_inventory_rows") - F.col("n_tracker_rows")
    return outcomes_with_counts.withColumn("n_removed", n_removed).drop("n_rows")


def date_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the archive's unparseable dates, flagging those that cause a pull to fail validation."""
    return stored.write_date_rejects(
        Catalog(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).read("date_rejects")


def snapshot_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, blocking date errors and validation status of each pull with a manifest."""
    catalog = Catalog(spark, data_dir)
    return validation.validate_snapshots(
        catalog.manifests, catalog.inventory_snapshots, catalog.tracker_snapshots
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and approximate distinct counts for each inventory column in each pull."""
    return profile_columns(
        Catalog(spark, data_dir).inventory_snapshots, by="snapshot_id"
    )


def backfill_scorecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill scorecards for all valid pulls and return them with the deltas between consecutive pulls."""
    edition = stored.backfill_scorecards(
        Catalog(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return stored.read_scorecard_history(edition)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall summary for each valid pull. Its ratios cannot be derived from the agency scorecards."""
    catalog = Catalog(spark, data_dir)
    valid_pulls = build_pull_sequence(
        validate_pulls(catalog, get_complete_pulls(catalog.manifests)).filter("is_good")
    )
    return overall_summary(Pull.side_by_side(catalog, valid_pulls).tallies())


def upsert_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the current scorecard into the last valid pull's stored scorecard and return the change log."""
    catalog = Catalog(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    merge.initialize_scorecard(catalog, output)
    current_scorecard = agency_scorecard(Pull.current(catalog, as_of).tallies())
    return merge.upsert_scorecard(current_scorecard, output).read("scorecard_changes")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets added, removed or changed in each complete pull, with the changed columns."""
    catalog = Catalog(spark, data_dir)
    return history.diff_inventories(
        catalog.inventory_snapshots, get_complete_pulls(catalog.manifests)
    )


def asset_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each asset's versions with their effective date ranges (SCD Type 2)."""
    edition = stored.update_asset_history(
        Catalog(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return edition.read("asset_versions")


def stale_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive pulls in which a dataset was stale, and whether an upload ended it."""
    catalog = Catalog(spark, data_dir)
    pulls = get_complete_pulls(catalog.manifests)
    return history.stale_spells(
        history.assess_assets_per_pull(
            catalog.inventory_snapshots, catalog.rules, pulls
        ),
        pulls,
    )


def freshness_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each agency's fresh dataset count between consecutive pulls by cause."""
    catalog = Catalog(spark, data_dir)
    pulls = get_complete_pulls(catalog.manifests)
    assessed_assets = history.assess_assets_per_pull(
        catalog.inventory_snapshots, catalog.rules, pulls
    )
    return history.freshness_movements(assessed_assets, pulls)


def release_status_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release status transitions and postponements between pulls."""
    catalog = Catalog(spark, data_dir)
    return history.count_status_transitions(
        get_earliest_releases(catalog.tracker_snapshots),
        get_complete_pulls(catalog.manifests),
    )
