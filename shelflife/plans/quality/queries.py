"""Queries that detect invalid values, vocabulary drift and conflicts between the inventory and tracker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import PRODUCTION, Catalog, Policy, Pull
from shelflife.operators import profiling, reconciliation, titles
from shelflife.operators.assets import (
    get_counted_assets,
    classify_inventory_dates,
    recover_made_public_dates,
)
from shelflife.operators.releases import get_earliest_releases
from shelflife.operators.reports import agency_scorecard, merge_agencies
from shelflife.plans import REPORT_DAY


def read_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's two date fields as the reports do, flagging missing and unparseable values."""
    return classify_inventory_dates(Catalog(spark, data_dir).inventory)


def read_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's publication date, tolerating typos, free text, nonstandard ordering and partial dates."""
    return recover_made_public_dates(Catalog(spark, data_dir).inventory)


def read_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse owner-entered publication dates with the same rules as `read_free_form_dates`."""
    return recover_made_public_dates(Catalog(spark, data_dir).table("typed_inventory"))


def value_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for asset type, update frequency and release status, ordered by label."""
    catalog = Catalog(spark, data_dir)
    return profiling.value_profiles(
        catalog.inventory, get_counted_assets(catalog.inventory), catalog.tracker
    )


def unrecognized_frequencies(
    spark: SparkSession, data_dir: str, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return the frequencies in use that have no age threshold, each with its fuzzy-matched rule."""
    catalog = Catalog(spark, data_dir)
    return profiling.unrecognized_frequencies(
        get_counted_assets(catalog.inventory), catalog.rules, policy
    )


def metadata_completeness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute the fraction of datasets with a valid value, per agency and required report field."""
    return profiling.compute_metadata_completeness(
        get_counted_assets(Catalog(spark, data_dir).inventory), as_of
    )


def tracker_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset IDs whose tracker rows conflict with each other or the inventory, with the conflict type."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.find_tracker_conflicts(catalog.tracker, catalog.inventory)


def _load_owner_pairs(catalog: Catalog) -> DataFrame:
    return reconciliation.count_owner_pairs(
        get_earliest_releases(catalog.tracker), catalog.inventory
    )


def agency_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched pairs of tracker and inventory agency names for released datasets."""
    return reconciliation.find_reassignments(
        _load_owner_pairs(Catalog(spark, data_dir))
    )


def agency_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each agency name to its inferred canonical name."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.group_agency_aliases(
        catalog.inventory, catalog.tracker, _load_owner_pairs(catalog)
    )


def merged_agency_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the scorecard by canonical agency, merging spelling variants, abbreviations and former names."""
    metrics = Pull.current(Catalog(spark, data_dir), as_of).tallies()
    return agency_scorecard(
        merge_agencies(metrics, agency_alias_groups(spark, data_dir))
    )


def link_unmatched_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match scheduled releases without an asset ID to published datasets by title."""
    catalog = Catalog(spark, data_dir)
    return titles.link_unmatched_releases(
        catalog.tracker, get_counted_assets(catalog.inventory)
    )
