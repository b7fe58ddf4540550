"""Freshness queries based on the dates recorded in the inventory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import DEV, PRODUCTION, Catalog, Policy
from shelflife.functions.text import format_yes_no
from shelflife.operators import freshness
from shelflife.plans import REPORT_DAY


def _load_measurable_assets(
    spark: SparkSession, data_dir: str, as_of: date, policy: Policy = PRODUCTION
) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return freshness.get_measurable_assets(
        catalog.inventory, catalog.rules, as_of, policy
    )


def asset_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return the age and freshness status of each dataset with a measurable update frequency."""
    return _load_measurable_assets(spark, data_dir, as_of, policy).select(
        "uid",
        "agency",
        F.col("cadence").alias("frequency"),
        "last_updated",
        "age_days",
        format_yes_no(F.col("is_fresh")).alias("fresh"),
    )


def asset_freshness_dev(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return `asset_freshness` under the dev policy.

    The dev policy uses different age thresholds, and treats automated datasets as fresh and undated ones as stale.
    """
    return asset_freshness(spark, data_dir, as_of, DEV)


def agency_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Compute each agency's freshness ratio, with counts of undated and automated datasets."""
    return freshness.aggregate_freshness_by_agency(
        _load_measurable_assets(spark, data_dir, as_of, policy)
    )


def catalog_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Build a drill-down cube of size and freshness by agency, asset type and frequency."""
    catalog = Catalog(spark, data_dir)
    assessed_assets = freshness.assess_assets(
        catalog.inventory, catalog.rules, as_of, policy
    )
    return freshness.build_freshness_cube(assessed_assets.filter("is_counted"))


def stalest_assets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten datasets per agency that have been stale the longest."""
    return freshness.get_stalest_by_agency(
        _load_measurable_assets(spark, data_dir, as_of)
    )


def staleness_outlook(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Forecast each agency's daily freshness ratio for `as_of` and the next 30 days, assuming no new uploads."""
    return freshness.forecast_freshness(
        _load_measurable_assets(spark, data_dir, as_of), as_of
    )
