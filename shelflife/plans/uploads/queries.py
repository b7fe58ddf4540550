"""Queries over the upload log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import Catalog
from shelflife.operators import drops, uploads
from shelflife.operators.assets import get_counted_assets
from shelflife.operators.freshness import get_measurable_assets
from shelflife.operators.pulls import get_complete_pulls, filter_to_pulls
from shelflife.periods import next_quarter_end, quarter_start
from shelflife.plans import REPORT_DAY


def observed_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measurable dataset's upload intervals and count those that violate its declared frequency."""
    catalog = Catalog(spark, data_dir)
    return uploads.compute_observed_cadence(
        get_measurable_assets(catalog.inventory, catalog.rules, REPORT_DAY),
        catalog.uploads,
    )


def daily_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute each agency's daily freshness ratio for the quarter to date from the upload log."""
    catalog = Catalog(spark, data_dir)
    measurable_assets = get_measurable_assets(catalog.inventory, catalog.rules, as_of)
    return uploads.daily_freshness(
        measurable_assets, catalog.uploads, quarter_start(as_of), as_of
    )


def row_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that reduced a dataset's row count by at least 50%, and when the count recovered."""
    return drops.row_count_drops(Catalog(spark, data_dir).uploads)


def updates_by_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly uploads per agency, attributing each to the asset's owner at upload time."""
    catalog = Catalog(spark, data_dir)
    inventory_snapshots = filter_to_pulls(
        catalog.inventory_snapshots, get_complete_pulls(catalog.manifests)
    )
    return uploads.count_uploads_by_owner(catalog.uploads, inventory_snapshots)


def approx_active_assets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Estimate the number of datasets updated in the trailing 7 and 30 days, per agency and day of the quarter."""
    catalog = Catalog(spark, data_dir)
    return uploads.count_active_assets(
        get_counted_assets(catalog.inventory),
        catalog.uploads,
        quarter_start(as_of),
        as_of,
    )


def approx_busiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets that account for at least 2% of their agency's uploads."""
    catalog = Catalog(spark, data_dir)
    return uploads.find_busiest_assets(
        get_counted_assets(catalog.inventory), catalog.uploads
    )


def row_growth_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Forecast each agency's row count at the end of next quarter by extrapolating historical dataset growth."""
    catalog = Catalog(spark, data_dir)
    return uploads.forecast_row_growth(
        get_counted_assets(catalog.inventory), catalog.uploads, next_quarter_end(as_of)
    )
