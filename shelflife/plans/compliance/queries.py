"""Release plan compliance queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import Catalog
from shelflife.operators import compliance, releases
from shelflife.operators.assets import classify_assets
from shelflife.periods import month_ends
from shelflife.plans import REPORT_DAY


def _load_earliest_releases(
    spark: SparkSession, data_dir: str, *, texts: bool = False
) -> DataFrame:
    return releases.get_earliest_releases(Catalog(spark, data_dir).tracker, texts=texts)


def _load_classified_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_assets(Catalog(spark, data_dir).inventory)


def _load_due_releases(
    spark: SparkSession, data_dir: str, as_of: date, *, texts: bool = False
) -> DataFrame:
    return releases.get_due_releases(
        _load_earliest_releases(spark, data_dir, texts=texts),
        _load_classified_assets(spark, data_dir),
        as_of,
    )


def earliest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active release plans, deduplicated by asset, with their delay, on-time status and URL."""
    return _load_earliest_releases(spark, data_dir, texts=True).select(
        "u_id",
        F.col("planned_by").alias("agency"),
        "dataset",
        "description",
        "release_status",
        *releases.DATE_COLUMNS.values(),
        "delay_days",
        "on_time",
        F.col("link").alias("url"),
    )


def due_releases(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the releases included in the compliance metric, with their asset and responsible agency."""
    return _load_due_releases(spark, data_dir, as_of, texts=True).select(
        "uid",
        "agency",
        "asset_type",
        "dataset",
        "description",
        "release_status",
        F.to_date("plan_at").alias("plan_date"),
        F.to_date("released_at").alias("release_date"),
        "delay_days",
        "on_time",
        releases.is_scheduled().alias("overdue"),
        F.col("link").alias("url"),
    )


def agency_compliance(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Summarize on-time, overdue and late releases per agency, with delays in days."""
    return compliance.compliance_by_agency(_load_due_releases(spark, data_dir, as_of))


def grace_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute each agency's on-time ratio for six grace periods ranging from 1 to 90 days."""
    return compliance.grace_sensitivity(_load_due_releases(spark, data_dir, as_of))


def rolling_compliance(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute each agency's trailing-year compliance at each of the last 12 month ends."""
    return compliance.rolling_compliance(
        _load_earliest_releases(spark, data_dir),
        _load_classified_assets(spark, data_dir),
        month_ends(as_of),
    )


def release_funnel(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Break down each agency's tracker rows by inclusion in the compliance metric or exclusion reason."""
    return compliance.release_funnel(
        Catalog(spark, data_dir).tracker,
        _load_classified_assets(spark, data_dir),
        as_of,
    )


def overdue_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Group each agency's scheduled releases into age buckets, including those outside the reporting year."""
    return compliance.overdue_aging(_load_earliest_releases(spark, data_dir), as_of)


def plan_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how far each agency moves deadlines, and how many releases are on time as a result."""
    return compliance.plan_slippage(_load_earliest_releases(spark, data_dir))


def time_to_release(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute each agency's survival curve for the time from deadline to release."""
    return compliance.time_to_release(_load_earliest_releases(spark, data_dir), as_of)
