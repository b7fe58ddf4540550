"""Queries that compute the reports without writing them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import DEV, PRODUCTION, Catalog, Policy, Pull
from shelflife.operators import reports
from shelflife.operators.assets import get_counted_assets
from shelflife.operators.ranking import rank_agencies
from shelflife.operators.releases import get_earliest_releases
from shelflife.plans import REPORT_DAY


def overall_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return a single-row summary of catalog size, freshness and on-time ratios, and overdue releases."""
    return reports.overall_summary(
        Pull.current(Catalog(spark, data_dir), as_of, policy).tallies()
    )


def agency_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return each agency's dataset and row counts, freshness and on-time ratios, and overdue release count."""
    return reports.agency_scorecard(
        Pull.current(Catalog(spark, data_dir), as_of, policy).tallies()
    )


def dataset_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return freshness and compliance labels for every dataset and every overdue release with no dataset yet."""
    return reports.dataset_detail(
        Pull.current(Catalog(spark, data_dir), as_of, policy).ledger(texts=True), policy
    )


def overdue_backlog(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return releases that were due in the past year and are still in scheduled status."""
    return reports.overdue_backlog(dataset_detail(spark, data_dir, as_of))


def source_recency(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return when the reports and their two source tables were last updated."""
    return reports.source_recency(Catalog(spark, data_dir).inventory, as_of)


def agency_ranking(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank agencies by size, freshness ratio and on-time ratio, flagging those below both catalog-wide ratios."""
    return rank_agencies(Pull.current(Catalog(spark, data_dir), as_of).tallies())


def policy_comparison(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the datasets whose status would change if the dev policy replaced the production policy."""
    catalog = Catalog(spark, data_dir)
    datasets = get_counted_assets(catalog.inventory)
    releases = get_earliest_releases(catalog.tracker)
    return reports.compare_policy_statuses(
        datasets, releases, catalog.rules, as_of, old=PRODUCTION, new=DEV
    )
