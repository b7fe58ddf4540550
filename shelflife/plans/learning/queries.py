"""Queries that train and apply models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import Catalog, Pull
from shelflife.learning import anomalies, peers, risk, suggestions
from shelflife.operators.assets import get_counted_assets
from shelflife.operators.history import assess_assets_per_pull
from shelflife.operators.pulls import get_complete_pulls
from shelflife.operators.releases import get_earliest_releases
from shelflife.operators.reports import agency_scorecard
from shelflife.periods import month_start
from shelflife.plans import LOG_END_DAY, REPORT_DAY


def late_release_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict the probability of a late release for plans due in the previous three months, this month or later."""
    releases = get_earliest_releases(
        Catalog(spark, data_dir).tracker, texts=["dataset"]
    )
    return risk.predict_late_release_risk(
        releases, train_before=month_start(as_of, -3), as_of=as_of
    )


def stale_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's probability of being stale one pull later, with the actual outcome from the latest pull."""
    catalog = Catalog(spark, data_dir)
    pulls = get_complete_pulls(catalog.manifests)
    return risk.predict_stale_risk(
        assess_assets_per_pull(catalog.inventory_snapshots, catalog.rules, pulls), pulls
    )


def suggest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's update frequency from its uploads so that unlabelled datasets can be assessed."""
    catalog = Catalog(spark, data_dir)
    return suggestions.suggest_frequency(
        get_counted_assets(catalog.inventory), catalog.uploads
    )


def suggest_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dataset's agency from its title, to suggest missing owners and check existing ones."""
    return suggestions.suggest_agency(
        get_counted_assets(Catalog(spark, data_dir).inventory)
    )


def agency_peer_groups(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Cluster agencies into five peer groups of similar size and performance for fair comparison."""
    return peers.cluster_peer_groups(
        agency_scorecard(Pull.current(Catalog(spark, data_dir), as_of).tallies())
    )


def unusual_update_patterns(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Detect upload gaps, upload spikes, size jumps and empty uploads that deviate from a dataset's baseline."""
    catalog = Catalog(spark, data_dir)
    return anomalies.detect_update_anomalies(
        get_counted_assets(catalog.inventory), catalog.uploads, as_of
    )


def later_update_patterns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOG_END_DAY,
    since: date = REPORT_DAY,
) -> DataFrame:
    """Detect update anomalies after `since`, using the full preceding upload log as the baseline."""
    catalog = Catalog(spark, data_dir)
    uploads = catalog.uploads.unionByName(catalog.table("later_updates"))
    update_anomalies = anomalies.detect_update_anomalies(
        get_counted_assets(catalog.inventory), uploads, as_of
    )
    return update_anomalies.filter(F.col("day") > since)
