"""Build the five published reports.

Four of them derive from a shared *ledger*, which joins each dataset to its due release. The inventory and
the tracker are therefore joined only once, regardless of how many reports are built.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import parse_date
from shelflife.functions.measures import total, sum_columns
from shelflife.functions.text import replace_values, format_yes_no
from shelflife.operators.freshness import ASSET_COUNT_COLUMNS, with_freshness
from shelflife.operators.pulls import pull_scope_columns
from shelflife.operators.releases import (
    responsible_agency,
    is_in_scope,
    is_in_window,
    is_scheduled,
    join_assets,
)
from shelflife.policy import PRODUCTION, WHOLE_CATALOG, Policy

ADDITIVE_METRICS = (*ASSET_COUNT_COLUMNS, "n_due", "n_on_time", "n_overdue")
SCORECARD_METRICS = (
    "n_datasets",
    "total_rows",
    "fresh_ratio",
    "on_time_ratio",
    "n_overdue",
)

# The dashboard filters on these exact labels.
NOT_YET_RELEASED = "Not yet released"
NO_REGULAR_UPDATES = "No regular updates"
NOT_DETERMINED = "Not determined"
NOT_IN_TRACKER = "Not in Open Plan Tracker"
REPORTS_SOURCE = "1. Dashboard"


def build_ledger(
    assets: DataFrame,
    releases: DataFrame,
    as_of: date | Column,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return one row per counted asset, with its due release if any, plus one per remaining due release.

    `is_counted` and `is_due` flag whether a row has a counted asset, a due release or both. `agency` is the
    asset's owner, and `charged_to` is the agency responsible for the release.

    Args:
        assets: All assessed assets, including uncounted ones, which can still supply details for scheduled releases.
        releases: The earliest releases, not filtered by date.
    """
    joined = join_assets(
        releases.filter(is_in_window(as_of, policy)), assets, how="full"
    )
    return joined.filter(is_in_scope()).withColumns(
        {
            "is_counted": F.col("is_counted").eqNullSafe(True),
            "is_due": F.isnotnull("release_status"),
            "charged_to": responsible_agency(),
        }
    )


def aggregate_agency_metrics(ledger: DataFrame) -> DataFrame:
    """Aggregate `ADDITIVE_METRICS` by agency. Releases with no responsible agency are grouped under null.

    An asset and its release may belong to different agencies, so each row is exploded into an asset row and
    a release row. A single aggregation with map-side combining then replaces a join of separate aggregates.
    """
    is_asset_row = F.col("as_asset")
    is_release_row = ~F.col("as_asset")
    exploded = ledger.withColumn(
        "as_asset", F.explode(F.array(F.lit(True), F.lit(False)))
    ).filter((is_asset_row & F.col("is_counted")) | (is_release_row & F.col("is_due")))
    agency = F.when(is_asset_row, F.col("agency")).otherwise(F.col("charged_to"))
    return exploded.groupBy(*pull_scope_columns(ledger), agency.alias("agency")).agg(
        F.count_if(is_asset_row).alias("n_datasets"),
        total("row_count", where=is_asset_row).alias("total_rows"),
        F.count_if(is_asset_row & F.isnotnull("is_fresh")).alias("n_measurable"),
        F.count_if(is_asset_row & F.col("is_fresh")).alias("n_fresh"),
        F.count_if(is_release_row).alias("n_due"),
        F.count_if(is_release_row & F.col("on_time")).alias("n_on_time"),
        F.count_if(is_release_row & is_scheduled()).alias("n_overdue"),
    )


def _with_ratios(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "fresh_ratio": F.try_divide("n_fresh", "n_measurable"),
            "on_time_ratio": F.try_divide("n_on_time", "n_due"),
        }
    )


def agency_scorecard(metrics: DataFrame) -> DataFrame:
    """Return `SCORECARD_METRICS` for each non-null agency. Ratios are null when the denominator is zero."""
    agency_metrics = metrics.filter(F.isnotnull("agency"))
    return _with_ratios(agency_metrics).select(
        *pull_scope_columns(metrics), "agency", *SCORECARD_METRICS
    )


def merge_agencies(metrics: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sum the metrics by `canonical_agency`. Agencies missing from `aliases` keep their original name."""
    joined = metrics.join(
        aliases.select("agency", "canonical_agency"), "agency", "left"
    )
    return joined.groupBy(F.coalesce("canonical_agency", "agency").alias("agency")).agg(
        *sum_columns(*ADDITIVE_METRICS)
    )


def aggregate_overall_metrics(metrics: DataFrame) -> DataFrame:
    """Sum `ADDITIVE_METRICS` across the catalog into one row per pull, including releases without an agency."""
    return metrics.groupBy(*pull_scope_columns(metrics)).agg(
        F.lit(WHOLE_CATALOG).alias("scope"), *sum_columns(*ADDITIVE_METRICS)
    )


def overall_summary(metrics: DataFrame) -> DataFrame:
    """Return the catalog-wide summary. Ratios are computed from overall totals, not averaged across agencies."""
    return _with_ratios(aggregate_overall_metrics(metrics)).select(
        *pull_scope_columns(metrics),
        "scope",
        "total_rows",
        "n_datasets",
        "fresh_ratio",
        "on_time_ratio",
        "n_overdue",
    )


def update_status(policy: Policy = PRODUCTION) -> Column:
    """Return a ledger row's freshness label for the per-dataset report."""
    return (
        F.when(is_scheduled(), NOT_YET_RELEASED)
        .when(
            _display_frequency().isin(*policy.irregular_frequencies), NO_REGULAR_UPDATES
        )
        .otherwise(F.coalesce(format_yes_no(F.col("is_fresh")), F.lit(NOT_DETERMINED)))
    )


def _null_unless_counted(column_name: str) -> Column:
    return F.when(F.col("is_counted"), F.col(column_name))


def _display_frequency() -> Column:
    return F.coalesce(_null_unless_counted("cadence"), "frequency")


def dataset_detail(ledger: DataFrame, policy: Policy = PRODUCTION) -> DataFrame:
    """Return each ledger row with update and release timeliness labels. Requires the release text columns."""
    return ledger.select(
        _null_unless_counted("agency").otherwise(F.col("charged_to")).alias("agency"),
        F.coalesce(_null_unless_counted("name"), "dataset").alias("dataset_name"),
        _null_unless_counted("url").otherwise(F.col("link")).alias("url"),
        "asset_type",
        _null_unless_counted("made_public").alias("made_public"),
        _null_unless_counted("last_updated").alias("last_updated"),
        "automation",
        _display_frequency().alias("frequency"),
        update_status(policy).alias("updated_on_time"),
        F.to_date("plan_at").alias("plan_date"),
        F.to_date("released_at").alias("release_date"),
        F.coalesce(format_yes_no(F.col("on_time")), F.lit(NOT_IN_TRACKER)).alias(
            "released_on_time"
        ),
        _null_unless_counted("row_count").alias("row_count"),
        "release_status",
        "description",
    )


def overdue_backlog(detail: DataFrame) -> DataFrame:
    """Filter the per-dataset report to releases that are due but still scheduled."""
    return detail.filter(is_scheduled()).select(
        "agency", "dataset_name", "description", "plan_date"
    )


def source_recency(
    inventory: DataFrame, as_of: date, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return the report date and the last update date of each source listed in the inventory."""
    sources = inventory.filter(F.col("uid").isin(*policy.source_labels)).select(
        replace_values(F.col("uid"), policy.source_labels).alias("source"),
        parse_date(F.col("last_data_updated_date"), policy.date_formats).alias(
            "updated_on"
        ),
    )
    reports = inventory.sparkSession.range(1, numPartitions=1).select(
        F.lit(REPORTS_SOURCE).alias("source"), F.lit(as_of).alias("updated_on")
    )
    return reports.unionByName(sources.distinct())


def compare_policy_statuses(
    counted_assets: DataFrame,
    releases: DataFrame,
    rules: DataFrame,
    as_of: date,
    old: Policy,
    new: Policy,
) -> DataFrame:
    """Return the datasets whose `update_status` differs between the freshness rules of two policies.

    Each status column is named after its policy, e.g. `prod_status`.
    """
    scheduled = releases.filter(
        F.col("has_id") & is_scheduled() & is_in_window(as_of, old)
    )
    assessed = counted_assets.join(
        scheduled.select(F.col("u_id").alias("uid"), "release_status"), "uid", "left"
    )
    for policy in (old, new):
        assessed = with_freshness(assessed, rules, as_of, policy).select(
            *assessed.columns, update_status(policy).alias(f"{policy.name}_status")
        )
    old_status_column, new_status_column = assessed.columns[-2:]
    return assessed.filter(F.col(old_status_column) != F.col(new_status_column)).select(
        "uid", "agency", "frequency", "automation", old_status_column, new_status_column
    )
