"""Measure agency compliance with release plans.

Each operator first pre-aggregates releases into counts by agency and number of days. Medians, survival curves
and what-if metrics are computed from those counts, so large agencies do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.dates import elapsed_days, in_trailing_window, start_of_day
from shelflife.functions.measures import total, sum_columns
from shelflife.functions.text import agency_label
from shelflife.operators.releases import (
    responsible_agency,
    get_earliest_releases,
    is_in_scope,
    is_in_window,
    is_live,
    is_released,
    is_scheduled,
    join_assets,
)
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.series import DayHistogram

GRACE_PERIOD_OPTIONS = (1, 7, 14, 30, 60, 90)

# Age buckets for scheduled releases, mapped to their exclusive upper bounds in days.
AGE_BUCKETS = {
    "later": -90,
    "next_90_days": 0,
    "0_29": 30,
    "30_89": 90,
    "90_179": 180,
    "180_364": 365,
}
OLDEST_BUCKET = "365_plus"

RELEASE_COUNT_COLUMNS = ("n_due", "n_on_time", "n_overdue")


def _release_counts() -> list[Column]:
    return [
        F.count("*").alias("n_due"),
        F.count_if("on_time").alias("n_on_time"),
        F.count_if(is_scheduled()).alias("n_overdue"),
    ]


def _on_time_ratio() -> Column:
    return F.try_divide("n_on_time", "n_due").alias("on_time_ratio")


def _planning_agency() -> Column:
    return agency_label(F.col("planned_by")).alias("agency")


def _days_since_deadline(as_of: date) -> Column:
    return elapsed_days(F.col("plan_at"), start_of_day(F.lit(as_of)))


def compliance_by_agency(due_releases: DataFrame) -> DataFrame:
    """Compute due, on-time and overdue counts per non-null agency, with delay statistics for late releases."""
    delay_stats = DayHistogram("late_days", count="n_due")
    histogram = (
        due_releases.filter(F.isnotnull("agency"))
        .groupBy(
            "agency", F.when(~F.col("on_time"), F.col("delay_days")).alias("late_days")
        )
        .agg(*_release_counts())
    )
    by_agency = (
        delay_stats.accumulate(histogram, ["agency"])
        .groupBy("agency")
        .agg(
            *sum_columns(*RELEASE_COUNT_COLUMNS),
            total("n_due", where=F.isnotnull("late_days")).alias("n_late"),
            delay_stats.median().alias("median_late_days"),
            F.max("late_days").alias("max_late_days"),
        )
    )
    return by_agency.select(
        "agency",
        *RELEASE_COUNT_COLUMNS,
        _on_time_ratio(),
        "n_late",
        "median_late_days",
        "max_late_days",
    )


def grace_sensitivity(
    due_releases: DataFrame,
    policy: Policy = PRODUCTION,
    grace_periods: Sequence[int] = GRACE_PERIOD_OPTIONS,
) -> DataFrame:
    """Compute each non-null agency's on-time ratio per grace period, and on-time releases gained over the policy."""
    delay = F.col("delay_days")
    outcomes = (
        F.struct(
            F.lit(days).alias("grace_days"), F.count_if(delay < days).alias("n_on_time")
        )
        for days in grace_periods
    )
    by_agency = (
        due_releases.filter(F.isnotnull("agency"))
        .groupBy("agency")
        .agg(
            F.count("*").alias("n_due"),
            F.count_if(delay < policy.grace_days).alias("n_at_present"),
            F.array(*outcomes).alias("outcomes"),
        )
    )
    return by_agency.select("*", F.inline("outcomes")).select(
        "agency",
        "grace_days",
        "n_due",
        "n_on_time",
        _on_time_ratio(),
        (F.col("n_on_time") - F.col("n_at_present")).alias("n_gained"),
    )


def rolling_compliance(
    releases: DataFrame,
    assets: DataFrame,
    as_of_dates: Sequence[date],
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Compute compliance for the reporting window ending on each of `as_of_dates`, using current release statuses.

    Releases are joined to assets once, before being exploded into the windows that contain them.
    """
    span_days = (max(as_of_dates) - min(as_of_dates)).days + policy.window_days
    in_any_window = releases.filter(
        in_trailing_window(F.col("plan_at"), F.lit(max(as_of_dates)), span_days)
    )
    return (
        join_assets(in_any_window, assets)
        .filter(is_in_scope() & responsible_agency().isNotNull())
        .withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter(is_in_window(F.col("as_of"), policy))
        .groupBy("as_of", responsible_agency().alias("agency"))
        .agg(*_release_counts())
        .select("*", _on_time_ratio())
    )


def release_funnel(
    tracker: DataFrame, assets: DataFrame, as_of: date, policy: Policy = PRODUCTION
) -> DataFrame:
    """Count each agency's tracker rows by the filter, if any, that excludes them from the compliance metric.

    Duplicates are counted by subtraction to avoid ranking them. Every live row starts as a duplicate, then each
    row that survives deduplication contributes -1 to the duplicate count and +1 to its actual outcome.
    """
    initial_outcome = F.when(is_live(policy), "duplicate").otherwise("excluded_status")
    initial_counts = tracker.select(
        agency_label(F.col("agency")).alias("agency"),
        initial_outcome.alias("outcome"),
        F.lit(1).alias("n_rows"),
    )
    outcome = (
        F.when(F.isnull("plan_at"), "no_plan_date")
        .when(F.col("plan_at") > start_of_day(F.lit(as_of)), "not_yet_due")
        .when(~is_in_window(as_of, policy), "too_old")
        .when(~is_in_scope(), "not_a_counted_asset")
        .otherwise("counted")
    )
    deltas = F.stack(F.lit(2), F.lit("duplicate"), F.lit(-1), outcome, F.lit(1)).alias(
        "outcome", "n_rows"
    )
    adjustments = join_assets(get_earliest_releases(tracker, policy), assets).select(
        _planning_agency(), deltas
    )
    return (
        initial_counts.unionByName(adjustments)
        .groupBy("agency", "outcome")
        .agg(*sum_columns("n_rows"))
        .filter("n_rows > 0")
    )


def overdue_aging(releases: DataFrame, as_of: date) -> DataFrame:
    """Count each planning agency's scheduled releases by `AGE_BUCKETS`, including those outside the reporting window."""
    bucket = F.when(F.isnull("age"), "undated")
    for name, upper_bound in AGE_BUCKETS.items():
        bucket = bucket.when(F.col("age") < upper_bound, name)
    return (
        releases.filter(is_scheduled())
        .withColumn("age", _days_since_deadline(as_of))
        .groupBy(_planning_agency(), bucket.otherwise(OLDEST_BUCKET).alias("age_band"))
        .agg(
            F.count("*").alias("n_plans"),
            F.to_date(F.min("plan_at")).alias("oldest_plan_date"),
        )
    )


def plan_slippage(releases: DataFrame, policy: Policy = PRODUCTION) -> DataFrame:
    """Summarize deadline changes per planning agency and count releases that are on time only due to postponement."""
    slip_days = F.col("slip")
    missed_original_deadline = (
        elapsed_days(F.col("original_at"), F.col("released_at")) >= policy.grace_days
    )
    histogram = (
        releases.withColumn(
            "slip", elapsed_days(F.col("original_at"), F.col("plan_at"))
        )
        .groupBy(
            _planning_agency(), F.when(slip_days > 0, slip_days).alias("postponed_by")
        )
        .agg(
            F.count(slip_days).alias("n_plans"),
            F.count_if(slip_days > 0).alias("n_postponed"),
            F.count_if(slip_days < 0).alias("n_advanced"),
            F.count_if(F.col("on_time") & missed_original_deadline).alias(
                "n_saved_by_delay"
            ),
        )
        .filter("n_plans > 0")
    )
    slip_stats = DayHistogram("postponed_by", count="n_postponed")
    return (
        slip_stats.accumulate(histogram, ["agency"])
        .groupBy("agency")
        .agg(
            *sum_columns("n_plans", "n_postponed", "n_advanced"),
            slip_stats.quantile(Fraction(1, 2)).alias("median_slip_days"),
            slip_stats.quantile(Fraction(9, 10)).alias("p90_slip_days"),
            *sum_columns("n_saved_by_delay"),
        )
    )


def time_to_release(releases: DataFrame, as_of: date) -> DataFrame:
    """Compute a Kaplan-Meier curve per planning agency: the share of releases still pending by days past deadline.

    Pending releases are right-censored at `as_of`. Rows marked as released but missing a release date have an
    unknown duration and are excluded.
    """
    has_release_date = F.isnotnull("released_at")
    wait_days = F.when(has_release_date, F.greatest("delay_days", F.lit(0))).otherwise(
        _days_since_deadline(as_of)
    )
    histogram = (
        releases.filter(
            (F.col("plan_at") <= start_of_day(F.lit(as_of)))
            & (has_release_date | ~is_released())
        )
        .groupBy(_planning_agency(), wait_days.alias("wait_days"))
        .agg(
            F.count("*").alias("n_ending"),
            F.count_if(has_release_date).alias("n_released"),
        )
    )
    agency_window = Window.partitionBy("agency")
    conditional_survival = 1 - F.col("n_released") / F.col("n_at_risk")
    return (
        histogram.withColumn(
            "n_at_risk",
            F.sum("n_ending").over(agency_window.orderBy(F.desc("wait_days"))),
        )
        .filter("n_released > 0")
        .withColumn(
            "share_waiting",
            F.product(conditional_survival).over(agency_window.orderBy("wait_days")),
        )
        .select("agency", "wait_days", "n_at_risk", "n_released", "share_waiting")
    )
