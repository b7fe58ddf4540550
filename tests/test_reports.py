"""Test the five reports against hand-calculated results and cover edge cases in the business rules."""

from dataclasses import replace
from datetime import date, timedelta
from math import ceil

import pytest
from pyspark.sql import functions as F

from shelflife import DEV, PRODUCTION
from shelflife.plans.compliance.queries import (
    earliest_releases,
    overdue_aging,
    release_funnel,
)
from shelflife.plans.freshness.queries import asset_freshness
from shelflife.plans.reports import queries as reports
from shelflife.policy import STANDARD_CADENCE_RULES
from tests.example import AS_OF, EXPECTED_DEV_SCORECARD, SCHEDULED, EXPECTED_SCORECARD
from tests.support import assert_rows_equal, write_tables

UNTRACKED = "Not in Open Plan Tracker"


@pytest.mark.parametrize(("policy", "fresh_ratio"), [(PRODUCTION, 3 / 5), (DEV, 3 / 6)])
def test_summary_includes_releases_without_agency(
    spark, example_dir, policy, fresh_ratio
):
    summary = reports.overall_summary(spark, example_dir, AS_OF, policy)
    assert_rows_equal(summary, [("Citywide", 455, 9, fresh_ratio, 3 / 9, 4)])


@pytest.mark.parametrize(
    ("policy", "expected"),
    [(PRODUCTION, EXPECTED_SCORECARD), (DEV, EXPECTED_DEV_SCORECARD)],
)
def test_scorecard(spark, example_dir, policy, expected):
    assert_rows_equal(
        reports.agency_scorecard(spark, example_dir, AS_OF, policy), expected
    )


def test_detail_includes_metadata_for_each_dataset(spark, example_dir):
    detail = reports.dataset_detail(spark, example_dir, AS_OF)
    dates = [F.col(name).cast("string") for name in ("made_public", "last_updated")]
    assert_rows_equal(
        detail.select(
            "dataset_name",
            "agency",
            "url",
            "asset_type",
            *dates,
            "automation",
            "frequency",
            "row_count",
        ),
        [
            (
                "N-a1",
                "A",
                "inv/a1",
                "dataset",
                "2019-08-09",
                "2024-06-29",
                "No",
                "Daily",
                100,
            ),
            (
                "N-a2",
                "A",
                "inv/a2",
                "dataset",
                "2020-01-05",
                "2024-06-28",
                "Yes",
                "Daily",
                200,
            ),
            ("N-a3", "A", "inv/a3", "map", None, "2024-06-23", "No", "Weekly", None),
            (
                "N-b1",
                "B",
                "inv/b1",
                "filter",
                None,
                "2020-01-01",
                "No",
                "Biannually",
                40,
            ),
            ("N-b2", "B", "inv/b2", "dataset", None, None, "No", "Monthly", 50),
            (
                "N-b3",
                "B",
                "inv/b3",
                "dataset",
                None,
                "2020-01-01",
                "No",
                "Historical data",
                60,
            ),
            ("N-c1", "C", "inv/c1", "map", None, "2024-06-27", "No", "Weekdays", None),
            (
                "N-e1",
                "Not filled out",
                "inv/e1",
                "dataset",
                None,
                "2024-06-01",
                "No",
                "Biannually",
                5,
            ),
            (
                "N-e2",
                "Not filled out",
                "inv/e2",
                "dataset",
                None,
                "2024-06-01",
                None,
                "As needed",
                None,
            ),
            ("T-11", "D", "t/11", None, None, None, None, None, None),
            ("T-12", None, "NA", None, None, None, None, None, None),
            ("T-14", "D", "NA", "href", None, None, "No", "Annually", None),
        ],
    )


@pytest.mark.parametrize("policy", [PRODUCTION, DEV])
def test_detail_reports_update_and_release_timeliness(spark, example_dir, policy):
    detail = reports.dataset_detail(spark, example_dir, AS_OF, policy)
    dates = [F.col(name).cast("string") for name in ("plan_date", "release_date")]
    expected = [
        ("N-a1", "Yes", "2024-01-01", "2024-01-14", "Yes", "Released", "D-1"),
        ("N-a2", "No", "2024-01-01", "2024-01-15", "No", "Released", "D-3"),
        ("N-a3", "No", None, None, UNTRACKED, None, None),
        ("N-b1", "Yes", "2023-07-02", "2023-06-01", "Yes", "Released", "D-6"),
        ("N-b2", "Yes", None, None, UNTRACKED, None, None),
        ("N-b3", "No regular updates", "2024-03-01", None, "No", "Under Review", "D-8"),
        ("N-c1", "Not yet released", "2024-04-01", None, "No", SCHEDULED, "D-15"),
        (
            "N-e1",
            "Not determined",
            "2024-03-01",
            "2024-03-15",
            "Yes",
            "Released",
            "D-9",
        ),
        ("N-e2", "No regular updates", None, None, UNTRACKED, None, None),
        ("T-11", "Not yet released", "2024-06-30", None, "No", SCHEDULED, "D-11"),
        ("T-12", "Not yet released", "2024-05-01", None, "No", SCHEDULED, "D-12"),
        ("T-14", "Not yet released", "2024-04-01", None, "No", SCHEDULED, "D-14"),
    ]
    overrides = (
        {"N-a2": "Yes", "N-b1": "No", "N-b2": "No", "N-b3": "Not determined"}
        if policy is DEV
        else {}
    )
    assert_rows_equal(
        detail.select(
            "dataset_name",
            "updated_on_time",
            *dates,
            "released_on_time",
            "release_status",
            "description",
        ),
        [
            (name, overrides.get(name, status), *rest)
            for name, status, *rest in expected
        ],
    )


def test_backlog(spark, example_dir):
    assert_rows_equal(
        reports.overdue_backlog(spark, example_dir, AS_OF),
        [
            ("C", "N-c1", "D-15", date(2024, 4, 1)),
            ("D", "T-11", "D-11", date(2024, 6, 30)),
            (None, "T-12", "D-12", date(2024, 5, 1)),
            ("D", "T-14", "D-14", date(2024, 4, 1)),
        ],
    )


def test_recency(spark, example_dir):
    assert_rows_equal(
        reports.source_recency(spark, example_dir, AS_OF),
        [
            ("1. Dashboard", AS_OF),
            ("2. Published Asset Inventory", date(2024, 6, 29)),
            ("3. Open Plan Tracker", None),
        ],
    )


def test_custom_policy_changes_summary_metrics(spark, example_dir):
    lenient_policy = replace(
        PRODUCTION, grace_days=15, window_days=366, asset_types=("dataset", "filter")
    )
    summary = reports.overall_summary(spark, example_dir, AS_OF, lenient_policy)
    assert_rows_equal(summary, [("Citywide", 455, 7, 3 / 4, 5 / 10, 4)])


@pytest.mark.parametrize(("policy", "column"), [(PRODUCTION, 0), (DEV, 1)])
def test_assets_become_stale_at_threshold_for_each_standard_frequency(
    spark, tmp_path, policy, column
):
    assets, expected = [], []
    for label, limits in STANDARD_CADENCE_RULES.items():
        for status, days_to_limit in (("Yes", 1), ("No", 0)):
            updated = AS_OF - timedelta(
                ceil((limits[column] or 0) / 24) - days_to_limit
            )
            uid = f"{label}/{status}"
            assets.append(
                {
                    "uid": uid,
                    "type": "map",
                    "update_updatefrequency": label,
                    "last_data_updated_date": str(updated),
                }
            )
            if limits[column] is not None:
                expected.append((uid, status))
    freshness = asset_freshness(
        spark, write_tables(tmp_path, asset_inventory=assets), AS_OF, policy
    )
    assert_rows_equal(freshness.select("uid", "fresh"), expected)


def test_release_tie_break_is_independent_of_input_order(spark, tmp_path):
    tied_rows = [
        {"u_id": "a", "release_status": "Released", "dataset_description": text}
        for text in "cab"
    ]
    for name, rows in (("forward", tied_rows), ("backward", tied_rows[::-1])):
        releases = earliest_releases(
            spark, write_tables(tmp_path / name, release_tracker=rows)
        )
        assert_rows_equal(releases.select("description"), [("a",)])


def test_scheduled_release_with_release_date_is_both_on_time_and_overdue(
    spark, tmp_path
):
    plan = {
        "agency": "A",
        "release_status": SCHEDULED,
        "latest_plan_date": "6/1/2024",
        "release_date": "6/2/2024",
    }
    data_dir = write_tables(tmp_path, asset_inventory=[], release_tracker=[plan])
    assert_rows_equal(
        reports.agency_scorecard(spark, data_dir, AS_OF), [("A", 0, 0, None, 1.0, 1)]
    )


def test_totals_reconcile_across_reports(spark, small_dir):
    summary = reports.overall_summary(spark, small_dir).first()
    totals = reports.agency_scorecard(spark, small_dir).agg(
        F.sum("n_datasets"), F.sum("total_rows")
    )
    assert_rows_equal(totals, [(summary.n_datasets, summary.total_rows)])
    assert reports.overdue_backlog(spark, small_dir).count() == summary.n_overdue

    overdue_within_year = overdue_aging(spark, small_dir).filter(
        F.col("age_band").rlike(r"^\d+_\d+$")
    )
    assert_rows_equal(overdue_within_year.agg(F.sum("n_plans")), [(summary.n_overdue,)])
    n_plans = spark.read.parquet(f"{small_dir}/release_tracker.parquet").count()
    assert_rows_equal(
        release_funnel(spark, small_dir).agg(F.sum("n_rows")), [(n_plans,)]
    )
