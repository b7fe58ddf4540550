"""Tests with hand-computed results, to catch logic errors shared by a query and its SQL definition."""

from datetime import date, datetime

import pytest

from shelflife.plans.directory import discover_queries
from tests.support import assert_rows_equal, write_tables

QUERIES = discover_queries()
PULL_DAYS = {1: date(2024, 6, 1), 2: date(2024, 6, 15), 3: date(2024, 6, 29)}


def _make_asset(uid, last_updated, agency="A", frequency="Weekly"):
    return {
        "uid": uid,
        "type": "dataset",
        "row_count": 10,
        "datasetinformation_agency": agency,
        "update_updatefrequency": frequency,
        "last_data_updated_date": last_updated,
    }


def _make_release_plan(original_date, latest_date, released=None, agency="A"):
    return {
        "agency": agency,
        "original_plan_date": original_date,
        "latest_plan_date": latest_date,
        "release_date": released,
        "release_status": "Released" if released else "Scheduled for release",
    }


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    """Write an archive of three snapshots.

    Asset `a` goes stale and is then updated, `b` is stale until its update frequency changes,
    and `c` is missing from the second snapshot.
    """
    snapshots = {
        1: [
            _make_asset("a", "2024-05-30"),
            _make_asset("b", "2024-05-01"),
            _make_asset("c", "2024-06-01"),
        ],
        2: [_make_asset("a", "2024-05-30"), _make_asset("b", "2024-05-01")],
        3: [
            _make_asset("a", "2024-06-28"),
            _make_asset("b", "2024-05-01", frequency="Annually"),
            _make_asset("c", "2024-06-01"),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        pull_manifests=[
            {
                "snapshot_id": snapshot_id,
                "as_of": PULL_DAYS[snapshot_id],
                "pull_status": "complete",
            }
            for snapshot_id in snapshots
        ],
        inventory_snapshots=[
            asset | {"snapshot_id": snapshot_id}
            for snapshot_id, assets in snapshots.items()
            for asset in assets
        ],
        tracker_snapshots=[
            _make_release_plan("2024-06-10", "2024-06-10")
            | {"snapshot_id": snapshot_id}
            for snapshot_id in snapshots
        ],
    )


def test_snapshot_diff(spark, archive_dir):
    assert_rows_equal(
        QUERIES["snapshot_diff"](spark, archive_dir),
        [
            (2, "c", 1, "removed", None),
            (3, "a", 2, "changed", "last_data_updated_date"),
            (3, "b", 2, "changed", "update_updatefrequency"),
            (3, "c", 2, "added", None),
        ],
    )


def test_stale_spells(spark, archive_dir):
    assert_rows_equal(
        QUERIES["stale_spells"](spark, archive_dir),
        [
            ("a", 2, 2, 1, "A", 16, "updated"),
            ("b", 1, 2, 2, "A", 45, "frequency_changed"),
            ("c", 3, 3, 1, "A", 28, "ongoing"),
        ],
    )


def test_freshness_movements(spark, archive_dir):
    assert_rows_equal(
        QUERIES["freshness_movements"](spark, archive_dir),
        [
            (2, "A", "aged", 0, 1),
            (2, "A", "coverage_changed", 0, 1),
            (3, "A", "updated", 1, 0),
            (3, "A", "frequency_changed", 1, 0),
        ],
    )


def test_summary_history(spark, archive_dir):
    assert_rows_equal(
        QUERIES["summary_history"](spark, archive_dir),
        [
            (1, PULL_DAYS[1], "Citywide", 30, 3, 2 / 3, None, 0),
            (2, PULL_DAYS[2], "Citywide", 20, 2, 0.0, 0.0, 1),
            (3, PULL_DAYS[3], "Citywide", 30, 3, 2 / 3, 0.0, 1),
        ],
    )


def test_plan_slippage(spark, tmp_path):
    plans = [
        _make_release_plan("2024-01-01", "2024-01-11", released="2024-01-14"),
        _make_release_plan("2024-01-01", "2024-01-21", released="2024-01-15"),
        _make_release_plan("2024-01-01", "2024-01-31", released="2024-03-01"),
        _make_release_plan("2024-01-05", "2024-01-01"),
        _make_release_plan("2024-01-01", "2024-01-01 23:00:00"),
        _make_release_plan(None, "2024-01-01"),
    ]
    result_df = QUERIES["plan_slippage"](
        spark, write_tables(tmp_path, release_tracker=plans)
    )
    assert_rows_equal(result_df, [("A", 5, 3, 1, 20, 30, 1)])


def test_time_to_release(spark, tmp_path):
    plans = [
        _make_release_plan(None, "2024-06-01", released)
        for released in ("2024-05-20", "2024-06-11", "2024-06-11", None)
    ]
    plans += [
        _make_release_plan(None, "2024-06-25"),
        _make_release_plan(None, "2024-07-01"),
    ]
    result_df = QUERIES["time_to_release"](
        spark, write_tables(tmp_path, release_tracker=plans)
    )
    assert_rows_equal(result_df, [("A", 0, 5, 1, 4 / 5), ("A", 10, 3, 2, 4 / 15)])


def test_daily_freshness(spark, tmp_path):
    uploads = [
        {"update_id": update_id, "uid": uid, "updated_at": datetime(2024, 6, day, 23)}
        for update_id, (uid, day) in enumerate(
            [("daily", 27), ("weekly", 28), ("daily", 30), ("daily", 30)]
        )
    ]
    assets = [
        _make_asset("daily", None, frequency="Daily"),
        _make_asset("weekly", None),
        _make_asset("silent", "2024-06-30"),
    ]
    assert_rows_equal(
        QUERIES["daily_freshness"](
            spark, write_tables(tmp_path, asset_inventory=assets, asset_updates=uploads)
        ),
        [
            ("A", date(2024, 6, 27), 1, 1, 1, 1.0),
            ("A", date(2024, 6, 28), 2, 2, 1, 1.0),
            ("A", date(2024, 6, 29), 2, 1, 0, 0.5),
            ("A", date(2024, 6, 30), 2, 2, 1, 1.0),
        ],
    )


def test_agency_ranking(spark, tmp_path):
    fresh_date = "2024-06-30"
    stale_date = "2020-01-01"
    agency_updates = [
        ("A", fresh_date),
        ("A", fresh_date),
        ("B", fresh_date),
        ("B", stale_date),
        ("C", fresh_date),
    ]
    assets = [
        _make_asset(f"u{i}", last_updated, agency)
        for i, (agency, last_updated) in enumerate(agency_updates)
    ]
    plans = [
        _make_release_plan(None, "2024-06-01", "2024-06-02") | {"u_id": "u0"},
        _make_release_plan(None, "2024-06-01", agency="B"),
    ]
    assert_rows_equal(
        QUERIES["agency_ranking"](
            spark, write_tables(tmp_path, asset_inventory=assets, release_tracker=plans)
        ),
        [
            ("A", 2, 1.0, 1.0, 1, 1, 1, False),
            ("B", 2, 0.5, 0.0, 1, 3, 2, True),
            ("C", 1, 1.0, None, 3, 1, None, False),
        ],
    )


def test_merged_agency_scorecard(spark, tmp_path):
    agency_updates = [
        ("Parks", "2024-06-30"),
        ("Parks", "2024-06-30"),
        ("parks ", "2020-01-01"),
        ("Fire", "2024-06-30"),
    ]
    assets = [
        _make_asset(f"u{i}", last_updated, agency)
        for i, (agency, last_updated) in enumerate(agency_updates)
    ]
    plans = [_make_release_plan(None, "2024-06-01", agency="parks")]
    data_dir = write_tables(tmp_path, asset_inventory=assets, release_tracker=plans)
    assert_rows_equal(
        QUERIES["merged_agency_scorecard"](spark, data_dir),
        [("Parks", 3, 30, 2 / 3, 0.0, 1), ("Fire", 1, 10, 1.0, None, 0)],
    )
