"""Test that the models beat simple baselines on held-out data, have no data leakage, and are deterministic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from shelflife import Catalog
from shelflife.learning import anomalies, peers, regression, risk, suggestions
from shelflife.operators.assets import get_counted_assets
from shelflife.operators.history import assess_assets_per_pull
from shelflife.operators.pulls import get_complete_pulls
from shelflife.operators.releases import get_earliest_releases
from shelflife.plans import REPORT_DAY
from shelflife.plans.learning import queries
from shelflife.plans.reports.queries import agency_scorecard
from shelflife.scaling import joins
from tests.support import (
    assert_rows_equal,
    before_each_write,
    connect_duckdb,
    make_df,
    physical_plan,
    write_tables,
)

ML_QUERIES = [
    queries.late_release_risk,
    queries.stale_risk,
    queries.suggest_frequency,
    queries.suggest_agency,
    queries.agency_peer_groups,
    queries.unusual_update_patterns,
]
SCORECARD_SCHEMA = "agency string, n_datasets long, total_rows long, fresh_ratio double, on_time_ratio double"


def _brier_score(pairs):
    return fmean((probability - outcome) ** 2 for probability, outcome in pairs)


@pytest.mark.parametrize("query", ML_QUERIES)
def test_results_are_deterministic_and_complete_on_edge_cases(
    cluster, awkward_dir, query
):
    first, second = (Counter(query(cluster, awkward_dir).collect()) for _ in range(2))
    assert first == second
    assert first and all(row[-1] >= 0 for row in first)


@pytest.mark.parametrize("query", ML_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])


def test_late_release_risk_beats_agency_rate_baseline(spark, large_dir):
    plans = (
        get_earliest_releases(Catalog(spark, large_dir).tracker)
        .filter("plan_at IS NOT NULL")
        .collect()
    )
    training = [plan for plan in plans if plan.plan_at < datetime(2024, 3, 1)]
    n_total = Counter(plan.planned_by for plan in training)
    n_late = Counter(plan.planned_by for plan in training if not plan.on_time)
    base_rate = n_late.total() / len(training)

    scored = queries.late_release_risk(spark, large_dir).collect()
    assert len(scored) == len(plans) - len(training)
    assert all(0 < row.p_late < 1 for row in scored)
    assert all(
        (row.was_late is None) == (row.plan_at >= datetime(2024, 6, 16))
        for row in scored
    )
    labeled = [row for row in scored if row.was_late is not None]
    baseline = _brier_score(
        ((n_late[r.agency] + 10 * base_rate) / (n_total[r.agency] + 10), r.was_late)
        for r in labeled
    )
    assert _brier_score((row.p_late, row.was_late) for row in labeled) < baseline - 0.01


def test_late_release_risk_has_no_label_leakage(spark, medium_dir):
    releases = get_earliest_releases(Catalog(spark, medium_dir).tracker, texts=True)
    cutoff = date(2024, 3, 1)
    flipped = releases.withColumn(
        "on_time", F.col("on_time") != (F.to_date("plan_at") >= cutoff)
    )
    scores = [
        risk.predict_late_release_risk(df, cutoff, REPORT_DAY).drop("was_late")
        for df in (releases, flipped)
    ]
    assert Counter(scores[0].collect()) == Counter(scores[1].collect())


def test_late_release_risk_defaults_to_half_without_training_data(spark, example_dir):
    releases = get_earliest_releases(Catalog(spark, example_dir).tracker, texts=True)
    assert_rows_equal(
        risk.predict_late_release_risk(releases, date(2000, 1, 1), REPORT_DAY)
        .select("p_late")
        .distinct(),
        [(0.5,)],
    )


def _assess_snapshots(spark, data_dir):
    catalog = Catalog(spark, data_dir)
    pulls = get_complete_pulls(catalog.manifests)
    return (
        assess_assets_per_pull(catalog.inventory_snapshots, catalog.rules, pulls),
        pulls,
    )


def test_stale_risk_beats_cadence_and_freshness_baseline(spark, large_dir):
    assessed, pulls = _assess_snapshots(spark, large_dir)
    ids = sorted(pull.snapshot_id for pull in pulls.table.collect())
    states = {
        row[:2]: row[2:]
        for row in assessed.select(
            "snapshot_id", "uid", "cadence", "is_fresh"
        ).collect()
    }
    outcomes = {
        (ids[ids.index(pull) - 1], uid): not is_fresh
        for (pull, uid), (_, is_fresh) in states.items()
        if pull > ids[0]
    }
    history = defaultdict(list)
    for key, state in states.items():
        if key[0] < ids[-2] and key in outcomes:
            history[state].append(outcomes[key])
    rates = {state: fmean(labels) for state, labels in history.items()}

    scored = queries.stale_risk(spark, large_dir).collect()
    expected = [
        (uid, outcomes.get((pull, uid))) for pull, uid in states if pull == ids[-2]
    ]
    assert Counter((row.uid, row.stale_next) for row in scored) == Counter(expected)
    labeled = [row for row in scored if row.stale_next is not None]
    baseline = _brier_score(
        (rates.get(states[ids[-2], row.uid], 0.2), row.stale_next) for row in labeled
    )
    assert (
        _brier_score((row.p_stale, row.stale_next) for row in labeled)
        < baseline - 0.005
    )


def test_stale_risk_uses_only_the_date_of_the_latest_pull(spark, medium_dir):
    assessed, pulls = _assess_snapshots(spark, medium_dir)
    without_latest = assessed.filter(F.col("snapshot_id") < pulls.last_id)
    scores = [
        risk.predict_stale_risk(df, pulls).drop("stale_next")
        for df in (assessed, without_latest)
    ]
    assert Counter(scores[0].collect()) == Counter(scores[1].collect())


def test_suggest_frequency_matches_upload_day_count_baseline(spark, large_dir):
    rows = queries.suggest_frequency(spark, large_dir).collect()
    with connect_duckdb(large_dir) as connection:
        counts = connection.sql(
            "SELECT uid, count(DISTINCT updated_at::DATE) FROM asset_updates GROUP BY uid"
        )
        days = dict(counts.fetchall())
    datasets = (
        get_counted_assets(Catalog(spark, large_dir).inventory)
        .select("uid", "frequency")
        .collect()
    )
    eligible = (None, "", *suggestions.FREQUENCY_CLASSES)
    expected = [
        (uid, label or None, days[uid])
        for uid, label in datasets
        if uid in days and label in eligible
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)

    labeled = [row for row in rows if row.stated]
    label_counts = defaultdict(Counter)
    for row in labeled:
        label_counts[row.n_upload_days][row.stated] += 1
    accuracy = fmean(row.suggested == row.stated for row in labeled)
    assert (
        accuracy
        > sum(max(labels.values()) for labels in label_counts.values()) / len(labeled)
        - 0.01
    )
    assert fmean(row.confidence for row in labeled) == pytest.approx(accuracy, abs=0.03)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_suggest_agency_beats_majority_class_baseline(spark, request, size):
    rows = queries.suggest_agency(spark, request.getfixturevalue(size)).collect()
    labeled = [row for row in rows if row.agency != "Not filled out"]
    agency_counts = Counter(row.agency for row in labeled)
    assert len(labeled) < len(rows)
    assert all(
        row.suggested in agency_counts and 0 < row.confidence <= 1 for row in rows
    )
    accuracy = fmean(row.suggested == row.agency for row in labeled)
    assert accuracy > 4 * max(agency_counts.values()) / len(labeled)
    assert fmean(row.confidence for row in labeled) == pytest.approx(accuracy, abs=0.05)


def test_suggest_agency_has_no_label_leakage(spark):
    titles = [
        (f"u{n}", *pair)
        for n, pair in enumerate(
            [("Parks", "Tree Census"), ("Transit", "bus stops")] * 20
        )
    ]

    def predict_with_label(agency):
        datasets = make_df(
            spark,
            [*titles, ("probe", agency, "TREE oddity")],
            "uid string, agency string, name string",
        )
        return suggestions.suggest_agency(datasets).filter("uid = 'probe'").first()[2:]

    assert predict_with_label("Parks") == predict_with_label("Transit")
    assert predict_with_label("Not filled out")[0] == "Parks"


def test_suggest_agency_returns_null_without_training_data(spark):
    datasets = make_df(
        spark,
        [("a", "Not filled out", "Trees")],
        "uid string, agency string, name string",
    )
    assert_rows_equal(
        suggestions.suggest_agency(datasets), [("a", "Not filled out", None, None)]
    )


@pytest.mark.parametrize("size", ["small_dir", "large_dir"])
def test_peer_group_clustering_converges(spark, request, size):
    data_dir = request.getfixturevalue(size)
    scorecards = sorted(agency_scorecard(spark, data_dir).dropna().collect())
    rows = sorted(queries.agency_peer_groups(spark, data_dir).collect())
    assert [row.agency for row in rows] == [card.agency for card in scorecards]
    assert list(dict.fromkeys(row.peer_group for row in rows)) == [1, 2, 3, 4, 5]

    raw = np.array(
        [
            (np.log1p(card[1]), np.log1p(max(card[2], 0)), card[3], card[4])
            for card in scorecards
        ]
    )
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    groups = np.array([row.peer_group - 1 for row in rows])
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(5)])
    distances = np.linalg.norm(points - centroids[groups], axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == groups
        )
        >= 0.98
    )
    assert np.sum(distances**2) <= 0.65 * np.sum(points**2)


@pytest.mark.parametrize(
    "ratios", [[0.5], [0.5, 0.5], [0.1, 0.1, 0.1 + 1e-9, 0.9], [0, 1e-9, 2e-9, 3e-9, 1]]
)
def test_few_distinct_points_get_one_cluster_each(spark, ratios):
    scorecards = [
        (f"agency {n}", 3, -7, float(ratio), 0.1) for n, ratio in enumerate(ratios)
    ]
    groups = peers.cluster_peer_groups(
        make_df(spark, [*scorecards, ("unrated", 1, 1, None, 0.5)], SCORECARD_SCHEMA)
    )
    assert_rows_equal(
        groups,
        [(card[0], sorted(set(ratios)).index(card[3]) + 1, 0.0) for card in scorecards],
    )


def _track_fit_partitions(monkeypatch, estimator):
    """Patch `estimator.fit` and return a list that records the number of non-empty training partitions per call."""
    original_fit, partition_counts = estimator.fit, []

    def fit_spy(self, df):
        partition_counts.append(len(set(df.select(F.spark_partition_id()).collect())))
        return original_fit(self, df)

    monkeypatch.setattr(estimator, "fit", fit_spy)
    return partition_counts


def test_regression_fits_small_scale_features_across_multiple_partitions(
    spark, monkeypatch
):
    partition_counts = _track_fit_partitions(monkeypatch, LogisticRegression)
    counts = [
        (True, 0.004, 9 * 10**5),
        (False, 0.004, 10**5),
        (True, -0.004, 10**5),
        (False, -0.004, 9 * 10**5),
    ]
    training_df = make_df(spark, counts, "outcome boolean, x double, count long")
    intercept, weight = regression._fit_logistic_regression(
        training_df, [F.col("x")], 2 * 10**6
    )
    probability = 1 / (1 + np.exp(-intercept - 0.004 * weight))
    # At the optimum, the log-likelihood gradient cancels the penalty gradient from the standard normal prior.
    assert weight == pytest.approx(2 * 10**6 * 0.004 * (0.9 - probability), rel=0.01)
    assert min(partition_counts) > 1


def test_peer_group_fit_is_parallel_and_independent_of_input_partitioning(
    spark, monkeypatch
):
    partition_counts = _track_fit_partitions(monkeypatch, KMeans)
    scorecards = make_df(
        spark,
        [(f"agency {n}", n, n**3, n % 7 / 7, n % 3 / 3) for n in range(40)],
        SCORECARD_SCHEMA,
    )
    first, second = (
        sorted(peers.cluster_peer_groups(scorecards.repartition(n)).collect())
        for n in (1, 5)
    )
    assert first == second
    assert min(partition_counts) > 1


def _detect_upload_anomalies(spark, tmp_path, logs, frequency=None):
    """Run anomaly detection on synthetic logs that map each asset uid to its (day, row count) uploads."""
    entries = [
        (uid, datetime(*day.timetuple()[:3], 9), size)
        for uid, log in logs.items()
        for day, size in log
    ]
    uploads = [
        {"update_id": update_id, "uid": uid, "updated_at": timestamp, "row_count": size}
        for update_id, (uid, timestamp, size) in enumerate(entries)
    ]
    assets = [
        {"uid": uid, "type": "dataset", "update_updatefrequency": frequency}
        for uid in logs
    ]
    data_dir = write_tables(
        tmp_path, asset_inventory=assets, asset_updates=uploads + uploads[:1] * 20
    )
    return queries.unusual_update_patterns(spark, data_dir)


def test_detects_injected_anomalies_without_false_positives(spark, tmp_path):
    days = [REPORT_DAY - timedelta(2 * offset) for offset in reversed(range(30))]
    steady = [(day, 10_000 + 10 * step) for step, day in enumerate(days)]
    logs = {
        "steady": steady,
        "never_changing": [(day, 500) for day in days],
        "growing_slowly": [
            (day, 500 + (step + 3) // 7) for step, day in enumerate(days)
        ],
        "without_sizes": [(day, None) for day in days],
        "slower_than_the_others": steady[1::14],
        "long_silence": steady[:5] + steady[15:],
        "gone_silent": steady[:15],
        "upload_storm": steady + steady[15:16] * 9,
        "size_jump": steady[:15] + [(day, size * 3) for day, size in steady[15:]],
        "size_fall": steady[:15] + [(day, size // 3) for day, size in steady[15:]],
        "empty_upload": [*steady[:15], (days[15], steady[14][1]), *steady[16:]],
    }
    assert_rows_equal(
        _detect_upload_anomalies(spark, tmp_path, logs).select("uid", "pattern", "day"),
        [
            (uid, uid, REPORT_DAY if uid == "gone_silent" else days[15])
            for uid in list(logs)[5:]
        ],
    )


@pytest.mark.parametrize("n_steady", [2, 40])
def test_detects_anomalies_with_only_three_uploads(spark, tmp_path, n_steady):
    days = [REPORT_DAY - timedelta(offset) for offset in (65, 35, 5)]
    sizes = {f"steady {i}": (1000, 1010 + i, 1020 + 2 * i) for i in range(n_steady)}
    sizes |= {
        "size_fall": (1000, 1010, 300),
        "empty_upload": (1000, 1010, 1010),
        "static": (7, 7, 7),
    }
    logs = {uid: list(zip(days, row_counts)) for uid, row_counts in sizes.items()}
    assert_rows_equal(
        _detect_upload_anomalies(spark, tmp_path, logs, "Monthly").select(
            "uid", "pattern", "day"
        ),
        [(uid, uid, days[2]) for uid in ("size_fall", "empty_upload")],
    )


def test_prolonged_frozen_size_is_still_flagged(spark, tmp_path):
    days = [REPORT_DAY - timedelta(offset) for offset in reversed(range(91))]
    logs = {
        str(n): [(day, 1000 + min(step, 90 - n)) for step, day in enumerate(days)]
        for n in (0, 10, 30, 80)
    }
    detected = _detect_upload_anomalies(spark, tmp_path, logs).collect()
    assert Counter(row.uid for row in detected if row.pattern != "frozen_size") == {
        "10": 10,
        "30": 30,
        "80": 80,
    }
    frozen = {
        (row.uid, row.day, row.observed)
        for row in detected
        if row.pattern == "frozen_size"
    }
    assert frozen == {(str(n), REPORT_DAY, n) for n in (10, 30, 80)}


def _count_upload_days_per_task(run_query):
    """Return the query result and the number of upload days in each task that evaluates a window over `uid`."""
    days_per_task = []

    def record_partition_sizes(df):
        if "windowspecdefinition(uid" in physical_plan(df):
            days_per_task.extend(
                Counter(
                    row[-1] for row in df.select("*", F.spark_partition_id()).collect()
                ).values()
            )

    with before_each_write(record_partition_sizes):
        return run_query(), days_per_task


@pytest.mark.parametrize("n_datasets", [100, 800])
def test_task_size_stays_bounded_as_dataset_count_grows(
    spark, tmp_path, monkeypatch, n_datasets
):
    monkeypatch.setattr(anomalies, "UPLOADS_PER_TASK", 200)
    steady = [
        (REPORT_DAY - timedelta(offset), 1000 - offset) for offset in reversed(range(6))
    ]
    logs = {f"steady {i}": steady for i in range(n_datasets)}
    logs["feed"] = steady + [(REPORT_DAY, size) for size in [*range(2501, 3001), None]]
    detected, days_per_task = _count_upload_days_per_task(
        lambda: _detect_upload_anomalies(spark, tmp_path, logs)
    )
    assert sum(days_per_task) == 6 * len(logs) and max(days_per_task) <= 400
    assert "Sort" not in physical_plan(detected)
    expected = [("feed", "upload_storm", 502.0), ("feed", "size_jump", 3000.0)]
    assert_rows_equal(detected.select("uid", "pattern", "observed"), expected)


def test_later_updates_yield_expected_anomaly_types_at_a_low_rate(spark, medium_dir):
    detected = queries.later_update_patterns(spark, medium_dir).collect()
    assert {
        "long_silence",
        "size_fall",
        "size_jump",
        "empty_upload",
        "frozen_size",
    } <= {row.pattern for row in detected}
    assert min(row.day for row in detected) > REPORT_DAY
    assert (
        len(detected) < 0.25 * Catalog(spark, medium_dir).table("later_updates").count()
    )


def test_task_count_accounts_for_later_updates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(anomalies, "UPLOADS_PER_TASK", 200)
    uids = ["size_fall", *(f"steady {i}" for i in range(500))]
    timestamps = [
        datetime(*REPORT_DAY.timetuple()[:3], 9) + timedelta(offset)
        for offset in range(10)
    ]
    entries = [
        (uid, timestamp, 1000 + step)
        for step, timestamp in enumerate(timestamps)
        for uid in uids
    ]
    uploads = [
        {"update_id": update_id, "uid": uid, "updated_at": timestamp, "row_count": size}
        for update_id, (uid, timestamp, size) in enumerate(entries)
    ]
    uploads[0]["row_count"] = 3000
    assets = [{"uid": uid, "type": "dataset"} for uid in uids]
    earlier = uploads[: len(uids)]
    later = uploads[len(uids) :]
    data_dir = write_tables(
        tmp_path, asset_inventory=assets, asset_updates=earlier, later_updates=later
    )
    detected, days_per_task = _count_upload_days_per_task(
        lambda: queries.later_update_patterns(spark, data_dir, timestamps[-1].date())
    )
    assert sum(days_per_task) == len(uploads) and max(days_per_task) <= 400
    assert "Sort" not in physical_plan(detected)
    assert_rows_equal(
        detected.select("uid", "pattern", "day"),
        [("size_fall", "size_fall", timestamps[1].date())],
    )


@pytest.mark.parametrize(("n_splits", "copy_every"), [(1, 100), (100, 3)])
def test_sort_partitions_stay_bounded_with_large_splits_or_skewed_duplicates(
    spark, monkeypatch, n_splits, copy_every
):
    partition_sizes = []
    original_top_rows = joins.top_rows

    def top_rows_spy(df, *args):
        partition_sizes.extend(
            Counter(
                row[-1] for row in df.select("*", F.spark_partition_id()).collect()
            ).values()
        )
        return original_top_rows(df, *args)

    monkeypatch.setattr(joins, "top_rows", top_rows_spy)
    monkeypatch.setattr(anomalies, "UPLOADS_PER_TASK", 200)
    ids = spark.range(6000, numPartitions=n_splits).selectExpr(
        f"IF(id % {copy_every} = 0, 0, id) AS update_id"
    )
    uploads = ids.selectExpr(
        "*",
        "string(update_id % 7) AS uid",
        f"TIMESTAMP_NTZ '{REPORT_DAY}' AS updated_at",
        "update_id AS row_count",
    )
    distinct_ids = [
        update_id
        for update_id in range(6000)
        if update_id == 0 or update_id % copy_every
    ]
    sizes = {
        str(uid): [update_id for update_id in distinct_ids if update_id % 7 == uid]
        for uid in range(7)
    }
    assert_rows_equal(
        anomalies._aggregate_daily_uploads(uploads),
        [
            (uid, REPORT_DAY, len(row_counts), max(row_counts))
            for uid, row_counts in sizes.items()
        ],
    )
    assert max(partition_sizes) <= 400
