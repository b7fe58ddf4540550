"""Tests for scans, shuffles and edge-case rows in jobs over archived pulls. All data is synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelflife import Catalog, Pull
from shelflife.jobs import publish
from shelflife.jobs.archive import archive_pull, import_snapshots
from shelflife.jobs.splitting import partition_by_pull
from shelflife.operators import pulls
from shelflife.plans.history.queries import snapshot_diff
from shelflife.sources.scratch import new_folder
from tests.example import AS_OF, INVENTORY, TRACKER
from tests.support import (
    assert_rows_equal,
    before_each_write,
    get_file_mtimes,
    physical_plan,
    settings,
    write_tables,
)


def _make_manifests(*snapshot_ids, status="complete"):
    return [
        {"snapshot_id": snapshot_id, "as_of": AS_OF, "pull_status": status}
        for snapshot_id in snapshot_ids
    ]


def _make_assets(*rows):
    return [dict(zip(("snapshot_id", "uid", "name"), row)) for row in rows]


def _capture_write_plans(spark, run_job, table_name):
    """Run a job and return the physical plans of the writes that scan the given input table."""
    plans = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        with before_each_write(lambda df: plans.append(physical_plan(df))):
            run_job()
    return [plan for plan in plans if f"{table_name}.parquet" in plan]


@pytest.fixture(scope="module")
def three_pulls_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("pulls"),
        pull_manifests=_make_manifests(1, 2, 3),
        inventory_snapshots=[
            row | {"snapshot_id": n} for n in (1, 2, 3) for row in INVENTORY[: 3 * n]
        ],
        tracker_snapshots=[
            row | {"snapshot_id": n} for n in (1, 2, 3) for row in TRACKER
        ],
    )


def test_publish_scans_unpartitioned_archive_once_per_split(
    spark, three_pulls_dir, output, monkeypatch
):
    monkeypatch.setattr(publish, "PULLS_PER_SPLIT", 2)
    source = Catalog(spark, three_pulls_dir)
    plans = "\n".join(
        _capture_write_plans(
            spark, lambda: publish.publish_archive(source, output), "_snapshots"
        )
    )
    assert (
        plans.count("inventory_snapshots.parquet")
        == plans.count("tracker_snapshots.parquet")
        == 2
    )
    assert not get_file_mtimes(Path(new_folder(spark).removeprefix("file:")).parent)
    for n in (1, 2, 3):
        edition = output.edition(n)
        assert edition.notes["snapshot_id"] == n
        assert_rows_equal(
            edition.read("value_profiles")
            .filter("field = 'type'")
            .groupBy()
            .sum("n_rows"),
            [(3 * n,)],
        )


def test_partition_by_pull_preserves_nulls_duplicates_empty_pulls_rules_and_conf(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        inventory_snapshots=_make_assets(
            (1, "a", ""), (1, "a", ""), (1, None, None), (None, "b", "x"), (4, "c", "x")
        ),
        tracker_snapshots=[{"snapshot_id": 2}, {"snapshot_id": 2}, {"u_id": "a"}],
        cadence_rules=[{"frequency_label": "Daily ", "prod_limit_hours": 1}],
    )
    source = Catalog(spark, data_dir)
    snapshot_ids = [None, 1, 2, 3]
    original_conf = spark.conf.getAll
    partitioned = partition_by_pull(source, snapshot_ids)
    assert spark.conf.getAll == original_conf
    assert partitioned.inventory_snapshots.count() == 3
    assert_rows_equal(partitioned.rules, source.rules.collect())
    for snapshot_id in snapshot_ids:
        actual, expected = (
            Pull.archived(catalog, snapshot_id, AS_OF)
            for catalog in (partitioned, source)
        )
        assert_rows_equal(actual.inventory, expected.inventory.collect())
        assert_rows_equal(actual.tracker, expected.tracker.collect())


def test_already_partitioned_archive_is_not_copied(spark, example_dir, output):
    archive_pull(Catalog(spark, example_dir), output, AS_OF)
    archive_catalog = Catalog(spark, output.root)
    assert partition_by_pull(archive_catalog, [1]) is archive_catalog


def _get_asset_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle whose first key is `uid`."""
    return [
        re.findall(r"(\w+)#", key)
        for key in re.findall(r"Exchange hashpartitioning\((uid#[^)]*)\)", plan)
    ]


def test_snapshot_diff_shuffles_and_sorts_by_asset_once(cluster, large_dir):
    plan = physical_plan(snapshot_diff(cluster, large_dir))
    assert _get_asset_shuffle_keys(plan) == [["uid"]]
    assert plan.count("Sort [uid#") == 1


@pytest.mark.parametrize("n_copies", [2, 20_000])
def test_snapshot_diff_keeps_null_uids_and_ignores_duplicates_and_failed_pulls(
    cluster, tmp_path, n_copies
):
    duplicate_rows = [(1, "a", None), (2, None, "y")] * n_copies
    unique_rows = [
        (2, "a", ""),
        (3, "a", "failed"),
        (5, "a", ""),
        (1, None, "x"),
        (None, "b", "x"),
    ]
    data_dir = write_tables(
        tmp_path,
        pull_manifests=_make_manifests(1, 2, 2, 4, 5)
        + _make_manifests(3, status="failed"),
        inventory_snapshots=_make_assets(*duplicate_rows, *unique_rows),
    )
    assert_rows_equal(
        snapshot_diff(cluster, data_dir),
        [
            (2, "a", 1, "changed", "name"),
            (2, None, 1, "changed", "name"),
            (4, "a", 2, "removed", None),
            (4, None, 2, "removed", None),
            (5, "a", 4, "added", None),
        ],
    )


def test_repartition_by_asset_scales_with_row_count_and_avoids_skew_from_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(pulls, "MIN_TASK_ROWS", 500)
    monkeypatch.setattr(pulls, "MAX_TASK_ROWS", 2000)
    uid = F.when(F.col("id") % 5 > 0, F.col("id").cast("string"))
    df = pulls.repartition_by_asset(
        spark.range(50_000).select(F.lit(1).alias("snapshot_id"), uid.alias("uid"))
    )
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_001 and max(partition_sizes) <= 2000


def test_import_shuffles_by_uid_only_with_no_sort_before_shuffle(
    cluster, large_dir, output
):
    source = Catalog(cluster, large_dir)
    [plan] = _capture_write_plans(
        cluster, lambda: import_snapshots(source, output), "inventory_snapshots"
    )
    assert _get_asset_shuffle_keys(plan) == [["uid"]]
    assert "Sort" not in plan.partition("Exchange")[2]


def test_import_deduplicates_assets_per_pull_and_keeps_all_tracker_rows(
    cluster, tmp_path, output
):
    assets = [(1, "a", "x"), (2, "a", "x"), (1, None, None), (2, "", "")]
    conflicting_rows = [(2, "b", "one"), (2, "b", "other")]
    data_dir = write_tables(
        tmp_path / "input",
        pull_manifests=_make_manifests(1, 1, 3),
        inventory_snapshots=_make_assets(
            *assets * 2, *conflicting_rows, *[(1, None, None)] * 20_000
        ),
        tracker_snapshots=[{"snapshot_id": 1}] * 2,
    )
    assert import_snapshots(Catalog(cluster, data_dir), output) == {1, 2, 3}
    archive_catalog = Catalog(cluster, output.root)
    inventory_df = archive_catalog.inventory_snapshots.select(
        "snapshot_id", "uid", "name"
    )
    assert_rows_equal(
        inventory_df.replace("other", "one"), [*assets, conflicting_rows[0]]
    )
    assert archive_catalog.tracker_snapshots.count() == 2
