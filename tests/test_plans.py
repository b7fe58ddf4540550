"""Check physical plans for performance problems that would not show up on small inputs."""

import re
import time

import pytest
from pyspark.sql import functions as F

from shelflife import Catalog, Pull
from shelflife.jobs.archive import archive_pull
from shelflife.jobs.publish import publish
from shelflife.operators.exports import accepted_records, parse_records
from shelflife.operators.pulls import join_pull_sequence, build_pull_sequence
from shelflife.plans.learning.queries import late_release_risk
from shelflife.plans.quantity.queries import counted_assets, published_parents
from shelflife.plans.reports.queries import agency_scorecard, source_recency
from shelflife.streaming import families
from tests.example import AS_OF
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_rows_equal,
    before_each_write,
    physical_plan,
    records_read,
    settings,
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def test_scorecard_prunes_long_text_columns(cluster, small_dir):
    columns = " ".join(
        re.findall(
            r"ReadSchema: (\S+)", physical_plan(agency_scorecard(cluster, small_dir))
        )
    )
    assert "row_count" in columns
    assert not re.search(
        r"\b(name|url|url1|dataset|dataset_description|update_datemadepublic):", columns
    )


def test_scorecard_reads_each_tracker_row_once_and_joins_sources_once(
    cluster, small_dir
):
    plan = physical_plan(agency_scorecard(cluster, small_dir))
    scans = [line for line in plan.splitlines() if "release_tracker.parquet" in line]
    assert sorted("IsNull(u_id)" in scan for scan in scans) == [False, True]
    assert all("In(release_status" in scan for scan in scans)
    assert plan.count("FullOuter") == 1


def test_counted_assets_pushes_down_type_filter(cluster, small_dir):
    scans = re.findall(
        r"PushedFilters: .*row_count", physical_plan(counted_assets(cluster, small_dir))
    )
    assert scans and all("In(type, [dataset,filter,map])" in scan for scan in scans)


def test_source_recency_pushes_down_uid_filter(spark, small_dir):
    assert "In(uid, [meta-inv1,meta-trk1])" in physical_plan(
        source_recency(spark, small_dir)
    )


def test_archived_pull_prunes_other_snapshot_partitions(spark, example_dir, output):
    for _ in range(2):
        archive_pull(Catalog(spark, example_dir), output, AS_OF)
    plan = physical_plan(Pull.archived(Catalog(spark, output.root), 2, AS_OF).tallies())
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all(
        "= 2" in condition for condition in partition_filters
    )


def test_long_pull_sequence_plans_quickly_and_prunes_partitions(
    spark, example_dir, output
):
    for _ in range(2):
        archive_pull(Catalog(spark, example_dir), output, AS_OF)
    snapshots = Catalog(spark, output.root).inventory_snapshots
    pulls = build_pull_sequence(
        spark.range(2, 250_002).select(
            F.col("id").alias("snapshot_id"), F.lit(AS_OF).alias("as_of")
        )
    )
    start = time.perf_counter()
    plan = physical_plan(join_pull_sequence(snapshots, pulls))
    assert time.perf_counter() - start < 3 and len(plan) < 5000
    assert re.search(r"PartitionFilters: \[[^]]*>= 2\)[^]]*<= 250001\)", plan)
    assert_rows_equal(
        join_pull_sequence(snapshots, pulls)
        .select("snapshot_id", "next_id")
        .distinct(),
        [(2, 3)],
    )


def _capture_all_plans(run):
    """Run a query or job and return the physical plans of all its writes and of its result DataFrame."""
    plans = []
    with before_each_write(lambda df: plans.append(physical_plan(df))):
        plans.append(physical_plan(run()))
    return "\n".join(plans)


def test_publish_and_published_parents_classify_inventory_once(
    cluster, small_dir, output
):
    pull = Pull.current(Catalog(cluster, small_dir), AS_OF)
    for run in (
        lambda: publish(pull, output).read("agency"),
        lambda: published_parents(cluster, small_dir),
    ):
        assert 0 < _capture_all_plans(run).count("asset_inventory.parquet") <= 4


def test_late_release_risk_prunes_description_and_url_columns(spark, small_dir):
    columns = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            _capture_all_plans(lambda: late_release_risk(spark, small_dir)),
        )
    )
    assert "dataset:" in columns and not re.search("dataset_description|url1", columns)


def test_small_change_batch_avoids_full_scan_of_families(spark, large_dir, output):
    inventory = Catalog(spark, large_dir).inventory
    sample_df = (
        inventory.filter("parent_uid IS NULL").orderBy(F.xxhash64("uid")).limit(10)
    )
    changed_df = spark.createDataFrame(sample_df.toArrow())
    with output.next_edition() as draft:
        families.store_families(inventory, draft)
        with records_read(spark) as n_read:
            affected_df, _ = families.apply_family_changes(
                changed_df.select("uid"), changed_df, draft
            )
        assert 10 <= affected_df.count() <= n_read() < inventory.count() / 5

        with settings(spark, CLUSTER_LIKE_SETTINGS):
            assert_rows_equal(
                families.apply_family_changes(
                    changed_df.select("uid"), changed_df, draft
                )[0],
                affected_df.collect(),
            )


def test_only_changed_families_are_rewritten_as_plain_parquet(spark, output):
    def make_assets(*rows):
        null_columns = {
            name: F.lit(None).cast("string")
            for name in families.MEMBER_COLUMNS
            if not name.endswith("uid")
        }
        return spark.createDataFrame(
            list(rows), "uid string, parent_uid string"
        ).withColumns(null_columns)

    with output.next_edition() as draft:
        families.store_families(
            make_assets(("a", None), ("moved", "a"), ("gone", "a"), ("apart", None)),
            draft,
        )
    previous_folders = output.current().folders(families.FAMILIES)
    with output.next_edition() as draft:
        families.apply_family_changes(
            make_assets(("moved", "b"), ("gone", None)).select("uid"),
            make_assets(("moved", "b")),
            draft,
        )
        families.apply_family_changes(make_assets().select("uid"), make_assets(), draft)
    folders = output.current().folders(families.FAMILIES)
    expected = [("a", "a"), ("apart", "apart"), ("b", "moved"), ("moved", "moved")]
    assert_rows_equal(spark.read.parquet(*folders).select("family_id", "uid"), expected)
    assert_rows_equal(
        spark.read.parquet(*set(folders) & set(previous_folders)).select("uid"),
        [("apart",)],
    )


def test_raw_records_are_parsed_once(spark, small_dir):
    accepted = accepted_records(
        parse_records(Catalog(spark, small_dir).table("inventory_export"))
    )
    assert physical_plan(accepted).count("from_json") == 1
