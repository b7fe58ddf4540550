"""Tests that streaming queries match their batch definitions regardless of micro-batch boundaries or restarts."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelflife import Catalog, OutputFolder
from shelflife.jobs.archive import archive_pull
from shelflife.plans.directory import discover_queries
from shelflife.sources.files import SharedPath
from shelflife.streaming import uploads
from shelflife.streaming.refresh import start_report_refresh
from tests.awkward import generate_edge_case_tables
from tests.example import AS_OF, EXPECTED_SCORECARD
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    settings,
    stopping_at,
    write_table,
    write_tables,
)

QUERIES = discover_queries()
SOURCE_BY_STREAM = {
    "stream_export_ingest": "inventory_export",
    "stream_inventory_upserts": "inventory_changes",
    "stream_agency_metrics": "inventory_changes",
    "stream_vocabulary_alerts": "inventory_changes",
    "stream_release_arrivals": "inventory_changes",
    "stream_daily_updates": "asset_updates",
    "stream_missed_updates": "asset_updates",
    "stream_update_bursts": "asset_updates",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_stream_without_input_files_produces_empty_tables(spark, tmp_path, output):
    (tmp_path / "asset_updates.parquet").mkdir()
    uploads.start_update_bursts(Catalog(spark, tmp_path), output).awaitTermination()
    assert_rows_equal(output.read(uploads.BURSTS), [])


@pytest.mark.parametrize(
    "notes", [{"batch_id": 5}, {"batch_id": 0, "stream_id": "of a lost checkpoint"}]
)
def test_stream_fails_when_checkpoint_does_not_match_output(
    spark, awkward_dir, output, notes
):
    with output.next_edition(**notes):
        pass
    with pytest.raises(Exception, match="does not belong to its tables"):
        uploads.start_update_bursts(
            Catalog(spark, awkward_dir), output
        ).awaitTermination()


def _make_upload(update_id, updated_at):
    return {
        "update_id": update_id,
        "uid": "a",
        "updated_at": updated_at,
        "received_at": updated_at,
    }


def test_late_upload_merges_two_bursts_within_one_run(spark, tmp_path, output):
    event_times = [
        datetime(2024, 6, 1, 23) + timedelta(minutes=30 * i) for i in range(5)
    ]
    for part, indices in enumerate([(0, 1), (3, 4), (2, 4)]):
        write_table(
            tmp_path,
            "asset_updates",
            [_make_upload(i, event_times[i]) for i in indices],
            part,
        )
    stream = uploads.start_update_bursts(
        Catalog(spark, tmp_path, max_files_per_batch=1), output
    )
    stream.awaitTermination()
    assert output.current().notes == {"stream_id": str(stream.id), "batch_id": 2}
    assert_rows_equal(
        output.read(uploads.BURSTS),
        [("a", event_times[0], event_times[4], 5, None, None)],
    )


def test_missed_update_raises_alert_and_late_upload_retracts_it(
    spark, tmp_path, output
):
    asset = {
        "uid": "a",
        "datasetinformation_agency": "A",
        "type": "dataset",
        "update_updatefrequency": "Weekly",
    }
    write_tables(
        tmp_path,
        asset_inventory=[asset],
        asset_updates=[_make_upload(1, datetime(2024, 6, 1, 9))],
    )
    uploads.start_missed_updates(Catalog(spark, tmp_path), output).awaitTermination()
    assert_rows_equal(uploads.read_alerts(output.current(), date(2024, 6, 7)), [])
    assert_rows_equal(
        uploads.read_alerts(output.current(), date(2024, 6, 8)),
        [("a", date(2024, 6, 1), "A", date(2024, 6, 8), None)],
    )

    write_table(
        tmp_path, "asset_updates", [_make_upload(2, datetime(2024, 6, 8, 23))], part=1
    )
    os.utime(tmp_path / "asset_updates.parquet" / "part-1.parquet", (1e9, 1e9))
    uploads.start_missed_updates(Catalog(spark, tmp_path), output).awaitTermination()
    assert_rows_equal(uploads.read_alerts(output.current(), date(2024, 6, 14)), [])


def test_reports_only_advance_to_newer_valid_snapshot(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=4)
    manifests = {row["snapshot_id"]: row for row in tables.pop("pull_manifests")}
    data_dir = write_tables(tmp_path / "input", **tables)

    def refresh():
        return QUERIES["refresh_reports"](spark, data_dir, output.root)

    states = []
    for part, snapshot_ids in enumerate([(3, 5), (1, 2, 9), (8,), (6, 8)]):
        write_table(
            Path(data_dir),
            "pull_manifests",
            [manifests[snapshot_id] for snapshot_id in snapshot_ids],
            part,
        )
        if snapshot_ids == (8,):
            with stopping_at(SharedPath, "create"):
                refresh()
            assert output.current().notes["snapshot_id"] == 2
        assert_matches_sql_definition(refresh(), "refresh_reports", data_dir)
        states.append(
            (output.current().number, output.current().notes.get("snapshot_id"))
        )
    assert states == [(0, None), (1, 2), (2, 8), (2, 8)]


def test_running_refresh_picks_up_newly_archived_snapshots(
    spark, example_dir, tmp_path, output
):
    source = Catalog(spark, example_dir)
    archive = OutputFolder(spark, tmp_path / "archive")
    archive_pull(source, archive, date(2024, 1, 1))
    stream = start_report_refresh(
        Catalog(spark, archive.root), output, every="200 milliseconds"
    )
    try:
        stream.processAllAvailable()
        assert output.current().notes["as_of"] == "2024-01-01"
        archive_pull(source, archive, AS_OF)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(output.read("agency"), EXPECTED_SCORECARD)
