"""CLI tests, run in-process using the test Spark session."""

import json
from datetime import date
from pathlib import Path

import pytest

from shelflife import OutputFolder
from shelflife.cli import EXIT_BAD_INPUT, EXIT_REFUSED, STREAMS, main
from shelflife.plans.directory import discover_queries
from tests.example import EXPECTED_DEV_SCORECARD, EXPECTED_SCORECARD
from tests.support import assert_rows_equal, write_tables

DAY = ["--as-of", "2024-06-30"]


def test_publish_and_status(example_dir, output, capsys):
    io_args = ["--input", example_dir, "--output", output.root]
    assert (
        main(
            [
                "publish",
                *io_args,
                *DAY,
                "--rules",
                "dev",
                "--format",
                "json",
                "--target",
                "trial",
            ]
        )
        == 0
    )
    assert_rows_equal(output.child("trial").read("agency"), EXPECTED_DEV_SCORECARD)

    main(["status", "--output", output.child("trial").root])
    status = json.loads(capsys.readouterr().out)
    assert status["notes"] == {"as_of": "2024-06-30", "rules": "dev"}
    assert output.spark.read.json(status["tables"]["agency"]).count() == len(
        EXPECTED_DEV_SCORECARD
    )


def test_invalid_pull_returns_refused_exit_code(tmp_path, output):
    tracker_rows = [{"release_status": "Released", "release_date": "soon"}]
    data_dir = write_tables(
        tmp_path / "input", asset_inventory=[], release_tracker=tracker_rows
    )
    assert (
        main(["publish", "--input", data_dir, "--output", output.root]) == EXIT_REFUSED
    )


def test_missing_table_returns_bad_input_exit_code(tmp_path, output):
    assert (
        main(["publish", "--input", str(tmp_path), "--output", output.root])
        == EXIT_BAD_INPUT
    )


@pytest.mark.parametrize("command", [["refresh", "--once"], ["publish-archive"]])
def test_publish_from_archive(example_dir, tmp_path, output, command):
    archive_dir = str(tmp_path / "archive")
    main(["archive", "--input", example_dir, "--output", archive_dir, *DAY])
    main(
        [
            *command,
            "--input",
            archive_dir,
            "--output",
            output.root,
            "--keep-editions",
            "1",
        ]
    )
    assert_rows_equal(output.read("agency"), EXPECTED_SCORECARD)


def test_thin_archive_prints_expired_snapshot_paths(example_dir, output, capsys):
    for as_of in ("2024-01-01", "2024-01-02"):
        main(
            [
                "archive",
                "--input",
                example_dir,
                "--output",
                output.root,
                "--as-of",
                as_of,
            ]
        )
    capsys.readouterr()
    assert (
        main(["thin-archive", "--output", output.root, *DAY, "--keep-days", "7"]) == 0
    )
    expired_files = {
        path
        for line in capsys.readouterr().out.splitlines()
        for path in Path(line).rglob("part-*")
    }
    assert (
        expired_files == set(Path(output.root).rglob("snapshot_id=1/part-*")) != set()
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("sheets", "datasets"),
        ("ingest", "quarantine"),
        ("ingest-records", "inventory_records"),
        ("publish-exports", "prod/agency"),
        ("backfill", "scorecards"),
        ("asset-history", "asset_versions"),
        ("date-rejects", "date_rejects"),
        ("merge-changes", "asset_inventory"),
        ("upsert-scorecard", "scorecard"),
    ],
)
def test_each_job_writes_its_table(spark, small_dir, output, command, table):
    assert main([command, "--input", small_dir, "--output", output.root]) == 0
    root, _, table_name = f"{output.root}/{table}".rpartition("/")
    assert not OutputFolder(spark, root).read(table_name).isEmpty()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_once_processes_available_data_and_exits(small_dir, output, name):
    assert (
        main(["stream", name, "--input", small_dir, "--output", output.root, "--once"])
        == 0
    )
    assert output.current().notes["batch_id"] == 0


def test_compact_and_replay_stream_quarantine(spark, small_dir, output):
    io_args = ["--input", small_dir, "--output", output.root]
    main(["stream", "export-ingest", *io_args, "--once"])
    quarantined_rows = output.read("quarantine").collect()
    assert main(["compact", "quarantine", "--output", output.root]) == 0
    assert_rows_equal(spark.read.parquet(f"{output.root}/quarantine"), quarantined_rows)
    assert main(["replay-quarantine", *io_args]) == 0
    assert spark.read.parquet(f"{output.root}/quarantine").count() < len(
        quarantined_rows
    )


def test_query_prints_results_as_of_today_by_default(spark, example_dir, capsys):
    main(["query", "source_recency", "--input", example_dir])
    assert str(date.today()) in capsys.readouterr().out


def test_query_saves_results_with_rule_overrides(example_dir, tmp_path, output):
    overrides_path = tmp_path / "overrides.json"
    overrides_path.write_text('{"grace_days": 15}')
    options = ["--input", example_dir, *DAY, "--overrides", str(overrides_path)]
    main(["query", "overall_summary", *options, "--save-to", output.root])
    assert_rows_equal(
        output.read("overall_summary").select("on_time_ratio"), [(4 / 9,)]
    )
    with pytest.raises(SystemExit, match="does not take other rules"):
        main(["query", "lineage_roots", *options])


def test_streaming_query_resumes_from_work_dir(small_dir, output):
    for as_of in ("2024-05-01", "2024-06-30"):
        main(
            [
                "query",
                "stream_missed_updates",
                "--input",
                small_dir,
                "--work-dir",
                output.root,
                "--as-of",
                as_of,
            ]
        )
    assert len(output.current().folders("update_alerts")) == 1


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)
