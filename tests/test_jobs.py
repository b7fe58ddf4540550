"""Tests for batch job output after successful runs, reruns, validation errors and mid-run failures."""

import csv
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelflife import DEV, PRODUCTION, Catalog, Pull
from shelflife.jobs import archive, history, ingest, merge, sheets
from shelflife.jobs.publish import REPORT_TABLES, PullRefused, run_reports
from shelflife.plans.history.queries import upsert_scorecard
from shelflife.plans.publishing.queries import (
    publish_dev_reports,
    publish_reports,
    publish_with_date_forms,
)
from shelflife.sources.output import Draft
from tests.awkward import generate_edge_case_tables
from tests.example import (
    AS_OF,
    EXPECTED_DEV_SCORECARD,
    INVENTORY,
    EXPECTED_SCORECARD,
    TRACKER,
)
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_file_mtimes,
    stopping_at,
    write_table,
    write_tables,
)

QUERY_BY_OUTPUT_TABLE = {
    "citywide": "overall_summary",
    "agency": "agency_scorecard",
    "datasets": "dataset_detail",
    "datasets_not_released": "overdue_backlog",
    "dates": "source_recency",
    "value_profiles": "value_profiles",
    "unrecognized_frequencies": "unrecognized_frequencies",
}


def test_dev_run_does_not_modify_production_output(spark, example_dir, output):
    run_reports(spark, example_dir, output.root, AS_OF)
    prod_mtimes = get_file_mtimes(f"{output.root}/prod")
    run_reports(spark, example_dir, output.root, AS_OF, policy=DEV)
    assert get_file_mtimes(f"{output.root}/prod") == prod_mtimes
    assert_rows_equal(output.child("dev").read("agency"), EXPECTED_DEV_SCORECARD)


@pytest.mark.parametrize(
    ("assets", "plans"),
    [
        (
            [{"uid": "bad", "type": "dataset", "last_data_updated_date": "last week"}],
            [],
        ),
        (
            [],
            [
                {
                    "u_id": "a1",
                    "release_status": "Under Review",
                    "original_plan_date": "last week",
                }
            ],
        ),
    ],
)
def test_invalid_date_fails_validation_before_any_write(
    spark, tmp_path, output, assets, plans
):
    data_dir = write_tables(
        tmp_path / "input",
        asset_inventory=INVENTORY + assets,
        release_tracker=TRACKER + plans,
    )
    with pytest.raises(PullRefused, match="last week"):
        run_reports(spark, data_dir, output.root, AS_OF)
    assert_rows_equal(
        publish_reports(spark, data_dir, AS_OF, output.root),
        [(name, False, None) for name in REPORT_TABLES],
    )
    assert_rows_equal(publish_dev_reports(spark, data_dir, AS_OF, output.root), [])
    assert not Path(output.root).exists()


def test_invalid_dates_on_excluded_rows_do_not_fail_validation(spark, tmp_path, output):
    view = {
        "uid": "v",
        "type": "filter",
        "derived_view": True,
        "parent_uid": "a1",
        "last_data_updated_date": "?",
    }
    removed = {"release_status": "Removed from the plan", "latest_plan_date": "?"}
    data_dir = write_tables(
        tmp_path / "input",
        asset_inventory=[*INVENTORY, view],
        release_tracker=[*TRACKER, removed],
    )
    assert_rows_equal(
        run_reports(spark, data_dir, output.root, AS_OF).read("agency"),
        EXPECTED_SCORECARD,
    )


def test_publish_accepts_extra_date_formats_only_when_configured(
    spark, tmp_path, output
):
    asset = {
        "uid": "a",
        "type": "dataset",
        "update_updatefrequency": "Daily",
        "update_datemadepublic": "3rd May '21",
    }
    tracker_row = {
        "u_id": "a",
        "release_status": "Released",
        "latest_plan_date": "01 jun 2024",
    }
    data_dir = write_tables(
        tmp_path / "input",
        typed_inventory=[
            asset | {"last_data_updated_date": "2024-06-28T23:15:00-04:00"}
        ],
        release_tracker=[tracker_row | {"release_date": "06/14/2024 11:59:00 PM"}],
    )
    empty_df = publish_with_date_forms(
        spark, data_dir, AS_OF, output.root, date_formats=()
    )
    assert empty_df.isEmpty() and not Path(output.root).exists()

    datasets_df = publish_with_date_forms(spark, data_dir, AS_OF, output.root)
    assert datasets_df.dtypes == empty_df.dtypes
    assert_rows_equal(
        datasets_df.select(
            "made_public",
            "last_updated",
            "updated_on_time",
            "release_date",
            "released_on_time",
        ),
        [(date(2021, 5, 3), date(2024, 6, 28), "No", date(2024, 6, 14), "Yes")],
    )
    assert output.child("prod").current().notes["rules"].startswith("prod+")


def test_publish_with_common_formats_parses_most_typed_inventory_dates(
    spark, medium_dir
):
    datasets_df = publish_with_date_forms(spark, medium_dir).filter(
        "row_count IS NOT NULL"
    )
    n_rows, n_made_public, n_updated = datasets_df.agg(
        *map(F.count, ("*", "made_public", "last_updated"))
    ).first()
    assert min(n_made_public, n_updated) > 0.85 * n_rows > 0


def test_export_sheets_writes_standard_csv_with_exact_headers(
    spark, example_dir, output
):
    pull = Pull.current(Catalog(spark, example_dir), AS_OF)
    for _ in range(2):
        sheets.export_sheets(pull, output)

    def read_sheet(name):
        files = [
            list(csv.reader(path.read_text().splitlines()))
            for path in Path(output.root, name).glob("*.csv")
        ]
        (header,) = {"|".join(rows[0]) for rows in files}
        return header, sorted(row for rows in files for row in rows[1:])

    metric_headers = (
        "Percent of datasets updated on time|Percent of planned releases released on time within last 12 months|"
        "Number of overdue for release datasets"
    )
    assert read_sheet("citywide") == (
        f"Scope|Number of rows|Number of datasets|{metric_headers}",
        [["Citywide", "455", "9", "0.600000", "0.333333", "4"]],
    )
    header, agency_rows = read_sheet("agency")
    assert header == f"Agency|Number of datasets|Number of rows|{metric_headers}"
    assert len(agency_rows) == len(EXPECTED_SCORECARD)
    assert [
        "C",
        "1",
        "0",
        "No automated datasets",
        "No datasets in the tracker",
        "0",
    ] in agency_rows
    assert read_sheet("datasets")[0] == (
        "Agency|Dataset name|URL|Asset type|Date made public|Last updated on|Automation|Update frequency|"
        "Updated on time|Latest Open Data Plan release date|Open Data Plan release date|"
        "Planned releases released on  time within last 12mo?|Number of rows|Open Data Plan release status|"
        "Description"
    )
    assert (
        read_sheet("datasets_not_released")[0]
        == "Agency|Dataset name|Description|Latest Open Data Plan release date"
    )
    assert read_sheet("dates")[0] == "Source|Updated on"


def test_ingest_pull_is_complete_and_idempotent(spark, awkward_dir, output):
    ingest.ingest_pull(Catalog(spark, awkward_dir), output)
    edition = ingest.ingest_pull(Catalog(spark, awkward_dir), output)
    assert_matches_sql_definition(
        edition.read("quarantine").drop("file_format"), "export_quarantine", awkward_dir
    )
    assert_matches_sql_definition(
        edition.read("release_tracker"), "ingest_tracker_pages", awkward_dir
    )
    inventory_df = Catalog(spark, output.root).inventory
    assert inventory_df.count() == inventory_df.select("uid").distinct().count() > 0


def test_pages_without_valid_response_are_reported_missing(spark, tmp_path, output):
    responses = [
        (1, 200, '[{"u_id":"old"}]'),
        (1, 200, '[{"u_id":"new"}]'),
        (1, 200, '[{"u_id":"cut"},{"u_'),
    ]
    responses += [
        (2, 200, "[]"),
        (3, 429, '[{"u_id":"throttled"}]'),
        (3, None, None),
        (4, 200, '[{"u_id":"a"},7]'),
    ]
    pages = [
        {"fetch_id": fetch_id, "page_no": page_no, "http_status": status, "body": body}
        for fetch_id, (page_no, status, body) in enumerate(responses)
    ]
    catalog = Catalog(spark, write_tables(tmp_path / "input", tracker_pages=pages))
    edition = ingest.ingest_tracker(catalog.table("tracker_pages"), output)
    assert_rows_equal(
        edition.read("release_tracker").select("page_no", "entry_no", "u_id"),
        [(1, 1, "new")],
    )
    assert_rows_equal(
        edition.read("missing_pages").select("page_no", "http_status"),
        [(3, None), (4, 200)],
    )


def test_failed_merge_preserves_previous_inventory(
    spark, awkward_dir, small_dir, output
):
    input_mtimes = get_file_mtimes(awkward_dir)
    merge.merge_inventory_changes(Catalog(spark, awkward_dir), output)
    with stopping_at(Draft, "_write"):
        merge.merge_inventory_changes(Catalog(spark, small_dir), output)
    assert_matches_sql_definition(
        output.read("asset_inventory"), "merge_inventory_changes", awkward_dir
    )
    assert get_file_mtimes(awkward_dir) == input_mtimes


def test_merge_is_idempotent(spark, awkward_dir, output):
    merge.merge_inventory_changes(Catalog(spark, awkward_dir), output)
    write_table(
        Path(output.root),
        "inventory_changes",
        generate_edge_case_tables(seed=1)["inventory_changes"],
    )
    merge.merge_inventory_changes(Catalog(spark, output.root), output)
    assert_matches_sql_definition(
        output.read("asset_inventory"), "merge_inventory_changes", awkward_dir
    )


def test_manifest_is_committed_exactly_once_after_snapshot_is_written(
    spark, awkward_dir, output
):
    source = Catalog(spark, awkward_dir)
    with stopping_at(
        Draft,
        "replace_partitions",
        lambda *args: (args[1], args[-1]) == ("tracker_snapshots", [10]),
    ):
        archive.archive_pull(source, output, AS_OF)
    assert Catalog(spark, output.root).manifests.filter("snapshot_id = 10").isEmpty()
    mtimes_after_failure = get_file_mtimes(f"{output.root}/_store")

    assert archive.archive_pull(source, output, AS_OF) == 10
    mtimes_after_retry = get_file_mtimes(output.root)
    assert (
        mtimes_after_failure
        and mtimes_after_failure.items() <= mtimes_after_retry.items()
    )
    assert archive.archive_pull(source, output, AS_OF) == 10
    assert get_file_mtimes(output.root) == mtimes_after_retry

    target = Catalog(spark, output.root)
    assert_matches_sql_definition(
        archive.summarize_archive(target), "archive_current_pull", awkward_dir
    )
    assert_rows_equal(
        Pull.archived(target, 10, AS_OF).inventory,
        [(10, *row) for row in source.inventory.collect()],
    )
    assert_rows_equal(
        Pull.archived(target, 10, AS_OF).tracker,
        [(10, *row) for row in source.tracker.collect()],
    )
    with pytest.raises(ValueError, match="already"):
        archive.archive_pull(source, output, AS_OF + timedelta(1))


def test_archive_supports_initial_load_and_single_snapshot_overwrite(
    spark, example_dir, output
):
    source = Catalog(spark, example_dir)
    next_day = date(2024, 7, 1)
    assert [
        archive.archive_pull(source, output, as_of) for as_of in (AS_OF, next_day)
    ] == [1, 2]
    archive.store_snapshot(
        output, 1, source.inventory.filter("type = 'map'"), source.tracker
    )
    assert_rows_equal(
        archive.summarize_archive(Catalog(spark, output.root)),
        [
            (1, AS_OF, "complete", 2, len(TRACKER)),
            (2, next_day, "complete", len(INVENTORY), len(TRACKER)),
        ],
    )


def test_partially_imported_snapshot_is_completed_before_manifest_commit(
    spark, tmp_path, output
):
    data_dir = tmp_path / "input"
    rows = [row | {"snapshot_id": 1} for row in INVENTORY]
    write_tables(
        data_dir, pull_manifests=[], inventory_snapshots=rows[:5], tracker_snapshots=[]
    )
    archive.import_snapshots(Catalog(spark, data_dir), output)

    write_table(data_dir, "inventory_snapshots", rows[5:], part=1)
    write_table(
        data_dir,
        "pull_manifests",
        [{"snapshot_id": 1, "as_of": AS_OF, "pull_status": "complete"}],
        part=1,
    )
    archive.import_snapshots(Catalog(spark, data_dir), output)
    assert_rows_equal(
        archive.summarize_archive(Catalog(spark, output.root)),
        [(1, AS_OF, "complete", len(rows), 0)],
    )


def test_backfill_resumes_after_failure_and_can_reprocess_one_snapshot(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(history, "SNAPSHOTS_PER_STEP", 4)
    source = Catalog(spark, awkward_dir)
    with stopping_at(Draft, "replace_partitions", lambda *args: 8 in args[-1]):
        history.backfill_scorecards(source, output)
    first_batch_dirs = set(output.current().folders("scorecards"))

    resumed_dirs = set(
        history.backfill_scorecards(source, output).folders("scorecards")
    )
    assert first_batch_dirs < resumed_dirs
    assert history.backfill_scorecards(source, output) == output.current()
    rerun_edition = history.backfill_scorecards(source, output, redo=[2])
    assert len(set(rerun_edition.folders("scorecards")) - resumed_dirs) == 1
    assert_matches_sql_definition(
        history.read_scorecard_history(rerun_edition),
        "backfill_scorecards",
        awkward_dir,
    )


def test_backfill_recomputes_when_policy_or_cadence_rules_change(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "input",
        pull_manifests=[{"snapshot_id": 1, "as_of": AS_OF, "pull_status": "complete"}],
        inventory_snapshots=[row | {"snapshot_id": 1} for row in INVENTORY],
        tracker_snapshots=[row | {"snapshot_id": 1} for row in TRACKER],
    )

    def compute_ratios(policy):
        edition = history.backfill_scorecards(Catalog(spark, data_dir), output, policy)
        return (
            history.read_scorecard_history(edition)
            .agg(F.avg("on_time_ratio"), F.avg("fresh_ratio"))
            .first()
        )

    lenient_policy = replace(PRODUCTION, grace_days=90)
    (on_time, fresh), (lenient_on_time, lenient_fresh) = compute_ratios(
        PRODUCTION
    ), compute_ratios(lenient_policy)
    assert (
        lenient_on_time > on_time
        and lenient_fresh == pytest.approx(fresh)
        and fresh < 1
    )
    output_mtimes = get_file_mtimes(output.root)
    history.backfill_scorecards(Catalog(spark, data_dir), output, lenient_policy)
    assert get_file_mtimes(output.root) == output_mtimes

    write_table(
        Path(data_dir),
        "cadence_rules",
        [{"frequency_label": "Weekly", "prod_limit_hours": 10**6}],
    )
    assert compute_ratios(lenient_policy)[1] == 1


def test_incremental_asset_history_matches_full_rebuild(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=2)
    manifests = {row["snapshot_id"]: row for row in tables["pull_manifests"]}
    data_dir = write_tables(
        tmp_path / "input", inventory_snapshots=tables["inventory_snapshots"]
    )
    dir_counts = []
    for snapshot_id in (1, 2, 3, 6, 5, 7, 8, 9):
        write_table(
            Path(data_dir), "pull_manifests", [manifests[snapshot_id]], part=snapshot_id
        )
        edition = history.update_asset_history(Catalog(spark, data_dir), output)
        assert_matches_sql_definition(
            edition.read("asset_versions"), "asset_history", data_dir
        )
        dir_counts.append(len(edition.folders("asset_versions")))
    assert dir_counts == [
        1,
        2,
        2,
        3,
        1,
        2,
        3,
        4,
    ], "only the first and the late pull cause a rebuild"
