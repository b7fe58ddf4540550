"""Tests for publishing tables to stable paths, retention of old data, and quarantine replay."""

from pathlib import Path

import pytest

from shelflife import Catalog, OutputFolder
from shelflife.jobs import archive, ingest
from shelflife.plans.loading.queries import replay_quarantine
from shelflife.plans.publishing.queries import serve_current_reports
from shelflife.sources.files import SharedPath
from tests.example import AS_OF
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    stopping_at,
)

KEY_VALUE_SCHEMA = "key int, value string"


def _publish(output, value):
    with output.next_edition() as draft:
        draft.replace_all(
            {
                name: make_df(
                    output.spark, [(1, value)] * 2 if value else [], KEY_VALUE_SCHEMA
                )
                for name in "ab"
            }
        )


def _read_output_parquet(output, name):
    return output.spark.read.parquet(f"{output.root}/{name}")


def test_stable_path_contains_only_current_rows_and_columns(output):
    for value in ("first", None, "third"):
        _publish(output, value)
        assert _read_output_parquet(output, "a").columns == ["key", "value"]
        assert_rows_equal(
            _read_output_parquet(output, "a"), [(1, value)] * 2 if value else []
        )
    assert_rows_equal(output.edition(1).read("a"), [(1, "first")] * 2)


@pytest.mark.parametrize("n_moves", range(4))
def test_publish_recovers_without_data_loss_after_failure_between_moves(
    output, n_moves
):
    _publish(output, "old")
    move_counter = iter(range(4))
    with stopping_at(SharedPath, "move_to", lambda *_: next(move_counter) == n_moves):
        _publish(output, "new")
    for name in "ab":
        assert_rows_equal(
            output.edition(1).read(name).union(output.read(name)),
            [(1, "old"), (1, "new")] * 2,
        )
    output.serve()
    assert_rows_equal(
        _read_output_parquet(output, "a").union(_read_output_parquet(output, "b")),
        [(1, "new")] * 4,
    )


def test_upsert_removes_stale_stable_path_and_compaction_restores_it(spark, output):
    _publish(output, "old")
    with output.next_edition() as draft:
        draft.upsert("a", ["key"], make_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
    assert not Path(output.root, "a").exists()
    with output.next_edition() as draft:
        draft.compact("a")
    assert_rows_equal(_read_output_parquet(output, "a"), [(1, "new")])


def test_publish_does_not_overwrite_unmanaged_directory(output):
    Path(output.root, "a").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="in the way"):
        _publish(output, "new")


def test_expire_deletes_own_versions_and_only_lists_those_of_other_runs(spark, output):
    _publish(OutputFolder(spark, output.root), "of an earlier run")
    for version in range(2, 6):
        _publish(output, str(version))
        undeleted_paths = output.expire(keep_editions=2)
    assert_rows_equal(
        spark.read.parquet(*undeleted_paths).distinct(), [(1, "of an earlier run")]
    )
    version_exists = [
        Path(output.edition(version).folders("a")[0]).exists()
        for version in range(1, 6)
    ]
    assert version_exists == [True, False, False, True, True]


def test_serving_retains_three_versions_and_is_idempotent(spark, awkward_dir, output):
    serve_current_reports(spark, awkward_dir, output.root)
    assert output.current().number > 3
    assert len(list(Path(output.root, "_store", "datasets").iterdir())) == 2
    mtimes = get_file_mtimes(output.root)
    assert_matches_sql_definition(
        serve_current_reports(spark, awkward_dir, output.root),
        "serve_current_reports",
        awkward_dir,
    )
    assert get_file_mtimes(output.root) == mtimes


def _get_stored_snapshot_ids(spark, output):
    catalog = Catalog(spark, output.root)
    return [
        {row[0] for row in df.collect()}
        for df in (catalog.manifests, archive.count_snapshot_rows(catalog))
    ]


def _get_expired_snapshot_ids(outcomes_df):
    return {
        row.snapshot_id for row in outcomes_df.filter("outcome = 'expired'").collect()
    }


def test_archive_retention_deletes_only_expired_files_and_resumes_after_failure(
    spark, awkward_dir, output
):
    archive.import_snapshots(Catalog(spark, awkward_dir), output)
    mtimes, (manifest_ids, stored_ids) = get_file_mtimes(
        output.root
    ), _get_stored_snapshot_ids(spark, output)
    with stopping_at(
        OutputFolder,
        "remove_own",
        lambda _, folders: any("_store" in folder for folder in folders),
    ):
        archive.thin_archive(output, AS_OF, keep_days=3)
    expired_ids = manifest_ids - _get_stored_snapshot_ids(spark, output)[0]
    assert (
        expired_ids
        and _get_stored_snapshot_ids(spark, output)[1] == stored_ids - expired_ids
    )

    outcomes_df, undeleted_paths = archive.thin_archive(output, AS_OF, keep_days=3)
    assert not _get_expired_snapshot_ids(outcomes_df) and not undeleted_paths
    changed_paths = mtimes.keys() - {
        path for path, _ in mtimes.items() & get_file_mtimes(output.root).items()
    }
    assert changed_paths == {
        path
        for path in mtimes
        if path.parent.name
        in {f"snapshot_id={snapshot_id}" for snapshot_id in expired_ids}
    }


def test_archive_retention_lists_files_from_other_runs_with_manifests_first(
    spark, awkward_dir, output
):
    archive.import_snapshots(
        Catalog(spark, awkward_dir), OutputFolder(spark, output.root)
    )
    mtimes = get_file_mtimes(output.root)
    outcomes_df, undeleted_paths = archive.thin_archive(output, AS_OF, keep_days=3)
    expired_ids = _get_expired_snapshot_ids(outcomes_df)
    retention_reasons = {4: "unannounced", 8: "monthly", 9: "recent"}
    assert_rows_equal(
        outcomes_df.select("snapshot_id", "outcome"),
        [(n, retention_reasons.get(n, "expired")) for n in range(1, 10)],
    )
    assert mtimes.items() <= get_file_mtimes(output.root).items()
    assert {Path(folder).name for folder in undeleted_paths} == {
        f"snapshot_id={snapshot_id}" for snapshot_id in expired_ids
    }
    assert all(
        "pull_manifests" in folder for folder in undeleted_paths[: len(expired_ids)]
    )

    archive.import_snapshots(Catalog(spark, awkward_dir), output)
    assert not any(ids & expired_ids for ids in _get_stored_snapshot_ids(spark, output))


def test_quarantine_replay_moves_each_record_exactly_once_after_failure(
    spark, awkward_dir, output
):
    def get_record_ids():
        dfs = (
            _read_output_parquet(output, name).select("record_id")
            for name in ("inventory_records", "quarantine")
        )
        return [sorted(row.record_id for row in df.collect()) for df in dfs]

    for _ in range(2):
        ingest.ingest_inventory(
            Catalog(spark, awkward_dir).table("inventory_export"), output
        )
    valid_ids, quarantined_ids = get_record_ids()
    with stopping_at(SharedPath, "create", lambda _, text: "tables" in text):
        replay_quarantine(spark, awkward_dir, output.root)
    assert get_record_ids() == [valid_ids, quarantined_ids]

    replay_quarantine(spark, awkward_dir, output.root)
    mtimes, (valid_ids_after, quarantined_ids_after) = (
        get_file_mtimes(output.root),
        get_record_ids(),
    )
    assert len(quarantined_ids_after) < len(quarantined_ids)
    assert sorted(valid_ids_after + quarantined_ids_after) == sorted(
        {*valid_ids, *quarantined_ids}
    )
    assert_matches_sql_definition(
        replay_quarantine(spark, awkward_dir, output.root),
        "replay_quarantine",
        awkward_dir,
    )
    assert get_file_mtimes(output.root) == mtimes

    ingest.ingest_inventory(
        Catalog(spark, awkward_dir).table("inventory_export"), output
    )
    assert_matches_sql_definition(
        replay_quarantine(spark, awkward_dir, output.root),
        "replay_quarantine",
        awkward_dir,
    )
