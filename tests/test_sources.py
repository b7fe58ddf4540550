"""Tests for reading input tables, writing output tables, and managing scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelflife import Catalog
from shelflife.sources import output as output_module
from shelflife.sources.catalog import standard_cadence_rules
from shelflife.sources.formats import FILE_FORMATS, write_options
from shelflife.sources.readers import MissingColumns, TextLayout
from shelflife.sources.schemas import INVENTORY_COLUMNS
from shelflife.sources.scratch import materialize, scratch_space, get_shared_folder
from tests.support import assert_rows_equal, make_df

KEY_VALUE_SCHEMA = "key int, value string"


def _save_table(df, folder, name, file_format):
    df.write.save(
        f"{folder}/{name}.{file_format}", file_format, **write_options(file_format)
    )
    return Catalog(df.sparkSession, folder)


@pytest.mark.parametrize(
    "name", ["asset_inventory", "release_tracker", "asset_updates", "pull_manifests"]
)
@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_tables_read_the_same_from_every_format(
    spark, awkward_dir, tmp_path, name, file_format
):
    source_df = Catalog(spark, awkward_dir).table(name)
    reordered_df = source_df.selectExpr(
        "'ignored' AS extra", *reversed(source_df.columns)
    )
    reloaded_df = _save_table(reordered_df, tmp_path, name, file_format).table(name)
    assert reloaded_df.dtypes == source_df.dtypes
    assert_rows_equal(reloaded_df, source_df.collect())


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_missing_column_raises(spark, example_dir, tmp_path, file_format):
    catalog = _save_table(
        Catalog(spark, example_dir).inventory.drop("type"),
        tmp_path,
        "asset_inventory",
        file_format,
    )
    with pytest.raises(MissingColumns, match="columns type"):
        catalog.table("asset_inventory")


def test_reads_partitioned_table_from_path_with_special_characters(
    spark, awkward_dir, tmp_path
):
    snapshots_df = Catalog(spark, awkward_dir).tracker_snapshots
    folder = tmp_path / "100% of pulls+é"
    snapshots_df.write.partitionBy("snapshot_id").parquet(
        f"{folder}/tracker_snapshots.parquet"
    )
    assert_rows_equal(Catalog(spark, folder).tracker_snapshots, snapshots_df.collect())


def test_missing_table_raises(spark, example_dir):
    with pytest.raises(FileNotFoundError, match="asset_updates"):
        Catalog(spark, example_dir).table("asset_updates")


@pytest.mark.parametrize(
    "layout", ["{}\n{}\n{}", "[{}\n,{}\n,{}]\n", "[{},{},{}]", "[{},{}]\n[{}]"]
)
def test_reads_quoted_nested_and_missing_json_values(spark, tmp_path, layout):
    null_fields = ", ".join(f'"{name}": null' for name in INVENTORY_COLUMNS[1:])
    lines = [
        f'{{"uid": "a", {null_fields}}}',
        '{"uid": "b", "row_count": "5000000000", "derived_view": "TRUE", "url": {"z":1,"a":2}}',
        '{"uid": "c", "row_count": 7, "derived_view": false}',
    ]
    (tmp_path / "asset_inventory.json").write_text(layout.format(*lines))
    text_layout = TextLayout(json="file" if "\n," in layout else "lines")
    assert_rows_equal(
        Catalog(spark, tmp_path, layout=text_layout).inventory.select(
            "uid", "row_count", "derived_view", "url"
        ),
        [
            ("a", None, None, None),
            ("b", 5_000_000_000, True, '{"z":1,"a":2}'),
            ("c", 7, False, None),
        ],
    )


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "cadence_rules.csv").write_text(
        "frequency_label,prod_limit_hours,dev_limit_hours\r\nDaily,a day,\r\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="a day"):
        Catalog(spark, tmp_path).rules.collect()


def test_standard_cadence_rules_match_sample_data(spark, small_dir):
    assert_rows_equal(
        standard_cadence_rules(spark), Catalog(spark, small_dir).rules.collect()
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_arbitrary_strings_round_trip_through_output_table(spark, output, file_format):
    # Generate random strings from characters that commonly break text formats.
    rng = Random(9)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\\N",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "😀",
    ]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 5)))] * 9]
        )

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(5000)
    ] + [(None, None, None), ("x" * 100_000, "", "null")]
    with output.next_edition() as draft:
        draft.replace(
            "texts", make_df(spark, rows, "a string, b string, c string"), file_format
        )
        draft.replace("nothing", make_df(spark, [], KEY_VALUE_SCHEMA), file_format)
    assert_rows_equal(output.read("texts"), rows)
    assert output.read("texts").count() == len(rows)
    assert output.read("nothing").dtypes == [("key", "int"), ("value", "string")]
    assert_rows_equal(output.read("nothing"), [])


def test_tables_commit_atomically_and_only_on_success(spark, output):
    with output.next_edition(day="first") as draft:
        draft.replace_all(
            {name: make_df(spark, [(1, "old")], KEY_VALUE_SCHEMA) for name in "ab"}
        )
    first_version = output.current()

    with pytest.raises(InterruptedError), output.next_edition(day="failed") as draft:
        draft.replace("a", make_df(spark, [(1, "half")], KEY_VALUE_SCHEMA))
        assert_rows_equal(output.read("a"), [(1, "old")])
        raise InterruptedError
    assert output.current() == first_version

    with output.next_edition(day="second") as draft:
        draft.replace("a", make_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
    assert output.current().notes == {"day": "second"}
    assert_rows_equal(output.read("a"), [(1, "new")])
    assert_rows_equal(output.read("b"), [(1, "old")])
    assert_rows_equal(first_version.read("a"), [(1, "old")])
    assert_rows_equal(
        spark.read.parquet(*output.current().superseded_folders()),
        [(1, "old"), (1, "half")],
    )
    assert first_version.superseded_folders() == []


def test_second_concurrent_commit_fails(spark, output):
    with pytest.raises(FileExistsError), output.next_edition(
        writer="slow"
    ), output.next_edition(writer="fast"):
        pass
    assert output.current().notes == {"writer": "fast"}


@pytest.mark.parametrize("patch_share", [0, 1000])
def test_compaction_preserves_upsert_and_append_results(
    spark, output, monkeypatch, patch_share
):
    monkeypatch.setattr(output_module, "WRITES_PER_FOLD", 2)
    monkeypatch.setattr(output_module, "MAX_PATCH_SHARE", patch_share)
    rng, expected_keyed, expected_log = Random(10), [], []
    for step in range(5):
        with output.next_edition() as draft:
            for batch in "ab":
                rows = [(rng.randrange(12), f"{step}{batch}") for _ in range(4)]
                deletes = [(rng.randrange(12), None) for _ in range(2)]
                draft.upsert(
                    "keyed",
                    ["key"],
                    make_df(spark, rows, KEY_VALUE_SCHEMA),
                    make_df(spark, deletes, KEY_VALUE_SCHEMA),
                )
                draft.append("log", make_df(spark, rows, KEY_VALUE_SCHEMA))
                expected_keyed = [
                    row for row in expected_keyed if row[0] not in dict(rows + deletes)
                ] + rows
                expected_log += rows
        assert_rows_equal(output.read("keyed"), expected_keyed)
        assert_rows_equal(output.read("log"), expected_log)
        assert all(
            len(output.current().folders(name)) <= 4 for name in ("keyed", "log")
        )


def test_reads_version_with_sort_order_in_metadata(spark, output):
    with output.next_edition() as draft:
        draft.replace("t", make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    metadata_json = output._record(1).read_text()
    output._record(2).create(
        metadata_json.replace('"file_format"', '"sorted_by": "key", "file_format"')
    )
    assert_rows_equal(output.read("t"), [(1, "a")])


def test_replace_partitions_overwrites_only_specified_partitions(spark, output):
    with output.next_edition() as draft:
        draft.replace_partitions(
            "t",
            make_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA),
            "key",
            [1, 2, 3],
        )
    first_partition_path = output.current().folders("t")[0]
    with output.next_edition() as draft:
        draft.replace_partitions(
            "t",
            make_df(spark, [(1, "ignored"), (2, "new")], KEY_VALUE_SCHEMA),
            "key",
            [2, 3],
        )
    assert_rows_equal(output.read("t"), [(1, "a"), (2, "new")])
    assert first_partition_path in output.current().folders("t")


def test_scratch_space_removes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialize(spark.range(3)))
    with scratch_space(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_path.exists()
    assert not scoped_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x/"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
