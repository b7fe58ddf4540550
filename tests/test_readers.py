"""Test that readers never silently drop rows or fill in columns, using synthetic malformed and incomplete files."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife import Catalog
from shelflife.sources import readers
from shelflife.sources.readers import MissingColumns, TextLayout, WrongLayout
from shelflife.sources.schemas import INVENTORY_COLUMNS, SCHEMAS
from shelflife.streaming.inventory import start_inventory_upserts
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, records_read, settings, write_tables

RECORDS = [dict.fromkeys(INVENTORY_COLUMNS) | {"uid": str(i)} for i in range(300)]
PAGES = [json.dumps(RECORDS[offset : offset + 100]) for offset in (0, 100, 200)]
RULES_HEADER = "frequency_label,prod_limit_hours,dev_limit_hours\n"


def _load_json_inventory(spark, tmp_path, files, layout="lines"):
    (tmp_path / "asset_inventory.json").mkdir()
    for i, text in enumerate(files):
        (tmp_path / "asset_inventory.json" / f"{i}.json").write_text(text)
    return Catalog(spark, tmp_path, layout=TextLayout(json=layout)).inventory


def _write_parquet_part(data_dir, table_name, rows, part, without=()):
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(SCHEMAS[table_name])
    ).drop_columns(list(without))
    pq.write_table(table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet")


@pytest.mark.parametrize(
    ("layout", "files"),
    [
        ("lines", ["\n".join(PAGES), ""]),
        (
            "lines",
            ["\r\n\n".join(PAGES[:2]), "\n".join(map(json.dumps, RECORDS[200:]))],
        ),
        ("file", [json.dumps(RECORDS[:200], indent=1), "\ufeff" + PAGES[2], ""]),
    ],
)
def test_reads_all_records_from_mixed_json_files(spark, tmp_path, layout, files):
    assert_rows_equal(
        _load_json_inventory(spark, tmp_path, files, layout).select("uid"),
        [(row["uid"],) for row in RECORDS],
    )


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        ("lines", "".join(PAGES)),
        ("lines", json.dumps(RECORDS, indent=1)),
        ("file", "\n".join(PAGES)),
    ],
    ids=["arrays back to back", "an array over many lines", "several arrays in a file"],
)
def test_json_layout_mismatch_raises(spark, tmp_path, layout, text):
    with pytest.raises(Exception, match=f'layout is not "{layout}"'):
        _load_json_inventory(spark, tmp_path, [text], layout).count()


def test_nested_json_key_does_not_count_as_column(spark, tmp_path):
    record = {name: None for name in INVENTORY_COLUMNS if name != "type"} | {
        "place": {"type": "Point"}
    }
    with pytest.raises(MissingColumns, match="columns type"):
        _load_json_inventory(spark, tmp_path, [json.dumps(record)])


def test_accepts_json_keys_that_first_appear_late_in_file(spark, tmp_path):
    assert (
        _load_json_inventory(
            spark, tmp_path, ['{"uid":"a"}\n' * 1500 + json.dumps(RECORDS[0])]
        ).count()
        == 1501
    )


@pytest.mark.parametrize("direct_footers", [0, 32])
@pytest.mark.parametrize("incomplete_part", [0, 1])
def test_column_missing_from_one_part_file_raises(
    spark, tmp_path, monkeypatch, direct_footers, incomplete_part
):
    monkeypatch.setattr(readers, "MAX_DIRECT_FOOTERS", direct_footers)
    missing_columns = ("received_at", "type", "row_count", "derived_view")
    for part in (0, 1):
        rows = generate_edge_case_tables(seed=1)["inventory_changes"]
        _write_parquet_part(
            tmp_path,
            "inventory_changes",
            rows,
            part,
            missing_columns if part == incomplete_part else (),
        )
    with pytest.raises(MissingColumns, match=f"columns {', '.join(missing_columns)}$"):
        Catalog(spark, tmp_path).table("inventory_changes")


@pytest.mark.parametrize("direct_footers", [0, 32])
def test_partition_columns_are_discovered_only_below_table_root(
    spark, tmp_path, monkeypatch, direct_footers
):
    monkeypatch.setattr(readers, "MAX_DIRECT_FOOTERS", direct_footers)
    data_dir = tmp_path / "type=raw"
    data_dir.mkdir()
    _write_parquet_part(data_dir, "asset_inventory", RECORDS, 0, without=["type"])
    with pytest.raises(MissingColumns, match="columns type$"):
        Catalog(spark, data_dir).table("asset_inventory")

    map_assets = pa.Table.from_pylist(
        [{"uid": "a", "type": "map"}], to_arrow_schema(SCHEMAS["asset_inventory"])
    )
    pq.write_to_dataset(
        map_assets, tmp_path / "asset_inventory.parquet", partition_cols=["type"]
    )
    assert_rows_equal(
        Catalog(spark, tmp_path).inventory.select("uid", "type"), [("a", "map")]
    )


@pytest.mark.parametrize("direct_footers", [0, 32])
def test_column_matching_respects_session_case_sensitivity(
    spark, tmp_path, monkeypatch, direct_footers
):
    monkeypatch.setattr(readers, "MAX_DIRECT_FOOTERS", direct_footers)
    map_assets = pa.Table.from_pylist(
        [{"uid": "a", "type": "map"}], to_arrow_schema(SCHEMAS["asset_inventory"])
    )
    pq.write_table(
        map_assets.rename_columns({"type": "Type"}),
        tmp_path / "asset_inventory.parquet",
    )
    assert_rows_equal(
        Catalog(spark, tmp_path).inventory.select("uid", "type"), [("a", "map")]
    )
    with settings(spark, {"spark.sql.caseSensitive": "true"}), pytest.raises(
        MissingColumns, match="columns type$"
    ):
        Catalog(spark, tmp_path).table("asset_inventory")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("number", ["many", "1.9"])
def test_invalid_integer_raises_regardless_of_ansi_mode(spark, tmp_path, ansi, number):
    (tmp_path / "cadence_rules.csv").write_text(f"{RULES_HEADER}Daily,{number},2\n")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            Exception, match=f"prod_limit_hours that is no int: {number}"
        ):
            Catalog(spark, tmp_path).rules.collect()
        with pytest.raises(Exception, match=f"row_count that is no bigint: {number}"):
            _load_json_inventory(
                spark, tmp_path, [json.dumps(RECORDS[0] | {"row_count": number})]
            ).collect()


def test_schema_validation_of_many_files_reads_only_footers(spark, tmp_path):
    for part in range(readers.MAX_DIRECT_FOOTERS + 1):
        _write_parquet_part(
            tmp_path,
            "release_tracker",
            [dict.fromkeys(SCHEMAS["release_tracker"].names, "x")] * 50,
            part,
        )
    with records_read(spark) as n_read:
        tracker = Catalog(spark, tmp_path).tracker
    assert n_read() == 0
    assert tracker.count() == 50 * (readers.MAX_DIRECT_FOOTERS + 1)


def test_stream_fails_before_applying_file_with_missing_column(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=1, n_assets=20)
    write_tables(tmp_path, **tables)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        stream = start_inventory_upserts(
            Catalog(spark, tmp_path), output, every="100 milliseconds"
        )
    try:
        stream.processAllAvailable()
        previous_edition = output.current()
        _write_parquet_part(
            tmp_path / "output",
            "inventory_changes",
            tables["inventory_changes"],
            1,
            without=["type"],
        )
        late_file = "inventory_changes.parquet/part-1.parquet"
        (tmp_path / "output" / late_file).rename(tmp_path / late_file)
        with pytest.raises(Exception, match="lacks the columns type"):
            stream.awaitTermination(60)
    finally:
        stream.stop()
    assert output.current() == previous_edition
    with pytest.raises(MissingColumns):
        Catalog(spark, tmp_path).stream("inventory_changes")


def test_line_delimited_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "cadence_rules.csv").write_text(
        RULES_HEADER + "".join(f'"a ""{n}""",{n},\n' for n in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rules = Catalog(spark, tmp_path, layout=TextLayout(csv="lines")).rules
        assert rules.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_rows_equal(rules, [(f'a "{n}"', n, None) for n in range(2000)])


def test_multiline_csv_is_rejected_with_lines_layout(spark, tmp_path):
    (tmp_path / "cadence_rules.csv").write_text(RULES_HEADER + '"two\nlines",1,2\n')
    assert_rows_equal(Catalog(spark, tmp_path).rules, [("two\nlines", 1, 2)])
    with pytest.raises(WrongLayout):
        Catalog(spark, tmp_path, layout=TextLayout(csv="lines")).table("cadence_rules")
