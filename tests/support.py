"""Test helpers for comparing results and building small input tables."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife.plans.definitions import load_sql_definition
from shelflife.sources.schemas import SCHEMAS

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def write_table(data_dir: Path, name: str, rows: Iterable[dict], part: int = 0) -> None:
    """Write one Parquet part file to an input table. Missing columns are filled with nulls."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])),
        path / f"part-{part}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"got {actual_row}, expected {expected_row}"
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql_definition(
    actual: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that column names, types and rows match the query's SQL definition, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(query_name))
        actual_schema = [
            (name, _SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"got {actual_schema}, expected {expected_schema}"
        expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    """Assert the plan has no Python UDFs, keyless joins or unpartitioned windows (except over the list of pulls)."""
    plan = physical_plan(rows)
    assert not re.search(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|(?!snapshot_id)[^,]* (ASC|DESC) )",
        plan,
    ), plan


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `inspect` on each DataFrame before it is written in the block, including intermediate tables."""

    def wrap_write(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
            inspect(writer._df)
            write_method(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield


@contextmanager
def records_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the records the block's jobs read from files. Call it after the block exits."""
    sc, tag = spark.sparkContext, uuid4().hex

    def count_input_records() -> int:
        tracker = sc._jsc.sc().statusTracker()
        store = sc._jsc.sc().statusStore()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForTag(tag)
            for stage in tracker.getJobInfo(job).get().stageIds()
        }
        return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)

    sc.addJobTag(tag)
    try:
        yield count_input_records
    finally:
        sc.removeJobTag(tag)


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time of every file under `root_dir`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and drop all cached blocks on the single local executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject and expect a job failure at the first call to `method` whose positional arguments satisfy `when`."""
    original_method = getattr(owner, method)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedJobFailure("stopped on purpose")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
