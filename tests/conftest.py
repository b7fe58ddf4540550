"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelflife import OutputFolder
from shelflife.session import build_session
from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.scratch import scratch_space
from tests import example
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def session() -> Iterator[SparkSession]:
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # DST in this zone skips a midnight every year, which exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Asuncion",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    """Yield the Spark session and remove intermediate tables after the test."""
    with scratch_space(session):
        yield session


@pytest.fixture
def cluster(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the Spark session configured for large-input query plans: salted shuffle joins and multiple slices."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    return write_tables(
        data_dir, asset_inventory=example.INVENTORY, release_tracker=example.TRACKER
    )


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
