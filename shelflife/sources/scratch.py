"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, and the data survives executor loss. Using Parquet also gives the
optimizer accurate size statistics and enables column pruning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelflife.sources.files import ScratchPath

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflife-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path in the active scratch folder, or in the shared folder if none is active."""
    return f"{_active_scratch_dir.get() or get_shared_folder(spark)}/shelflife-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    scratch_dir = ScratchPath(spark, get_shared_folder(spark))
    token = _active_scratch_dir.set(scratch_dir.location)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `reader` session if one is given."""
    spark = reader or rows.sparkSession
    path = new_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics collected during the write without an extra pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return df, observation.get
