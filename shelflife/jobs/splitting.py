"""Partition the archive by pull for jobs that process one pull at a time.

These jobs scan both tables several times per pull. If pulls share files, partition pruning is not possible and
every scan reads all the other pulls as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import OutputFolder
from shelflife.sources.scratch import new_folder

# Number of pulls partitioned per scan. This bounds scratch space and the number of open files per task.
PULLS_PER_SPLIT = 16

# By default, a task sorts its entire input before a partitioned write. These settings keep one writer open per
# pull instead, and divide Parquet's default row group and dictionary sizes among those writers.
_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": PULLS_PER_SPLIT + 1,
    "parquet.block.size": (128 << 20) // PULLS_PER_SPLIT,
    "parquet.dictionary.page.size": (1 << 20) // PULLS_PER_SPLIT,
    "spark.sql.parquet.compression.codec": "zstd",
}

_settings_lock = Lock()


@contextmanager
def _temporary_writer_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `_WRITER_SETTINGS` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [
            key for key in _WRITER_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _WRITER_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _is_partitioned_by_pull(snapshots: DataFrame) -> bool:
    """Return whether a table is partitioned by `snapshot_id`. All files share a layout, so only one is checked."""
    return all(
        "/snapshot_id=" in path for path in islice(snapshots._jdf.inputFiles(), 1)
    )


def partition_by_pull(archive: Catalog, snapshot_ids: Sequence[int | None]) -> Catalog:
    """Return a catalog with the archive's rules and one partition for each of up to `PULLS_PER_SPLIT` pulls.

    If `archive` is already partitioned by pull, it is returned as is. Otherwise each table is scanned once and the
    rows of the requested pulls are copied, unchanged, to intermediate tables.
    """
    tables = {
        "inventory_snapshots": archive.inventory_snapshots,
        "tracker_snapshots": archive.tracker_snapshots,
    }
    if all(map(_is_partitioned_by_pull, tables.values())):
        return archive
    spark = archive.spark
    non_null_ids = [
        snapshot_id for snapshot_id in snapshot_ids if snapshot_id is not None
    ]
    with _temporary_writer_settings(spark), OutputFolder(
        spark, new_folder(spark)
    ).next_edition() as draft:
        writes = (
            partial(draft.replace_partitions, *table, "snapshot_id", non_null_ids)
            for table in tables.items()
        )
        run_concurrently(
            spark, [*writes, partial(draft.replace, "cadence_rules", archive.rules)]
        )
    return Catalog(spark, draft.root)
