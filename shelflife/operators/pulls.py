"""Find and order complete archived pulls, and select their rows.

There is one manifest per pull, so the manifest count grows with time rather than catalog size. Pulls are kept in
a DataFrame; only the boundary ids are collected, to be pushed down to scans as a partition filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.scaling.joins import lookup_join, deduplicate_by_key, union_all
from shelflife.sources.scratch import materialize_observing

COMPLETE = "complete"
PULL_DATES_SCHEMA = "snapshot_id long, as_of date"

# Broadcast threshold for the pull sequence, large enough for over a century of hourly pulls.
MAX_BROADCAST_BYTES = 32 << 20

# At a few hundred bytes per inventory row, each `repartition_by_asset` task sorts roughly 4 to 64 MB.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 150_000

_PULLS_PER_PAGE = 100
_MOST_FREQUENT_ROWS = 10_000


@dataclass(frozen=True)
class PullSequence:
    """Pulls ordered by id, with their boundary ids. An id is None if there are too few pulls.

    Attributes:
        table: `snapshot_id`, `as_of`, the sequence number `pull_no`, `previous_id`, `next_id` and `next_as_of`.
    """

    table: DataFrame
    first_id: int | None
    second_last_id: int | None
    last_id: int | None


def is_archived(df: DataFrame) -> bool:
    """Return whether the DataFrame comes from the archive, as indicated by a `snapshot_id` column."""
    return "snapshot_id" in df.columns


def pull_scope_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row's pull, or an empty list for the current pull."""
    return [name for name in ("snapshot_id", "as_of") if name in df.columns]


def pull_key_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return the composite key of id and pull. The id is first, as a high-cardinality leading column sorts fastest."""
    return [id_column, *pull_scope_columns(df)]


def is_complete() -> Column:
    """Return whether a manifest marks its pull as fully written."""
    return F.col("pull_status") == COMPLETE


def get_complete_pull_dates(
    manifests: DataFrame, after: int | None = None
) -> DataFrame:
    """Return the `snapshot_id` and `as_of` of each complete pull, optionally only for ids greater than `after`."""
    pull_dates = (
        manifests.filter(is_complete()).select("snapshot_id", "as_of").distinct()
    )
    return (
        pull_dates if after is None else pull_dates.filter(F.col("snapshot_id") > after)
    )


def iter_pulls(
    pull_dates: DataFrame, newest_first: bool = False
) -> Iterator[tuple[int, date]]:
    """Yield the id and date of each pull for sequential processing, using keyset pagination."""
    snapshot_id = F.col("snapshot_id")
    remaining = pull_dates
    while True:
        page = remaining.orderBy("snapshot_id", ascending=not newest_first).take(
            _PULLS_PER_PAGE
        )
        yield from ((pull.snapshot_id, pull.as_of) for pull in page)
        if len(page) < _PULLS_PER_PAGE:
            return
        remaining = pull_dates.filter(
            snapshot_id < page[-1].snapshot_id
            if newest_first
            else snapshot_id > page[-1].snapshot_id
        )


def build_pull_sequence(pull_dates: DataFrame) -> PullSequence:
    """Build a sequence from `snapshot_id` and `as_of`. One small row per pull makes a single-partition sort safe."""
    pull_window = Window.orderBy("snapshot_id")
    numbered = pull_dates.select(
        "snapshot_id",
        "as_of",
        F.row_number().over(pull_window).alias("pull_no"),
        F.lag("snapshot_id").over(pull_window).alias("previous_id"),
        F.lead("snapshot_id").over(pull_window).alias("next_id"),
        F.lead("as_of").over(pull_window).alias("next_as_of"),
    )
    table, boundary_ids = materialize_observing(
        numbered,
        first_id=F.min("snapshot_id"),
        second_last_id=F.max("previous_id"),
        last_id=F.max("snapshot_id"),
    )
    return PullSequence(table, **boundary_ids)


def get_complete_pulls(manifests: DataFrame) -> PullSequence:
    """Return the sequence of complete pulls."""
    return build_pull_sequence(get_complete_pull_dates(manifests))


def join_pull_sequence(snapshots: DataFrame, pulls: PullSequence) -> DataFrame:
    """Inner join archived rows to the pull sequence table on `snapshot_id`."""
    in_range = snapshots.filter(
        F.col("snapshot_id").between(pulls.first_id, pulls.last_id)
    )
    salt_columns = [name for name in snapshots.columns if name != "snapshot_id"][:1]
    return lookup_join(
        in_range,
        pulls.table,
        ["snapshot_id"],
        salt_columns,
        "inner",
        MAX_BROADCAST_BYTES,
    )


def filter_to_pulls(snapshots: DataFrame, pulls: PullSequence) -> DataFrame:
    """Filter archived rows to the given pulls and add each pull's `as_of`."""
    return join_pull_sequence(snapshots, pulls).select("as_of", *snapshots.columns)


def filter_by_snapshot_id(snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """Filter archived rows to a single pull."""
    return snapshots.filter(F.col("snapshot_id") == snapshot_id)


def deduplicate_inventory(inventory: DataFrame) -> DataFrame:
    """Keep one row per asset and pull. Duplicates come from retried writes and occur only in the archive."""
    return (
        deduplicate_by_key(inventory, pull_key_columns(inventory, "uid"))
        if is_archived(inventory)
        else inventory
    )


def repartition_by_asset(inventories: DataFrame) -> DataFrame:
    """Repartition archived rows by `uid` into bounded-size partitions, co-locating all pulls of an asset.

    This avoids further shuffles in `deduplicate_inventory` and per-asset windows, and a sort in the scan stage.
    A first pass over the key columns sizes the partitions and finds hot keys with enough duplicates to cause
    skew. Only those keys are deduplicated here, so the estimate does not affect final results.
    """
    key_hash = F.xxhash64(*pull_key_columns(inventories, "uid"))
    sketch = F.call_function("approx_top_k", key_hash, F.lit(_MOST_FREQUENT_ROWS))
    n_rows, top_keys = inventories.agg(F.count("*"), sketch).first()
    is_hot_key = key_hash.isin(
        [key for key, key_count in top_keys if key_count > MIN_TASK_ROWS]
    )
    partially_deduplicated = union_all(
        inventories.filter(~is_hot_key),
        deduplicate_inventory(inventories.filter(is_hot_key)),
    )
    n_cores = inventories.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_rows // MAX_TASK_ROWS + 1, min(n_rows // MIN_TASK_ROWS, n_cores)
    )
    return partially_deduplicated.repartition(n_partitions, "uid")
