"""Pull archive: one directory per snapshot and table, plus a manifest log that streams can consume.

A manifest is appended only after both of its snapshot's tables are written, so readers that see the manifest
always find complete data. The archive can be read as a `Catalog`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import sum_columns
from shelflife.operators.pulls import (
    COMPLETE,
    repartition_by_asset,
    get_complete_pulls,
    deduplicate_inventory,
)
from shelflife.policy import PRODUCTION, Policy
from shelflife.pull import validate_pulls
from shelflife.scaling.joins import union_all
from shelflife.session import run_concurrently
from shelflife.sources.catalog import EXPIRED_PULLS, Catalog, literal_table
from shelflife.sources.files import SharedPath
from shelflife.sources.output import OutputFolder
from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.scratch import materialize

ARCHIVE_TABLES = ("pull_manifests", "inventory_snapshots", "tracker_snapshots")

# All pulls less than this many days old are retained.
RETENTION_DAYS = 30

_MANIFEST_LOG_NAME = "pull_manifests.parquet"


def _manifest_log_path(archive: OutputFolder) -> str:
    return f"{archive.root}/{_MANIFEST_LOG_NAME}"


def _read_manifests(archive: OutputFolder) -> DataFrame:
    spark = archive.spark
    schema = SCHEMAS["pull_manifests"]
    if SharedPath(spark, _manifest_log_path(archive)).exists():
        return spark.read.schema(schema).parquet(_manifest_log_path(archive))
    return literal_table(spark, [], schema)


def _append_manifests(archive: OutputFolder, manifests: DataFrame) -> None:
    """Append manifests to the log, partitioned by `snapshot_id` so that each can expire independently."""
    manifests.dropDuplicates(["snapshot_id"]).write.parquet(
        archive.new_folder(_MANIFEST_LOG_NAME), partitionBy="snapshot_id"
    )


def _list_manifest_dirs(
    archive: OutputFolder, snapshot_ids: Iterable[int]
) -> list[str]:
    partitions = {f"snapshot_id={snapshot_id}" for snapshot_id in snapshot_ids}
    log_path = _manifest_log_path(archive)
    batch_dirs = (
        f"{log_path}/{name}" for name in SharedPath(archive.spark, log_path).names()
    )
    return sorted(
        f"{batch_dir}/{partition}"
        for batch_dir in batch_dirs
        for partition in partitions & {*SharedPath(archive.spark, batch_dir).names()}
    )


def _collect_snapshot_ids(df: DataFrame) -> set[int]:
    """Collect the distinct snapshot ids to the driver, which needs them to build partition paths."""
    return {row.snapshot_id for row in df.select("snapshot_id").distinct().collect()}


def _get_expired_ids(archive: OutputFolder) -> set[int]:
    edition = archive.current()
    return (
        _collect_snapshot_ids(edition.read(EXPIRED_PULLS))
        if EXPIRED_PULLS in edition
        else set()
    )


def _get_stored_ids(archive: OutputFolder) -> set[int]:
    return set(archive.current().notes.get("snapshot_ids", ()))


def _store(
    archive: OutputFolder,
    snapshot_ids: Sequence[int],
    inventories: DataFrame,
    trackers: DataFrame,
) -> None:
    tables = {"inventory_snapshots": inventories, "tracker_snapshots": trackers}
    with archive.next_edition(
        snapshot_ids=sorted(_get_stored_ids(archive).union(snapshot_ids))
    ) as draft:
        write_tasks = (
            partial(draft.replace_partitions, *table, "snapshot_id", snapshot_ids)
            for table in tables.items()
        )
        run_concurrently(archive.spark, write_tasks)


def store_snapshot(
    archive: OutputFolder, snapshot_id: int, inventory: DataFrame, tracker: DataFrame
) -> None:
    """Write or overwrite one snapshot's partitions, leaving other snapshots' files untouched."""
    snapshot_id_col = F.lit(snapshot_id).cast("long").alias("snapshot_id")
    _store(
        archive,
        [snapshot_id],
        inventory.select(snapshot_id_col, "*"),
        tracker.select(snapshot_id_col, "*"),
    )


def import_snapshots(source: Catalog, archive: OutputFolder) -> set[int]:
    """Copy missing snapshots and manifests from `source` to the archive. Return all snapshot ids in `source`."""
    # List the manifests first, so the later file listings include the data for every manifest that is copied.
    tables = (source.manifests, source.inventory_snapshots, source.tracker_snapshots)
    source_ids = _collect_snapshot_ids(
        union_all(*(table.select("snapshot_id") for table in tables))
    )
    # Snapshots copied before their manifest arrived may be incomplete, so they are copied again.
    unseen_manifests = source.manifests.join(
        _read_manifests(archive), "snapshot_id", "left_anti"
    )
    new_manifests = Catalog(archive.spark, archive.root).unexpired(unseen_manifests)
    new_manifest_ids = _collect_snapshot_ids(new_manifests)
    ids_to_copy = sorted(source_ids - _get_stored_ids(archive) | new_manifest_ids)
    if ids_to_copy or not archive.current().tables:
        inventories = repartition_by_asset(
            source.inventory_snapshots.filter(F.col("snapshot_id").isin(ids_to_copy))
        )
        _store(
            archive,
            ids_to_copy,
            deduplicate_inventory(inventories),
            source.tracker_snapshots,
        )
    if (
        new_manifest_ids
        or not SharedPath(archive.spark, _manifest_log_path(archive)).exists()
    ):
        _append_manifests(archive, new_manifests)
    return source_ids


def archive_pull(
    source: Catalog, archive: OutputFolder, as_of: date, snapshot_id: int | None = None
) -> int:
    """Archive the current pull of `source` and commit its manifest, unless already committed. Return its snapshot id.

    If `source` contains earlier snapshots, they are imported first and the new id follows theirs. Otherwise
    it follows the archive's latest manifest; pass `snapshot_id` to make rerunning a completed run idempotent.

    Raises:
        ValueError: The id already has a manifest for a different date, or has expired.
    """
    has_snapshots = all(name in source for name in ARCHIVE_TABLES)
    imported_ids = import_snapshots(source, archive) if has_snapshots else set()
    manifests = _read_manifests(archive)
    expired_ids = _get_expired_ids(archive)
    if snapshot_id is None:
        snapshot_id = (
            max(
                (
                    imported_ids
                    if has_snapshots
                    else _collect_snapshot_ids(manifests) | expired_ids
                ),
                default=0,
            )
            + 1
        )
    if snapshot_id in expired_ids:
        raise ValueError(f"Snapshot {snapshot_id} has already expired.")

    existing_manifest = manifests.filter(F.col("snapshot_id") == snapshot_id).first()
    if existing_manifest is None:
        store_snapshot(archive, snapshot_id, source.inventory, source.tracker)
        manifest = literal_table(
            archive.spark, [(snapshot_id, as_of, COMPLETE)], SCHEMAS["pull_manifests"]
        )
        _append_manifests(
            archive, manifest.withColumn("received_at", F.localtimestamp())
        )
    elif existing_manifest.as_of != as_of:
        raise ValueError(
            f"Snapshot {snapshot_id} is already the pull of {existing_manifest.as_of}."
        )
    return snapshot_id


def count_snapshot_rows(archive: Catalog) -> DataFrame:
    """Return the inventory and tracker row counts for each non-empty snapshot."""
    row_indicators = union_all(
        archive.inventory_snapshots.select(
            "snapshot_id", F.lit(1).alias("n_inventory_rows")
        ),
        archive.tracker_snapshots.select(
            "snapshot_id", F.lit(1).alias("n_tracker_rows")
        ),
    )
    return row_indicators.groupBy("snapshot_id").agg(
        *sum_columns("n_inventory_rows", "n_tracker_rows")
    )


def summarize_archive(archive: Catalog) -> DataFrame:
    """Return one row per manifest, with its snapshot's row count in each table."""
    manifests = archive.manifests.drop("received_at").distinct()
    return manifests.join(count_snapshot_rows(archive), "snapshot_id", "left").fillna(0)


def evaluate_retention(
    archive: Catalog, as_of: date, keep_days: int, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return each snapshot's `as_of` date, total `n_rows` across both tables, and retention `outcome`.

    A snapshot is retained as "unannounced" if it has no manifest (its write may be in progress), "recent" if it is
    less than `keep_days` old, or "monthly" if it is the last valid one of its month. All others are "expired".
    """
    valid_pulls = validate_pulls(
        archive, get_complete_pulls(archive.manifests), policy
    ).filter("is_good")
    latest_per_month = valid_pulls.groupBy(
        F.trunc("as_of", "month").alias("month")
    ).agg(F.max("snapshot_id").alias("snapshot_id"))
    outcome = (
        F.when(F.isnull("as_of"), "unannounced")
        .when(F.col("as_of") > as_of - timedelta(keep_days), "recent")
        .when(F.isnotnull("month"), "monthly")
        .otherwise("expired")
    )
    n_rows = F.zeroifnull(F.col("n_inventory_rows") + F.col("n_tracker_rows"))
    return (
        archive.manifests.select("snapshot_id", "as_of")
        .distinct()
        .join(count_snapshot_rows(archive), "snapshot_id", "full")
        .join(latest_per_month, "snapshot_id", "left")
        .select(
            "snapshot_id", "as_of", outcome.alias("outcome"), n_rows.alias("n_rows")
        )
    )


def thin_archive(
    archive: OutputFolder,
    as_of: date,
    keep_days: int = RETENTION_DAYS,
    policy: Policy = PRODUCTION,
) -> tuple[DataFrame, list[str]]:
    """Remove expired snapshots from an archive, leaving other snapshots' files untouched.

    A single edition atomically drops their rows and hides their manifests, so `Catalog` readers never see a manifest
    without its data. Their files are then deleted, manifests first, but only if this run wrote them through
    `archive`. Files written by other runs are listed, never deleted.

    Returns:
        The result of `evaluate_retention`, and the remaining obsolete directories in a safe deletion order.
    """
    outcomes = materialize(
        evaluate_retention(
            Catalog(archive.spark, archive.root), as_of, keep_days, policy
        )
    )
    expired = outcomes.filter("outcome = 'expired'").select("snapshot_id")
    if expired_ids := _collect_snapshot_ids(expired):
        with archive.next_edition() as draft:
            draft.append(EXPIRED_PULLS, expired)
            for name in ("inventory_snapshots", "tracker_snapshots"):
                draft.drop_partitions(name, "snapshot_id", expired_ids)

    remaining_manifest_dirs = archive.remove_own(
        _list_manifest_dirs(archive, _get_expired_ids(archive))
    )
    data_dirs = archive.current().superseded_folders()
    # Keep the data while any expired manifest file remains, since readers unaware of editions could still use it.
    return outcomes, (
        remaining_manifest_dirs + data_dirs
        if remaining_manifest_dirs
        else archive.remove_own(data_dirs)
    )
