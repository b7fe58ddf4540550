"""Change data capture (CDC) operators for keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.sources.schemas import INVENTORY_COLUMNS


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per asset in a batch or streaming feed, by `changed_at` and then `change_id`.

    Using `max` tolerates out-of-order and duplicate delivery, and allows partial aggregation before the shuffle.
    """
    change = F.struct(
        "changed_at",
        "change_id",
        "is_deleted",
        *(c for c in INVENTORY_COLUMNS if c != "uid"),
    )
    return (
        changes.groupBy("uid").agg(F.max(change).alias("last")).select("uid", "last.*")
    )


def apply_changes(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of upserts and deletes to the inventory, setting `last_change_id` on upserted rows.

    A change replaces the entire row and always takes precedence over the existing row.
    """
    unchanged = inventory.join(changes.select("uid").distinct(), "uid", "left_anti")
    upserts = get_latest_changes(changes).filter(~F.col("is_deleted"))
    return unchanged.select(*INVENTORY_COLUMNS).unionByName(
        upserts.select(*INVENTORY_COLUMNS, F.col("change_id").alias("last_change_id")),
        allowMissingColumns=True,
    )


def compare_tables(current: DataFrame, desired: DataFrame, key: str) -> DataFrame:
    """Diff two tables, returning one row per key in either table with the `change_kind` from `current` to `desired`.

    Values come from `desired`, or from `current` for "deleted" keys. The comparison is null-safe.
    """
    values = F.struct(*desired.drop(key).columns)
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        current.select(key, values.alias("old"))
        .join(desired.select(key, values.alias("new")), key, "full")
        .withColumn("values", F.coalesce(new, old))
        .select(key, "values.*", change_kind.alias("change_kind"))
    )
