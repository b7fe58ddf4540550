"""Detect unparseable dates and validate pulls before reports are published.

An invalid date *blocks* a run only if the reports use its row. Validation runs as a separate query instead
of raising an error during parsing, because the optimizer could move that error ahead of a filter or prune it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import is_unparseable_date
from shelflife.functions.text import is_blank
from shelflife.operators.assets import mark_counted, get_published_parent_ids
from shelflife.operators.pulls import (
    is_complete,
    pull_key_columns,
    pull_scope_columns,
    deduplicate_inventory,
)
from shelflife.operators.releases import DATE_COLUMNS, is_live
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import union_all
from shelflife.sources.scratch import materialize

RAW_UPDATE_DATE_COLUMN = "last_data_updated_date"

_GATE_COUNTS = {
    "n_assets": "asset",
    "n_plans": "plan",
    "n_bad_inventory_dates": "inventory",
    "n_bad_tracker_dates": "tracker",
}


def _to_reject_records(marked_assets: DataFrame) -> DataFrame:
    return marked_assets.select(
        *pull_scope_columns(marked_assets),
        F.lit("inventory").alias("source"),
        "uid",
        F.lit(RAW_UPDATE_DATE_COLUMN).alias("column_name"),
        F.col(RAW_UPDATE_DATE_COLUMN).alias("bad_text"),
        F.col("is_counted").alias("blocking"),
    )


def _find_inventory_rejects(inventory: DataFrame, policy: Policy) -> DataFrame:
    """Find inventory rows with unparseable dates. These are rare, so filter before looking up parent assets."""
    unparseable = inventory.filter(
        is_unparseable_date(F.col(RAW_UPDATE_DATE_COLUMN), policy.date_formats)
    )
    rejects = materialize(
        unparseable.select(
            *pull_key_columns(inventory, "uid"),
            "type",
            "parent_uid",
            RAW_UPDATE_DATE_COLUMN,
        )
    )
    return _to_reject_records(
        mark_counted(
            rejects, get_published_parent_ids(inventory, policy, of=rejects), policy
        )
    )


def _find_tracker_rejects(tracker: DataFrame, policy: Policy) -> DataFrame:
    dates = tracker.unpivot(
        [*pull_key_columns(tracker, "u_id"), "release_status"],
        [*DATE_COLUMNS],
        "column_name",
        "bad_text",
    )
    return dates.filter(
        is_unparseable_date(F.col("bad_text"), policy.date_formats)
    ).select(
        *pull_scope_columns(tracker),
        F.lit("tracker").alias("source"),
        F.col("u_id").alias("uid"),
        "column_name",
        "bad_text",
        is_live(policy).alias("blocking"),
    )


def date_rejects(
    inventory: DataFrame, tracker: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return one row per unparseable last update, deadline or release date, with a `blocking` flag.

    The date made public is not validated because it is entered manually and no rule depends on it.
    """
    return _find_inventory_rejects(inventory, policy).unionByName(
        _find_tracker_rejects(tracker, policy)
    )


def find_classified_date_rejects(
    assets: DataFrame, tracker: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return a pull's `date_rejects` from already classified assets, which must include `RAW_UPDATE_DATE_COLUMN`."""
    unparseable = assets.filter(
        F.isnull("last_updated") & ~is_blank(F.col(RAW_UPDATE_DATE_COLUMN))
    )
    return _to_reject_records(unparseable).unionByName(
        _find_tracker_rejects(tracker, policy)
    )


def validate_snapshots(
    manifests: DataFrame,
    inventories: DataFrame,
    trackers: DataFrame,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return row counts, blocking date counts and a verdict ("failed", "refused" or "good") per pull in `manifests`."""
    blocking_rejects = date_rejects(inventories, trackers, policy).filter("blocking")
    tagged_rows = union_all(
        deduplicate_inventory(inventories).select(
            "snapshot_id", F.lit("asset").alias("source")
        ),
        trackers.select("snapshot_id", F.lit("plan").alias("source")),
        blocking_rejects.select("snapshot_id", "source"),
    )
    counts = tagged_rows.groupBy("snapshot_id").agg(
        *(
            F.count_if(F.col("source") == source).alias(name)
            for name, source in _GATE_COUNTS.items()
        )
    )
    verdict = (
        F.when(~is_complete(), "failed")
        .when(
            F.col("n_bad_inventory_dates") + F.col("n_bad_tracker_dates") > 0, "refused"
        )
        .otherwise("good")
    )
    return (
        manifests.dropDuplicates(["snapshot_id"])
        .join(counts, "snapshot_id", "left")
        .fillna(0, subset=list(_GATE_COUNTS))
        .select("snapshot_id", "as_of", *_GATE_COUNTS, verdict.alias("verdict"))
    )
