"""Reconcile the tracker with the inventory: status conflicts, ownership mismatches and agency aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import parse_timestamp
from shelflife.functions.measures import sum_columns
from shelflife.functions.text import is_blank, normalize_name
from shelflife.operators.releases import is_released, is_scheduled
from shelflife.policy import REMOVED_FROM_PORTAL
from shelflife.scaling.graphs import connected_components
from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import materialize

# A tracker name is an alias of the inventory name that owns a majority, and at least this many, of its releases.
MIN_ALIAS_EVIDENCE = 2


def find_tracker_conflicts(tracker: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per asset id and conflict type, with the number of affected tracker rows.

    Rows are aggregated by id before the join, so a heavily used placeholder id cannot skew it.
    """
    has_date = parse_timestamp(F.col("release_date")).isNotNull()
    # Counts, min and max can be combined map-side, unlike a distinct count.
    counts_by_id = (
        tracker.filter(F.isnotnull("u_id"))
        .groupBy("u_id")
        .agg(
            F.count("*").alias("n_all"),
            F.count_if(is_released()).alias("n_released"),
            F.count_if(is_scheduled()).alias("n_scheduled"),
            F.count_if(F.col("release_status") == REMOVED_FROM_PORTAL).alias(
                "n_removed"
            ),
            F.count_if(is_released() & ~has_date).alias("n_released_undated"),
            F.count_if(is_scheduled() & has_date).alias("n_scheduled_dated"),
            (F.min("release_status") != F.max("release_status")).alias("is_mixed"),
        )
    )
    is_listed = F.isnotnull("uid")
    issues = {
        "released_not_listed": F.when(~is_listed, F.col("n_released")),
        "scheduled_but_listed": F.when(is_listed, F.col("n_scheduled")),
        "removed_but_listed": F.when(is_listed, F.col("n_removed")),
        "released_without_date": F.col("n_released_undated"),
        "scheduled_with_date": F.col("n_scheduled_dated"),
        "mixed_statuses": F.when(F.col("is_mixed"), F.col("n_all")),
    }
    return (
        counts_by_id.join(
            inventory.select("uid"), F.col("u_id") == F.col("uid"), "left"
        )
        .withColumns(issues)
        .unpivot("u_id", list(issues), "issue", "n_rows")
        .filter("n_rows > 0")
    )


def count_owner_pairs(releases: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the released assets per pair of `tracker_agency` and non-null `inventory_agency`."""
    owners = inventory.select(
        F.col("uid").alias("u_id"),
        F.col("datasetinformation_agency").alias("inventory_agency"),
    )
    return (
        releases.filter(F.col("has_id") & is_released())
        .join(owners.filter(F.isnotnull("inventory_agency")), "u_id")
        .groupBy(F.col("planned_by").alias("tracker_agency"), "inventory_agency")
        .agg(F.count("*").alias("n_releases"))
    )


def find_reassignments(owner_pairs: DataFrame) -> DataFrame:
    """Return the `count_owner_pairs` rows whose names differ, with their share of the tracker agency's releases."""
    tracker_agency = F.col("tracker_agency")
    inventory_agency = F.col("inventory_agency")
    # Wrap the join key in a struct to make the join null-safe.
    owner_pairs = materialize(owner_pairs).withColumn(
        "planner", F.struct(tracker_agency)
    )
    agency_totals = owner_pairs.groupBy("planner").agg(
        F.sum("n_releases").alias("n_of_planner")
    )
    mismatched = owner_pairs.filter(~tracker_agency.eqNullSafe(inventory_agency))
    return lookup_join(
        mismatched,
        agency_totals,
        on=["planner"],
        spread_by=["inventory_agency"],
        how="inner",
    ).select(
        tracker_agency,
        inventory_agency,
        "n_releases",
        F.try_divide("n_releases", "n_of_planner").alias("share_of_tracker_agency"),
        normalize_name(tracker_agency)
        .eqNullSafe(normalize_name(inventory_agency))
        .alias("spelling_only"),
    )


def _build_alias_edges(owner_pairs: DataFrame) -> DataFrame:
    """Build edges from each tracker agency to the majority owner of its releases, using normalized names."""
    named_pairs = owner_pairs.filter(
        ~is_blank(F.col("tracker_agency")) & ~is_blank(F.col("inventory_agency"))
    )
    top_owners = named_pairs.groupBy("tracker_agency").agg(
        F.max_by("inventory_agency", "n_releases").alias("inventory_agency"),
        F.max("n_releases").alias("n_leading"),
        F.sum("n_releases").alias("n_all"),
    )
    n_leading = F.col("n_leading")
    return top_owners.filter(
        (n_leading >= MIN_ALIAS_EVIDENCE) & (2 * n_leading > F.col("n_all"))
    ).select(
        normalize_name(F.col("tracker_agency")).alias("node"),
        normalize_name(F.col("inventory_agency")).alias("target"),
    )


def group_agency_aliases(
    inventory: DataFrame, tracker: DataFrame, owner_pairs: DataFrame
) -> DataFrame:
    """Group each agency's aliases and select the one with the most assets as the canonical name.

    Names that normalize to the same key share one graph node, which avoids pairwise edges between variants.
    """
    mentions = inventory.select(
        F.col("datasetinformation_agency").alias("agency"), F.lit(1).alias("n_assets")
    ).unionByName(tracker.select("agency", F.lit(0).alias("n_assets")))
    names = materialize(
        mentions.filter(~is_blank(F.col("agency")))
        .groupBy("agency")
        .agg(*sum_columns("n_assets"))
        .withColumn("node", normalize_name(F.col("agency")))
    )
    members = materialize(
        lookup_join(
            names,
            connected_components(_build_alias_edges(owner_pairs)),
            on=["node"],
            spread_by=["agency"],
        ).select(
            "agency", "n_assets", F.coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("n_assets"), "agency"))["agency"].alias(
            "canonical_agency"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup_join(
        members, groups, on=["component"], spread_by=["agency"], how="inner"
    ).drop("component")
