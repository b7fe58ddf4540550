"""Measure each asset's downstream impact across its direct and transitive dependants.

Aggregates are propagated up the parent links without building the transitive closure. Cycles are detected
and removed first, leaving a forest. Each cycle then receives the totals of the trees attached to it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import sum_columns
from shelflife.operators.lineage import get_parent_links
from shelflife.scaling.graphs import follow_links, resolve_cycles
from shelflife.scaling.joins import lookup_join, union_all
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.session import run_concurrently
from shelflife.sources.scratch import materialize, materialize_observing


def _impact_aggregates() -> list[Column]:
    return [
        *sum_columns("n_dependants", "n_direct", "n_counted"),
        F.max("max_depth").alias("max_depth"),
    ]


def _get_non_leaf_links(links: DataFrame) -> DataFrame:
    """Return the links of non-leaf assets. Most assets are leaves, which neither form cycles nor propagate totals."""
    parents = links.select(F.col("target").alias("node")).distinct()
    return links.select("node", "target").join(parents, "node", "left_semi")


def _propagate_to_ancestors(
    totals: DataFrame, pointers: DataFrame, distance: int
) -> DataFrame:
    """Return the totals propagated to ancestors `distance` hops up (flagged `is_new`), plus their source rows.

    Source nodes with no ancestor at this distance are dropped, since they have none further up either.
    """
    source_totals = lookup_join(
        totals, pointers, on=["node"], spread_by=["agency"], how="inner"
    ).withColumn("is_new", F.lit(False))
    propagated_totals = source_totals.withColumns(
        {
            "node": F.col("target"),
            "n_direct": F.lit(0),
            "max_depth": F.col("max_depth") + distance,
            "is_new": F.lit(True),
        }
    )
    return (
        union_all(source_totals, propagated_totals)
        .groupBy("node", "agency", "is_new")
        .agg(*_impact_aggregates())
    )


def _double_jump_pointers(pointers: DataFrame) -> DataFrame:
    joined = lookup_join(
        pointers,
        pointers.toDF("target", "further"),
        on=["target"],
        spread_by=["node"],
        how="inner",
    )
    return joined.select("node", F.col("further").alias("target"))


def _aggregate_dependants_by_agency(forest: DataFrame) -> DataFrame:
    """Compute impact metrics for each `node` in an acyclic set of links, grouped by the dependants' agency.

    Uses pointer jumping: each node propagates the totals for its descendants within `n` hops to its ancestor
    `n` hops up, whose totals then cover `2n` hops.
    """
    totals = forest.groupBy(F.col("target").alias("node"), "agency").agg(
        F.count("*").alias("n_dependants"),
        F.count("*").alias("n_direct"),
        F.count_if("is_counted").alias("n_counted"),
        F.lit(1).alias("max_depth"),
        F.lit(True).alias("is_new"),
    )
    pointers = _get_non_leaf_links(forest)
    distance = 1
    contributions = []
    while True:
        writes = (
            partial(materialize, totals),
            partial(materialize_observing, pointers, n_jumps=F.count("*")),
        )
        totals, (pointers, observed_metrics) = run_concurrently(
            forest.sparkSession, writes
        )
        contributions.append(totals.filter("is_new"))
        if not observed_metrics["n_jumps"]:
            return (
                union_all(*contributions)
                .groupBy("node", "agency")
                .agg(*_impact_aggregates())
            )
        totals = _propagate_to_ancestors(totals, pointers, distance)
        pointers = _double_jump_pointers(pointers)
        distance = 2 * distance


def _compute_cycle_impact(
    cycle_members: DataFrame, subtree_totals: DataFrame
) -> DataFrame:
    """Compute the impact of each cycle member, whose dependants are all other assets in or downstream of the cycle."""
    member_totals = cycle_members.select(
        "*",
        F.lit(1).alias("n_dependants"),
        F.col("is_counted").cast("int").alias("n_counted"),
        F.lit(0).alias("max_depth"),
        F.col("node").alias("member"),
    )
    downstream_totals = lookup_join(
        subtree_totals,
        cycle_members.select("node", "loop", "place"),
        ["node"],
        ["agency"],
        how="inner",
    )
    contributions = materialize(
        union_all(member_totals, downstream_totals).withColumn(
            "reach", F.col("max_depth") + F.col("place")
        )
    )

    cycle_totals = contributions.groupBy("loop").agg(
        F.sum("n_dependants").alias("n_assets"),
        F.sum("n_counted").alias("n_datasets"),
        F.count_distinct("agency").alias("n_agencies"),
        F.max("place").alias("length"),
        F.max("reach").alias("longest_reach"),
    )
    members_with_unique_agency = (
        contributions.filter(F.isnotnull("agency"))
        .groupBy("loop", "agency")
        .agg(F.sum("n_dependants").alias("n_alone"), F.max("member").alias("node"))
        .filter("n_alone = 1 AND node IS NOT NULL")
        .select("node", "n_alone")
    )
    # `reach` is the longest path that enters the cycle at this member and ends at its minimum node. A path that
    # enters closer to the minimum node than a given member must wrap around the cycle to reach that member.
    nodes = with_preceding_aggregates(
        contributions.groupBy("loop", "place", "node").agg(
            *sum_columns("n_direct"),
            F.max("reach").alias("reach"),
            F.bool_or("is_counted").alias("is_counted"),
        ),
        by=["loop"],
        order=["place"],
        nearer_reach=(F.max, F.col("reach")),
    ).join(members_with_unique_agency, "node", "left")
    max_depth = F.greatest(
        "longest_reach", F.col("nearer_reach") + F.col("length")
    ) - F.col("place")
    return lookup_join(
        nodes, cycle_totals, on=["loop"], spread_by=["node"], how="inner"
    ).select(
        "node",
        (F.col("n_assets") - 1).alias("n_dependants"),
        (F.col("n_direct") + (F.col("length") > 1).cast("int")).alias("n_direct"),
        (F.col("n_datasets") - F.col("is_counted").cast("int")).alias("n_counted"),
        (F.col("n_agencies") - F.coalesce("n_alone", F.lit(0))).alias("n_agencies"),
        max_depth.cast("int").alias("max_depth"),
    )


def measure_impact(assets: DataFrame) -> DataFrame:
    """Compute the count, distinct agency count and maximum depth of dependants for each classified asset with any."""
    agency = F.nullif("listed_agency", F.lit("")).alias("agency")
    links = materialize(get_parent_links(assets, agency, "is_counted"))
    cycle_positions = resolve_cycles(
        follow_links(_get_non_leaf_links(links)).endless
    ).filter(F.isnotnull("place"))
    cycle_members = materialize(links.join(cycle_positions, "node").drop("target"))
    subtree_totals = _aggregate_dependants_by_agency(
        links.join(cycle_members, "node", "left_anti")
    )

    tree_impact = (
        subtree_totals.groupBy("node")
        .agg(*_impact_aggregates(), F.count("agency").alias("n_agencies"))
        .join(assets.select(F.col("uid").alias("node")), "node", "left_semi")
        .join(cycle_members, "node", "left_anti")
    )
    impact = (
        _compute_cycle_impact(cycle_members, subtree_totals)
        .filter("n_dependants > 0")
        .unionByName(tree_impact)
    )
    return impact.withColumnRenamed("node", "uid")
