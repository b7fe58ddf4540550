"""Trace asset lineage by following `parent_uid` through nested views, to any depth.

An asset's parent is the inventory entry referenced by its `parent_uid`, regardless of asset type. Links may
be dangling or form cycles, and a parent may have any number of children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.scaling.graphs import follow_links, resolve_cycles
from shelflife.scaling.joins import lookup_join, union_all
from shelflife.sources.scratch import materialize


def get_parent_links(assets: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return a child (`node`) to parent (`target`) link for each asset with a `parent_uid`."""
    children = assets.filter(F.isnotnull("parent_uid"))
    return children.select(
        F.col("uid").alias("node"), F.col("parent_uid").alias("target"), *extra_columns
    )


def _join_target_columns(
    paths: DataFrame, assets: DataFrame, *columns: str | Column, how: str = "left"
) -> DataFrame:
    """Join the given columns of the `target` asset onto each link or path."""
    target_lookup = assets.select(F.col("uid").alias("target"), *columns)
    return lookup_join(paths, target_lookup, on=["target"], spread_by=["node"], how=how)


def trace_roots(inventory: DataFrame) -> DataFrame:
    """Return each asset's root ancestor (`root_uid`), its `depth` from that root, and its `lineage` status.

    A "rooted" chain ends at an asset with no parent, and a "broken" chain at one with an unknown parent. For
    "in_loop" and "below_loop" assets, the root is the cycle's minimum uid and the depth is null.
    """
    links = materialize(
        _join_target_columns(
            get_parent_links(inventory), inventory, F.lit(True).alias("is_listed")
        )
    )
    orphans = links.filter(F.isnull("is_listed")).select(
        F.col("node").alias("uid"), F.lit("broken").alias("lineage")
    )
    parentless = inventory.filter(F.isnull("parent_uid")).select(
        "uid", F.lit("rooted").alias("lineage")
    )
    paths = follow_links(links.filter("is_listed"))

    roots = parentless.union(orphans).select("uid", "uid", F.lit(0), "lineage")
    descendants = _join_target_columns(paths.ended, orphans, "lineage").select(
        "node",
        "target",
        F.col("steps").cast("int"),
        F.coalesce("lineage", F.lit("rooted")),
    )
    cyclic_lineage = resolve_cycles(paths.endless).select(
        "node",
        "loop",
        F.lit(None),
        F.when(F.isnull("place"), "below_loop").otherwise("in_loop"),
    )
    lineage_dfs = (roots, descendants, cyclic_lineage)
    return union_all(
        *(df.toDF("uid", "root_uid", "depth", "lineage") for df in lineage_dfs)
    )


def inherit_agencies(inventory: DataFrame) -> DataFrame:
    """Resolve each missing agency from the nearest ancestor that has one, returning nulls if none does."""
    agency = F.col("datasetinformation_agency")
    assets_without_agency = inventory.filter(agency.isNull() | (agency == ""))
    paths = follow_links(get_parent_links(assets_without_agency)).ended
    inherited_agencies = _join_target_columns(
        paths, inventory.filter(agency != ""), agency, how="inner"
    ).select(
        F.col("node").alias("uid"),
        agency.alias("agency"),
        F.col("target").alias("source_uid"),
        F.col("steps").cast("int").alias("n_steps"),
    )
    return assets_without_agency.select("uid").join(inherited_agencies, "uid", "left")


def find_stale_upstream(assessed_assets: DataFrame) -> DataFrame:
    """Return the nearest stale upstream dataset for each asset that has one, excluding self-references."""
    is_stale = ~F.col("is_fresh")
    assets = materialize(
        assessed_assets.filter(is_stale | F.isnotnull("parent_uid")).select(
            "uid", "parent_uid", "agency", "age_days", "is_fresh", "is_counted"
        )
    )
    stale_assets = assets.filter(is_stale)
    links = _join_target_columns(
        get_parent_links(assets), stale_assets, F.lit(True).alias("ended")
    ).fillna({"ended": False})
    paths = follow_links(links).ended.filter("node != target")
    stale_sources = _join_target_columns(
        paths, stale_assets, "agency", "age_days", how="inner"
    ).select(
        F.col("node").alias("uid"),
        F.col("target").alias("source_uid"),
        F.col("steps").cast("int").alias("n_steps"),
        F.col("agency").alias("source_agency"),
        F.col("age_days").alias("source_age_days"),
    )
    return stale_sources.join(assets.select("uid", "is_counted"), "uid")
