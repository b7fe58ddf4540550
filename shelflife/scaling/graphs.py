"""Graph traversal to any depth in a logarithmic number of joins.

Uses pointer doubling: a path of `n` steps is extended with the path from its target node, giving `2n`
steps. Each iteration processes only the active paths and is materialized to shared storage, so losing
an executor requires recomputing at most one iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.scaling.joins import lookup_join, union_all
from shelflife.sources.scratch import materialize, materialize_observing


@dataclass(frozen=True)
class Walks:
    """Traversal results for each `node` with an outgoing edge.

    Attributes:
        ended: Paths that terminate, with their final `target` and number of `steps`.
        endless: Paths that enter a cycle, as far as they were traversed; see `resolve_cycles`.
    """

    ended: DataFrame
    endless: DataFrame


def _double_walks(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path from its target, or mark it as ended if there is none.

    `least` holds the minimum node visited and the number of steps taken to first reach it.
    """
    next_path = F.col("onward")
    lookup_df = known_paths.select(
        F.col("node").alias("target"),
        F.struct("target", "steps", "ended", "least").alias("onward"),
    )
    next_min = next_path["least"].withField(
        "steps", F.col("steps") + next_path["least"]["steps"]
    )
    return lookup_join(paths, lookup_df, on=["target"], spread_by=["node"]).select(
        "node",
        F.coalesce(next_path["target"], "target").alias("target"),
        F.coalesce(F.col("steps") + next_path["steps"], "steps").alias("steps"),
        F.coalesce(next_path["ended"], F.lit(True)).alias("ended"),
        F.least("least", next_min).alias("least"),
    )


def follow_links(edges: DataFrame) -> Walks:
    """Traverse the graph from every node until reaching a node with no outgoing edge.

    Args:
        edges: At most one row per `node`, with a non-null `target`. An optional boolean column `ended`
            marks edges whose target stops the traversal, even if that target has an outgoing edge.
    """
    one_step = F.lit(1).cast("long").alias("steps")
    paths = edges.select(
        "node",
        "target",
        one_step,
        "ended" if "ended" in edges.columns else F.lit(False).alias("ended"),
        F.struct(F.col("target").alias("node"), one_step).alias("least"),
    )
    completed_dfs, prev_active_count = [], None
    while True:
        paths, metrics = materialize_observing(
            paths, n_going=F.count_if(~F.col("ended"))
        )
        completed_dfs.append(paths.filter("ended"))
        active_paths = paths.filter(~F.col("ended"))
        # The shortest remaining acyclic path ends in each iteration. If none ended, only cycles remain.
        if metrics["n_going"] in (0, prev_active_count):
            return Walks(
                union_all(*completed_dfs).select("node", "target", "steps"),
                active_paths,
            )
        prev_active_count = metrics["n_going"]
        paths = _double_walks(active_paths, union_all(*completed_dfs[:-1], paths))


def resolve_cycles(cyclic_paths: DataFrame) -> DataFrame:
    """Return the cycle that each `node` reaches (`loop`) and the node's position in it (`place`).

    A cycle is identified by its minimum node. `place` is the number of steps to that node, from 1 up to the
    cycle length for the minimum node itself. It is null for nodes that only lead into the cycle.
    """
    while True:
        targets = cyclic_paths.select(F.col("target").alias("node")).distinct()
        reached_df = materialize(cyclic_paths.join(targets, "node", "left_semi"))
        # Once the paths form a permutation of the reached nodes, those are exactly the cycle nodes. Once
        # each has the same minimum node as its target, that minimum holds for the entire cycle.
        if (
            reached_df.select("node", "least.node")
            .subtract(reached_df.select("target", "least.node"))
            .isEmpty()
        ):
            break
        cyclic_paths = materialize(_double_walks(cyclic_paths, reached_df))

    cycles = reached_df.select(
        F.col("node").alias("target"), F.col("least.node").alias("loop")
    )
    positions = reached_df.select("node", F.col("least.steps").alias("place"))
    labeled_paths = lookup_join(
        cyclic_paths, cycles, on=["target"], spread_by=["node"], how="inner"
    )
    return labeled_paths.join(positions, "node", "left").select("node", "loop", "place")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    lookup_df = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    other_columns = [name for name in df.columns if name != column]
    joined_df = lookup_join(df, lookup_df, on=[column], spread_by=other_columns)
    return joined_df.select(F.coalesce("_label", column).alias(column), *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with the minimum node of its component, as `component`.

    The minimum nodes themselves are omitted. Each node is linked to its minimum neighbor, the resulting
    trees are contracted, and the algorithm recurses on the contracted graph. Every two levels of recursion
    at least halve the number of nodes.

    Args:
        edges: Pairs of `node` and `target`.
    """
    oriented_edges = edges.select(
        F.greatest("node", "target").alias("node"),
        F.least("node", "target").alias("target"),
    )
    edges, metrics = materialize_observing(
        oriented_edges.filter("node != target").distinct(), n_edges=F.count("*")
    )
    if not metrics["n_edges"]:
        return edges.withColumnRenamed("target", "component")

    parent_edges = edges.groupBy("node").agg(F.min("target").alias("target"))
    trees = follow_links(parent_edges).ended.select(
        "node", F.col("target").alias("component")
    )
    merged_trees = connected_components(
        _relabel(_relabel(edges, "node", trees), "target", trees)
    )
    return materialize(
        _relabel(trees, "component", merged_trees).unionByName(merged_trees)
    )
