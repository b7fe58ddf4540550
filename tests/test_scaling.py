"""Tests that the skew-resistant operations match brute-force results and spread hot keys across partitions."""

from collections import defaultdict
from datetime import date
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from shelflife.scaling import graphs, search
from shelflife.scaling.joins import fits_broadcast, salted_join
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.scaling.series import accumulate_daily_levels
from tests.support import assert_rows_equal, make_df, settings

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "16"}


def _largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(cluster, how):
    rng = Random(1)
    skewed_df = make_df(
        cluster,
        [(n % 400, rng.choice([0, 0, None, n % 30])) for n in range(500)],
        "id int, key int",
    )
    lookup_df = make_df(
        cluster,
        [(0, "twice"), (None, "never"), *((n, f"v{n}") for n in range(20))],
        "key int, value string",
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(20_000).withColumn("key", (F.col("id") < 0).cast("long"))
    lookup_df = cluster.range(10).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    with settings(cluster, MANY_PARTITIONS_CONF):
        assert _largest_task_share(skewed_df.join(lookup_df, "key")) == 1
        assert (
            _largest_task_share(
                salted_join(skewed_df, lookup_df, ["key"], ["id"], "inner")
            )
            < 0.15
        )


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(spark.range(1))


def test_preceding_aggregates_accumulate_across_partitions(cluster):
    rng = Random(2)
    group_sizes = {"hot": 900, None: 200, "lone": 1}
    groups = {
        key: [rng.randint(-50, 50) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    expected = [
        (key, position, *metrics)
        for key, values in groups.items()
        for position, metrics in enumerate(
            zip(values, [None, *accumulate(values)], [None, *accumulate(values, max)])
        )
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = make_df(cluster, shuffled_rows, "key string, place int, value int")
    with settings(cluster, MANY_PARTITIONS_CONF):
        value_col = F.col("value")
        result_df = with_preceding_aggregates(
            df, ["key"], ["place"], total=(F.sum, value_col), highest=(F.max, value_col)
        )
        assert_rows_equal(result_df, expected)
        assert (
            _largest_task_share(result_df.filter("key = 'hot' AND highest IS NOT NULL"))
            < 0.15
        )


def test_daily_levels_forward_fill_between_changes(spark):
    deltas = [
        ("a", date(2024, 1, 1), 5),
        ("a", date(2024, 3, 1), -2),
        ("a", None, 9),
        ("b", date(2024, 3, 2), 1),
    ]
    changes_df = make_df(
        spark, [*deltas, ("c", date(2024, 3, 3), 1)], "key string, day date, level int"
    )
    assert_rows_equal(
        accumulate_daily_levels(
            changes_df, ["key"], date(2024, 2, 29), date(2024, 3, 2)
        ),
        [
            ("a", date(2024, 2, 29), 5),
            ("a", date(2024, 3, 1), 3),
            ("a", date(2024, 3, 2), 3),
            deltas[3],
        ],
    )


def test_find_next_at_least_searches_multiple_block_levels(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BITS", 3)
    rng = Random(3)
    series = [
        (key, position, rng.randint(0, 1000), f"at {position}")
        for key, length in (("hot", 1500), ("short", 9))
        for position in range(length)
        if rng.random() < 0.7
    ]
    searches = [
        (key, position, rng.randint(900, 1001)) for key, position, *_ in series[::3]
    ] + [("none", 5, 0)]
    result_df = search.find_next_at_least(
        make_df(spark, searches, "key string, position long, needed long"),
        make_df(spark, series, "key string, position long, value long, label string"),
        key="key",
        last_position=1499,
    )

    def linear_search(key, after, threshold):
        return next(
            (
                label
                for k, position, value, label in series
                if k == key and position > after and value >= threshold
            ),
            None,
        )

    assert_rows_equal(
        result_df.select("key", "position", "needed", "found"),
        [(*row, linear_search(*row)) for row in searches],
    )


def test_follow_links_resolves_long_chain_in_logarithmic_iterations(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = graphs.materialize_observing

    def materialize_spy(df, **metrics):
        materialized_dfs.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_observing", materialize_spy)
    traversal = graphs.follow_links(
        spark.range(1, 4000).selectExpr("id AS node", "id - 1 AS target")
    )
    assert_rows_equal(traversal.ended, [(node, 0, node) for node in range(1, 4000)])
    assert len(materialized_dfs) <= 13


def test_connected_components(spark):
    rng = Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((rng.randint(300, 700), rng.randint(300, 700)) for _ in range(220)),
    ]
    edges += [(999, leaf) for leaf in range(800, 990)]

    component_by_node = defaultdict(set)
    for edge in edges:
        merged = {*edge, *component_by_node[edge[0]], *component_by_node[edge[1]]}
        component_by_node.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        graphs.connected_components(
            make_df(spark, edges, "node int, target int")
        ).select("node", "component"),
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ],
    )
