"""Cluster agencies into peer groups of similar size and performance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelflife.learning.layout import repartition_deterministically
from shelflife.sources.catalog import literal_table
from shelflife.sources.scratch import materialize_observing

SEED = 20


def _feature_columns() -> dict[str, Column]:
    return {
        "size": F.log1p("n_datasets"),
        "volume": F.log1p(F.greatest("total_rows", F.lit(0))),
        "freshness": F.col("fresh_ratio"),
        "punctuality": F.col("on_time_ratio"),
    }


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean from a decimal sum, so the result does not depend on the order partial sums are merged in."""
    return F.sum(value.cast("decimal(38, 24)")).cast("double") / F.count(value)


def _standardize_features(agencies: DataFrame, feature_names: list[str]) -> DataFrame:
    """Return each agency's features as a `point` array, standardized to zero mean and unit variance."""
    stats = agencies.agg(
        *(
            F.struct(_deterministic_mean(F.col(name)), F.max(name) - F.min(name))
            for name in feature_names
        )
    ).first()
    # Scale by the range first so that the squares of a near-constant feature do not underflow the decimal type.
    centred = [
        (F.col(name) - mean) / value_range if value_range else F.lit(0.0)
        for name, (mean, value_range) in zip(feature_names, stats)
    ]
    stddevs = agencies.agg(
        *(F.sqrt(_deterministic_mean(value * value)) for value in centred)
    ).first()
    scaled = (value / (stddev or 1.0) for value, stddev in zip(centred, stddevs))
    return agencies.select("agency", F.array(*scaled).alias("point"))


def _summarize_clusters(points: DataFrame, n_dimensions: int) -> list[Row]:
    """Collect one summary row per cluster, sorted by each cluster's minimum `agency` value."""
    clusters = points.groupBy("cluster").agg(
        F.min("agency").alias("least_agency"),
        F.array(
            *(_deterministic_mean(F.col("point")[axis]) for axis in range(n_dimensions))
        ).alias("mean"),
        F.when(F.min("point") < F.max("point"), F.max("point")).alias(
            "separable_point"
        ),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.least_agency)


def cluster_peer_groups(scorecard: DataFrame, n_groups: int = 5) -> DataFrame:
    """Run k-means on the agencies that have both ratios, and return each one's group and `distance` to its centroid.

    There are exactly `n_groups` groups unless there are fewer distinct points. Groups are numbered in
    order of their minimum `agency` value.
    """
    feature_names = list(_feature_columns())
    agencies, observed_metrics = materialize_observing(
        scorecard.withColumns(_feature_columns()).dropna(subset=feature_names),
        n=F.count("*"),
    )
    # The seed only reproduces the initial centroids if partitioning and row order are the same on every run.
    points = repartition_deterministically(
        _standardize_features(agencies, feature_names),
        ["agency"],
        observed_metrics["n"],
    )
    points = points.withColumn("features", array_to_vector(F.col("point")))
    if points.select("point").distinct().count() > n_groups:
        k_means = KMeans(
            k=n_groups, seed=SEED, maxIter=200, tol=1e-3, predictionCol="cluster"
        )
        points = k_means.fit(points).transform(points)
    else:
        points = points.withColumn("cluster", F.lit(0))

    # K-means can return fewer than k clusters, so split points into new clusters until there are enough.
    clusters = _summarize_clusters(points, len(feature_names))
    while len(clusters) < n_groups and (
        candidates := [c.separable_point for c in clusters if c.separable_point]
    ):
        new_cluster = F.when(
            F.col("point") == F.lit(candidates[0]), n_groups + len(clusters)
        )
        points = points.withColumn("cluster", F.coalesce(new_cluster, "cluster"))
        clusters = _summarize_clusters(points, len(feature_names))

    group_rows = (
        (cluster.cluster, group_id, cluster.mean)
        for group_id, cluster in enumerate(clusters, start=1)
    )
    groups = literal_table(
        scorecard.sparkSession,
        group_rows,
        "cluster int, peer_group int, mean array<double>",
    )
    squared_diffs = (
        (F.col("point")[axis] - F.col("mean")[axis]) ** 2
        for axis in range(len(feature_names))
    )
    return points.join(F.broadcast(groups), "cluster").select(
        "agency", "peer_group", F.sqrt(sum(squared_diffs)).alias("distance")
    )
