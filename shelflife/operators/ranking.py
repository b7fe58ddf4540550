"""Rank agencies by their scorecard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.reports import agency_scorecard, overall_summary
from shelflife.scaling.joins import lookup_join
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.sources.scratch import materialize

# Maps each ranked scorecard metric to its rank column.
RANK_COLUMNS = {
    "n_datasets": "size_rank",
    "fresh_ratio": "fresh_rank",
    "on_time_ratio": "on_time_rank",
}


def rank_agencies(agency_counts: DataFrame) -> DataFrame:
    """Rank agencies on each metric in `RANK_COLUMNS`, and flag those below both catalog-wide ratios.

    A rank is one plus the number of agencies with a greater value; null ratios are unranked. The number of
    agencies is unbounded, so ranks are computed from running counts over the distinct values.
    """
    agency_counts = materialize(agency_counts)
    overall = overall_summary(agency_counts).first()
    agency_metrics = agency_scorecard(agency_counts).select(
        "agency",
        *RANK_COLUMNS,
        F.posexplode(F.array(*RANK_COLUMNS)).alias("figure_no", "value"),
    )
    ranks = with_preceding_aggregates(
        agency_metrics.filter(F.isnotnull("value"))
        .groupBy("figure_no", "value")
        .count(),
        by=["figure_no"],
        order=[F.desc("value")],
        n_better=(F.sum, F.col("count")),
    ).select("figure_no", "value", (F.coalesce("n_better", F.lit(0)) + 1).alias("rank"))

    rank_columns = (
        F.max(F.when(F.col("figure_no") == metric_index, F.col("rank"))).alias(name)
        for metric_index, name in enumerate(RANK_COLUMNS.values())
    )
    is_below_overall = (F.col("fresh_ratio") < F.lit(overall.fresh_ratio)) & (
        F.col("on_time_ratio") < F.lit(overall.on_time_ratio)
    )
    return (
        lookup_join(
            agency_metrics, ranks, on=["figure_no", "value"], spread_by=["agency"]
        )
        .groupBy("agency", *RANK_COLUMNS)
        .agg(*rank_columns)
        .withColumn("below_overall", is_below_overall.eqNullSafe(True))
    )
