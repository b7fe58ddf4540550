"""Measure published data volume by agency and over time, and the assets excluded by the counting rules."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import total
from shelflife.operators.assets import is_view
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.sources.catalog import literal_table
from shelflife.sources.scratch import materialize


def count_assets_by_agency(assets: DataFrame) -> DataFrame:
    """Count each agency's classified assets, split into datasets and the three exclusion categories."""
    is_counted = F.col("is_counted")
    is_dropped = F.col("is_candidate") & ~is_counted
    return assets.groupBy("agency").agg(
        F.count("*").alias("n_assets"),
        F.count_if(is_counted).alias("n_datasets"),
        total("row_count", where=is_counted).alias("total_rows"),
        F.count_if(~F.col("is_candidate")).alias("n_other_type"),
        F.count_if(is_dropped & is_view()).alias("n_dropped_views"),
        F.count_if(is_dropped & ~is_view()).alias("n_dropped_siblings"),
        total("row_count", where=is_dropped).alias("dropped_rows"),
    )


def summarize_published_parents(assets: DataFrame) -> DataFrame:
    """Summarize the children excluded because of each published parent in the classified assets."""
    required_columns = ("uid", "parent_uid", "derived_view", "row_count", "is_counted")
    assets = materialize(assets.filter("is_candidate").select(*required_columns))
    dropped_by_parent = (
        assets.filter(~F.col("is_counted"))
        .groupBy(F.col("parent_uid").alias("uid"))
        .agg(
            F.count_if(is_view()).alias("n_views"),
            F.count_if(~is_view()).alias("n_siblings"),
            total("row_count").alias("dropped_rows"),
        )
    )
    return assets.select("uid", "is_counted").join(dropped_by_parent, "uid")


def compute_monthly_growth(counted_assets: DataFrame, as_of: date) -> DataFrame:
    """Compute new and cumulative dataset and row counts per agency and month, from its first month to `as_of`."""
    month = F.when(F.col("made_public") <= as_of, F.trunc("made_public", "month"))
    active_months = (
        counted_assets.groupBy("agency", month.alias("month"))
        .agg(F.count("*").alias("n_new"), total("row_count").alias("new_rows"))
        .filter(F.isnotnull("month"))
    )
    agency_window = Window.partitionBy("agency").orderBy("month")
    period_end = F.coalesce(
        F.lead("month").over(agency_window),
        F.add_months(F.lit(as_of.replace(day=1)), 1),
    )
    running_totals = active_months.withColumns(
        {
            "n_months": F.months_between(period_end, "month").cast("int"),
            "n_to_date": F.sum("n_new").over(agency_window),
            "rows_to_date": F.sum("new_rows").over(agency_window),
        }
    )
    filled_months = running_totals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_months") - 1))
    )
    return filled_months.select(
        "agency",
        F.add_months("month", "offset").alias("month_start"),
        *(
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("n_new", "new_rows")
        ),
        "n_to_date",
        "rows_to_date",
    )


def find_dominant_datasets(
    counted_assets: DataFrame, target_share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Rank the largest datasets, up to and including the one whose cumulative row share reaches `target_share`.

    A first pass sums row counts into at most 63 power-of-two buckets. Buckets that cannot contribute to
    the result are pruned, so the long tail of small datasets is never sorted.
    """
    bucketed = counted_assets.filter(F.col("row_count") > 0).select(
        "uid", "agency", "row_count", F.length(F.bin("row_count")).alias("magnitude")
    )
    buckets = (
        bucketed.groupBy("magnitude")
        .agg(F.count("*"), F.sum("row_count"), F.min("row_count"))
        .collect()
    )
    total_rows = sum(bucket_rows for _, _, bucket_rows, _ in buckets)
    target_rows = ceil(target_share * total_rows)

    offsets = []
    rank_offset = 0
    row_offset = 0
    min_row_count = 0
    for magnitude, n_datasets, bucket_rows, bucket_min in sorted(buckets, reverse=True):
        if row_offset >= target_rows:
            break
        offsets.append((magnitude, rank_offset, row_offset))
        rank_offset = rank_offset + n_datasets
        row_offset = row_offset + bucket_rows
        min_row_count = bucket_min

    bucket_running_totals = with_preceding_aggregates(
        bucketed.filter(F.col("row_count") >= min_row_count),
        by=["magnitude"],
        order=[F.desc("row_count"), "uid"],
        n_before=(F.sum, F.lit(1)),
        rows_before=(F.sum, F.col("row_count")),
    ).fillna(0, subset=["n_before", "rows_before"])
    offsets_df = literal_table(
        counted_assets.sparkSession,
        offsets,
        "magnitude int, n_above long, rows_above long",
    )
    rows_before = F.col("rows_above") + F.col("rows_before")
    running_rows = rows_before + F.col("row_count")
    return (
        bucket_running_totals.join(F.broadcast(offsets_df), "magnitude")
        .filter(rows_before < target_rows)
        .select(
            (F.col("n_above") + F.col("n_before") + 1).alias("list_no"),
            "uid",
            "agency",
            "row_count",
            running_rows.alias("running_rows"),
            F.try_divide(running_rows, F.lit(total_rows)).alias("running_share"),
        )
    )
