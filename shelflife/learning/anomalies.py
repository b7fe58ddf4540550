"""Detect upload days that deviate from a dataset's baseline.

Each day is scored against the preceding days, so a persistent fault cannot mask itself by skewing the baseline. The
first few days have too little history, so their baseline also includes the following days. If there are still too
few observations, a day must also deviate from the pooled baseline of datasets with the same update frequency.
Every dataset is scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.operators.uploads import (
    asset_day_window,
    last_row_count,
    last_upload_with_row_count,
    upload_day,
    without_redeliveries,
)
from shelflife.scaling.joins import lookup_join, deduplicate_by_key
from shelflife.sources.scratch import materialize

# Rolling baseline size in upload days, and the observations a dataset needs to be scored without the pooled baseline.
BASELINE_DAYS = 20
MIN_DATASET_OBSERVATIONS = 5

# Pools with fewer upload days are unreliable and fall back to a default of one upload per day and zero growth.
MIN_POOL_DAYS = 20

# Minimum score for a deviation to be reported as an anomaly.
MIN_ANOMALY_SCORE = 5.0

# Lower bound on the spread of relative size changes between consecutive upload days.
MIN_GROWTH_SPREAD = 0.05

# A run of at least this many consecutive upload days with an unchanged size is also reported once as "frozen_size".
MIN_UNCHANGED_DAYS = 3

# Target number of uploads per task, regardless of the size of the upload log.
UPLOADS_PER_TASK = 250_000

# Prior probability that a size stops changing, and the weight of the pooled prior in days of the dataset's own data.
_STALL_PROBABILITY = 0.02
_PRIOR_DAYS = 2

# Factors that convert median absolute deviation and interdecile range to a standard deviation, assuming normality.
_MAD_TO_STDDEV = 1.4826
_INTERDECILE_RANGE_TO_STDDEV = 0.3902

_METRICS = ("gap", "n_uploads", "growth")


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        lower, upper = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (lower + upper) / 2

    return bind_once(F.sort_array(values), median_of_sorted)


def _baseline_stats(values: Column) -> Column:
    """Return a struct of the array's median (`usual`), scaled median absolute deviation (`spread`) and size (`n`)."""

    def build_stats(median: Column) -> Column:
        spread = (
            _median(F.transform(values, lambda value: F.abs(value - median)))
            * _MAD_TO_STDDEV
        )
        return F.struct(
            median.alias("usual"), spread.alias("spread"), F.size(values).alias("n")
        )

    return bind_once(_median(values), build_stats)


def _repartition_uploads(uploads: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the upload log evenly by a new `part` column, co-locating the duplicates of each upload.

    The scan tasks do not sort, since one input split may hold many millions of rows. Uploads are deduplicated per
    split after the first shuffle, so that a heavily duplicated upload does not skew its final partition.
    """
    shuffled = uploads.withColumn("split", F.spark_partition_id()).repartition(
        n_partitions, "update_id", "split"
    )
    partition_id = F.pmod(F.xxhash64("update_id"), F.lit(n_partitions)).cast("int")
    return (
        deduplicate_by_key(shuffled, ["update_id", "split"])
        .withColumn("part", partition_id)
        .repartitionById(n_partitions, "part")
    )


def _aggregate_daily_uploads(uploads: DataFrame) -> DataFrame:
    """Aggregate `n_uploads` and end-of-day `size` per asset and day, partitioned by `uid` for downstream windows.

    The task count is based on the row count. Adaptive query execution uses compressed bytes, and would give a task
    far more days than it can sort in memory. Pre-aggregating by `part` mitigates skew from high-frequency feeds.
    """
    n_tasks = max(
        uploads.sparkSession.sparkContext.defaultParallelism,
        uploads.count() // UPLOADS_PER_TASK + 1,
    )
    partial_aggregates = (
        without_redeliveries(_repartition_uploads(uploads, n_tasks), within=["part"])
        .groupBy("uid", upload_day(), "part")
        .agg(
            F.count("*").alias("n_uploads"),
            last_upload_with_row_count().alias("closing"),
        )
    )
    return (
        partial_aggregates.select("uid", "day", "n_uploads", "closing.*")
        .repartition(n_tasks, "uid")
        .groupBy("uid", "day")
        .agg(F.sum("n_uploads").alias("n_uploads"), last_row_count())
    )


def _compute_daily_metrics(
    assets: DataFrame, uploads: DataFrame, as_of: date
) -> DataFrame:
    """Compute the `_METRICS` for each dataset and upload day. `growth` is null unless the size changed (`changes`).

    `stalls` flags the first day of each run of days with an unchanged size.
    """
    day_window = asset_day_window()
    dataset_window = Window.partitionBy("uid")
    preceding = day_window.rowsBetween(Window.unboundedPreceding, -1)
    datasets = assets.select(
        "uid", "agency", F.coalesce("frequency", F.lit("")).alias("pool")
    )
    daily_uploads = _aggregate_daily_uploads(
        uploads.filter(upload_day() <= as_of)
    ).join(datasets, "uid")
    return (
        daily_uploads.withColumns(
            {
                "gap": F.datediff("day", F.lag("day").over(day_window)),
                "size_before": F.last("size", ignorenulls=True).over(preceding),
                "is_last": F.lead("day").over(day_window).isNull(),
                # Unlike the gap between uploads, this is also defined for a dataset with a single upload.
                "pace": (
                    F.datediff(F.lit(as_of), F.min("day").over(dataset_window)) + 1
                )
                / F.count("*").over(dataset_window),
            }
        )
        .withColumn("changes", F.col("size") != F.col("size_before"))
        .withColumns(
            {
                "growth": F.when(
                    F.col("changes"), F.log1p("size") - F.log1p("size_before")
                ),
                "stalls": ~F.col("changes")
                & F.coalesce(
                    F.last("changes", ignorenulls=True).over(preceding), F.lit(True)
                ),
                "n_changes": F.count_if("changes").over(dataset_window),
                "n_unchanged": F.count_if(~F.col("changes")).over(dataset_window),
                "changes_so_far": F.count_if("changes").over(day_window),
                "unchanged_so_far": F.count_if(~F.col("changes")).over(day_window),
            }
        )
        .withColumn("n_stalls", F.count_if("stalls").over(dataset_window))
    )


def _compute_pooled_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Compute the baselines of each `pool`. Values are rounded to limit the memory used by exact percentiles."""

    def pooled_baseline(value: Column, decimals: int, default: float | None) -> Column:
        deciles = F.percentile(F.round(value, decimals), [0.1, 0.5, 0.9])
        valid_deciles = F.when(F.count("*") >= MIN_POOL_DAYS, deciles)
        median = F.coalesce(valid_deciles[1], F.lit(default))
        spread = (valid_deciles[2] - valid_deciles[0]) * _INTERDECILE_RANGE_TO_STDDEV
        return F.struct(median.alias("usual"), spread.alias("spread"))

    return daily_metrics.groupBy("pool").agg(
        pooled_baseline(F.when(F.col("is_last"), F.col("pace")), 1, None).alias(
            "pooled_gap"
        ),
        pooled_baseline(F.col("n_uploads"), 0, 1.0).alias("pooled_n_uploads"),
        pooled_baseline(F.col("growth"), 3, 0.0).alias("pooled_growth"),
        F.count_if(F.col("stalls") & (F.col("n_changes") > 0)).alias("pooled_stalls"),
        F.count_if("changes").alias("pooled_changes"),
    )


def _with_dataset_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Add an `own` struct with the dataset's baseline for each metric, excluding the current day's value."""
    day_window = asset_day_window()

    def collect_metrics(start: int, end: int) -> Column:
        frame = day_window.rowsBetween(start, end)
        return F.struct(
            *(F.collect_list(metric).over(frame).alias(metric) for metric in _METRICS)
        )

    def compute_baseline(metric: str) -> Column:
        earlier = F.col("earlier")[metric]
        later = F.col("later")[metric]
        return bind_once(
            F.when(F.size(earlier) >= MIN_DATASET_OBSERVATIONS, earlier).otherwise(
                F.concat(earlier, later)
            ),
            _baseline_stats,
        )

    windowed = daily_metrics.withColumns(
        {
            "earlier": collect_metrics(-BASELINE_DAYS, -1),
            "later": collect_metrics(1, MIN_DATASET_OBSERVATIONS),
        }
    )
    baselines = evaluate_once(
        F.struct(*(compute_baseline(metric).alias(metric) for metric in _METRICS))
    )
    return windowed.withColumn("own", baselines).drop("earlier", "later")


def _with_unchanged_run_lengths(daily_metrics: DataFrame) -> DataFrame:
    """Add the running and total number of upload days in each run of unchanged size."""
    run_window = Window.partitionBy("uid", "changes_so_far")
    n_unchanged = F.count_if(~F.col("changes"))
    return daily_metrics.withColumns(
        {
            "days_unchanged": n_unchanged.over(run_window.orderBy("day")),
            "stretch_days": n_unchanged.over(run_window),
        }
    )


def _with_odds_of_change(daily_metrics: DataFrame) -> DataFrame:
    """Add the odds of a size change, estimated without the current run of unchanged days."""

    def smoothed_probability(
        n_unchanged: Column, n_changes: Column, prior: Column | float
    ) -> Column:
        return (n_unchanged + _PRIOR_DAYS * prior) / (
            n_unchanged + n_changes + _PRIOR_DAYS
        )

    pool_prior = smoothed_probability(
        *(
            F.col(f"pooled_{name}") - F.col(f"n_{name}")
            for name in ("stalls", "changes")
        ),
        _STALL_PROBABILITY,
    )
    p_before_run = smoothed_probability(
        F.col("unchanged_so_far") - F.col("days_unchanged"),
        F.col("changes_so_far"),
        pool_prior,
    )
    p_outside_run = smoothed_probability(
        F.col("n_unchanged") - F.col("stretch_days"), F.col("n_changes"), pool_prior
    )
    p_unchanged = F.when(
        F.col("changes_so_far") >= MIN_DATASET_OBSERVATIONS, p_before_run
    ).otherwise(p_outside_run)
    # A dataset whose size never changes is refreshed in place, so its uploads are not flagged as empty.
    return daily_metrics.withColumn(
        "odds_of_change", F.when(F.col("n_changes") > 0, 1 / p_unchanged - 1)
    )


def _baseline_value(metric: str) -> Column:
    return F.coalesce(F.col("own")[metric]["usual"], F.col(f"pooled_{metric}")["usual"])


def _anomaly_score(
    metric: str, value: Column, min_spread: Column, direction: int = 1
) -> Column:
    """Return a value's robust z-score against the baseline. `min_spread` adds tolerance for low-variance datasets."""

    def z_score(baseline: Column) -> Column:
        return (
            direction
            * (value - baseline["usual"])
            / F.greatest(baseline["spread"], min_spread)
        )

    dataset_baseline = F.col("own")[metric]
    pooled_baseline = F.col(f"pooled_{metric}")
    return F.least(
        z_score(dataset_baseline),
        F.when(
            dataset_baseline["n"] < MIN_DATASET_OBSERVATIONS, z_score(pooled_baseline)
        ),
    )


def _anomaly_struct(
    pattern: str,
    observed: Column,
    expected: Column,
    score: Column,
    day: Column | None = None,
) -> Column:
    """Return an anomaly record as a struct, or null if the score is below `MIN_ANOMALY_SCORE`."""
    numeric_fields = {"observed": observed, "expected": expected, "score": score}
    anomaly = F.struct(
        F.col("day") if day is None else day.alias("day"),
        F.lit(pattern).alias("pattern"),
        *(value.cast("double").alias(name) for name, value in numeric_fields.items()),
    )
    return F.when(score >= MIN_ANOMALY_SCORE, anomaly)


def _cadence_anomalies(as_of: date) -> list[Column]:
    gap = F.col("gap")
    expected_gap = _baseline_value("gap")
    n_uploads = F.col("n_uploads")
    expected_uploads = _baseline_value("n_uploads")
    min_spread = F.greatest(expected_gap / 4, F.lit(1.0))
    days_since_upload = F.when(F.col("is_last"), F.datediff(F.lit(as_of), "day"))
    return [
        _anomaly_struct(
            "long_silence", gap, expected_gap, _anomaly_score("gap", gap, min_spread)
        ),
        _anomaly_struct(
            "gone_silent",
            days_since_upload,
            expected_gap,
            _anomaly_score("gap", days_since_upload, min_spread),
            day=F.lit(as_of),
        ),
        _anomaly_struct(
            "upload_storm",
            n_uploads,
            expected_uploads,
            _anomaly_score("n_uploads", n_uploads, F.sqrt(expected_uploads)),
        ),
    ]


def _size_anomalies() -> list[Column]:
    size, previous_size, growth, odds = map(
        F.col, ("size", "size_before", "growth", "odds_of_change")
    )
    expected_size = F.expm1(F.log1p(previous_size) + _baseline_value("growth"))
    min_spread = F.greatest(
        F.lit(MIN_GROWTH_SPREAD), F.try_divide(F.lit(1), previous_size + 1.0)
    )
    days_unchanged = F.when(~F.col("changes"), F.col("days_unchanged"))
    is_run_end = days_unchanged == F.col("stretch_days")
    frozen_days = F.when(
        is_run_end & (days_unchanged >= MIN_UNCHANGED_DAYS), days_unchanged
    )
    return [
        _anomaly_struct(
            "size_jump",
            size,
            expected_size,
            _anomaly_score("growth", F.when(growth > 0, growth), min_spread),
        ),
        _anomaly_struct(
            "size_fall",
            size,
            expected_size,
            _anomaly_score(
                "growth", F.when(growth < 0, growth), min_spread, direction=-1
            ),
        ),
        _anomaly_struct("empty_upload", size, expected_size, days_unchanged * odds),
        _anomaly_struct(
            "frozen_size", frozen_days, F.try_divide(F.lit(1), odds), frozen_days * odds
        ),
    ]


def detect_update_anomalies(
    assets: DataFrame, uploads: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per asset, day and anomaly `pattern`, with the `observed` and `expected` values and a `score`.

    * "long_silence": the gap since the previous upload is far longer than the baseline.
    * "gone_silent": the gap since the latest upload is far longer than the baseline; the row is dated `as_of`.
    * "upload_storm": the day has far more uploads than the baseline.
    * "size_jump" and "size_fall": the end-of-day size is far from what the baseline growth predicts.
    * "empty_upload": the size did not change, though it usually does. The upload made the dataset look fresh
      without adding data.
    * "frozen_size": the last of several consecutive unchanged upload days; `observed` is the run length.

    Baselines are medians, and the score is in robust standard deviations. For an unchanged size, the score is the
    odds of a change before the size stopped changing, multiplied by the number of upload days since.
    """
    daily_metrics = materialize(
        _with_unchanged_run_lengths(
            _with_dataset_baselines(_compute_daily_metrics(assets, uploads, as_of))
        )
    )
    with_baselines = lookup_join(
        daily_metrics,
        materialize(_compute_pooled_baselines(daily_metrics)),
        on=["pool"],
        spread_by=["uid"],
        how="inner",
    )
    anomalies = F.inline(F.array(*_cadence_anomalies(as_of), *_size_anomalies()))
    return (
        _with_odds_of_change(with_baselines)
        .select("uid", "agency", anomalies)
        .filter(F.isnotnull("pattern"))
    )
