"""Compute dataset metrics from the upload log.

A single live feed can heavily skew the log. Every operator therefore pre-aggregates to one row per asset
and day before any join or window on `uid`, which limits each asset's rows to the number of days in the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelflife.functions.measures import total, sum_columns
from shelflife.functions.text import agency_label
from shelflife.operators.pulls import deduplicate_inventory
from shelflife.scaling.joins import deduplicate_by_key, top_rows, union_all
from shelflife.scaling.series import accumulate_daily_levels, explode_level_changes
from shelflife.sources.scratch import materialize

NOT_YET_LISTED = "Not yet listed"

# Minimum number of days with a row count required to fit a growth trend.
MIN_GROWTH_POINTS = 3


def without_redeliveries(uploads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate uploads by `update_id`.

    Duplicates must have equal values in the `within` columns. A log partitioned by them needs no shuffle.
    """
    return deduplicate_by_key(uploads, ["update_id", *within])


def upload_day() -> Column:
    """Return the upload's date based on event time, not arrival time."""
    return F.to_date("updated_at").alias("day")


def asset_day_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by `day`."""
    return Window.partitionBy("uid").orderBy("day")


def get_upload_days(uploads: DataFrame) -> DataFrame:
    """Return the distinct (`uid`, `day`) pairs."""
    return uploads.select("uid", upload_day()).distinct()


def last_upload_with_row_count() -> Column:
    """Aggregate to a struct of `updated_at`, `update_id` and `row_count` for the latest upload with a row count."""
    return F.max(
        F.when(
            F.isnotnull("row_count"), F.struct("updated_at", "update_id", "row_count")
        )
    )


def last_row_count() -> Column:
    """Aggregate to the latest non-null `row_count`."""
    return last_upload_with_row_count()["row_count"].alias("size")


def build_upload_calendars(uploads: DataFrame) -> DataFrame:
    """Collect each asset's sorted upload `days` and the sorted `gaps` between them, from batch or streaming input."""
    n_gaps = F.array_size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, n_gaps), F.slice("days", 1, n_gaps), F.datediff
    )
    median_low, median_high = (
        F.get("gaps", F.shiftright(n_gaps - offset, 1)) for offset in (1, 0)
    )
    return (
        uploads.groupBy("uid")
        .agg(F.sort_array(F.collect_set(upload_day())).alias("days"))
        .withColumns(
            {
                "gaps": F.sort_array(gaps),
                "n_upload_days": F.array_size("days").cast("long"),
            }
        )
        .withColumn("median_gap_days", (median_low + median_high) / 2)
    )


def compute_observed_cadence(
    measurable_assets: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Compare each measurable dataset's gaps between upload days with its declared update frequency.

    A gap counts as *missed* if the dataset was stale at the end of any day in it. `inventory_lag_days` is how
    far the inventory's last update date lags behind the log.
    """
    missed_gaps = F.filter("gaps", lambda gap: gap > F.col("limit_days"))
    return (
        measurable_assets.join(build_upload_calendars(uploads), "uid", "left")
        .select(
            "uid",
            "agency",
            F.col("cadence").alias("frequency"),
            "n_upload_days",
            "median_gap_days",
            F.array_max("gaps").alias("max_gap_days"),
            F.array_size(missed_gaps).cast("long").alias("n_missed"),
            F.array_max("days").alias("last_upload"),
            F.datediff(F.array_max("days"), "last_updated").alias("inventory_lag_days"),
        )
        .fillna(0, subset=["n_upload_days", "n_missed"])
    )


def _state_end_date(n_days: Column | int) -> Column:
    """Return the date an upload's state expires: after `n_days` or on the next upload day, whichever is earlier."""
    return F.least(F.date_add("day", n_days), "next_day")


def _join_upload_days(assets: DataFrame, uploads: DataFrame) -> DataFrame:
    upload_days = get_upload_days(uploads).withColumn(
        "next_day", F.lead("day").over(asset_day_window())
    )
    return upload_days.join(assets, "uid")


def daily_freshness(
    measurable_assets: DataFrame, uploads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily freshness per agency from the log alone, over datasets with an upload on or before each day."""
    day = F.col("day")
    deltas = _join_upload_days(measurable_assets, uploads).select(
        "agency",
        explode_level_changes(
            (day, {"n_tracked": 1, "n_fresh": 1, "n_uploaded": 1}),
            (F.col("next_day"), {"n_tracked": -1}),
            (_state_end_date(F.greatest("limit_days", F.lit(0))), {"n_fresh": -1}),
            (F.date_add(day, 1), {"n_uploaded": -1}),
        ),
    )
    daily_counts = accumulate_daily_levels(deltas, ["agency"], start_date, end_date)
    return daily_counts.withColumn("fresh_ratio", F.try_divide("n_fresh", "n_tracked"))


def count_active_assets(
    counted_assets: DataFrame,
    uploads: DataFrame,
    start_date: date,
    end_date: date,
    window_sizes: Sequence[int] = (7, 30),
) -> DataFrame:
    """Count distinct datasets with an upload in each trailing window of `window_sizes` days, per agency and day.

    Each upload starts an active interval that ends when the window expires or the next upload occurs. A
    dataset's intervals never overlap, so summing them gives an exact distinct count and shuffles less data
    than a distinct-count sketch per day and window.
    """
    window_by_column = {f"active_{n_days}d": n_days for n_days in window_sizes}
    deltas = _join_upload_days(counted_assets, uploads).select(
        "agency",
        explode_level_changes(
            (F.col("day"), dict.fromkeys(window_by_column, 1)),
            *(
                (_state_end_date(n_days), {column: -1})
                for column, n_days in window_by_column.items()
            ),
        ),
    )
    return accumulate_daily_levels(deltas, ["agency"], start_date, end_date).filter(
        F.col(f"active_{max(window_sizes)}d") > 0
    )


def find_busiest_assets(
    counted_assets: DataFrame, uploads: DataFrame, share_denominator: int = 50
) -> DataFrame:
    """Return the datasets that account for at least `1 / share_denominator` of their agency's uploads.

    Exact agency totals already require deduplication, so the per-dataset counts are exact too. At most
    `share_denominator` datasets per agency can qualify, so only that many top rows are joined to the totals.
    """
    asset_counts = (
        without_redeliveries(uploads)
        .groupBy("uid")
        .agg(F.count("*").alias("est_uploads"))
    )
    counts_with_agency = materialize(
        counted_assets.select("uid", "agency").join(asset_counts, "uid")
    )
    agency_totals = counts_with_agency.groupBy("agency").agg(
        F.sum("est_uploads").alias("agency_uploads")
    )
    return (
        top_rows(
            counts_with_agency,
            ["agency"],
            [F.desc("est_uploads"), F.asc("uid")],
            share_denominator,
            "place",
        )
        .join(agency_totals, "agency")
        .filter(F.col("est_uploads") * share_denominator >= F.col("agency_uploads"))
        .select("uid", "agency", "agency_uploads", "est_uploads")
    )


def count_uploads_by_owner(uploads: DataFrame, inventories: DataFrame) -> DataFrame:
    """Count weekly uploads per agency, using the owner in the latest pull listing the asset as of the upload day.

    The as-of join is implemented as a union followed by a running maximum per asset, ordered by day.

    Args:
        inventories: Archived inventory rows with their pull's `as_of`.
    """
    daily_counts = without_redeliveries(uploads).groupBy("uid", upload_day()).count()
    owner = F.struct(
        "snapshot_id", agency_label(F.col("datasetinformation_agency")).alias("agency")
    )
    owner_history = deduplicate_inventory(inventories).select(
        "uid", F.col("as_of").alias("day"), owner.alias("owner")
    )
    as_of_owner = F.coalesce(
        F.max("owner").over(asset_day_window())["agency"], F.lit(NOT_YET_LISTED)
    )
    return (
        union_all(daily_counts, owner_history)
        .withColumn("agency", as_of_owner)
        .filter(F.isnotnull("count"))
        .groupBy("uid", "agency", F.trunc("day", "week").alias("week_start"))
        .agg(F.sum("count").alias("n_uploads"))
        .groupBy("agency", "week_start")
        .agg(*sum_columns("n_uploads"), F.count("*").alias("n_assets"))
    )


def forecast_row_growth(
    counted_assets: DataFrame, uploads: DataFrame, forecast_date: date
) -> DataFrame:
    """Forecast each agency's total rows on `forecast_date` by linear regression on each dataset's daily row counts.

    Negative projections are clamped to zero. Datasets with too few data points keep their current row count.
    """
    daily_row_counts = (
        uploads.filter(F.isnotnull("row_count"))
        .groupBy("uid", upload_day())
        .agg(last_row_count())
    )
    # Days are measured relative to the forecast date, so the intercept is the projection.
    projection = F.regr_intercept("size", F.datediff("day", F.lit(forecast_date)))
    forecasts = (
        daily_row_counts.groupBy("uid")
        .agg(
            F.count("*").alias("n_points"),
            F.greatest(projection, F.lit(0.0)).alias("projection"),
        )
        .filter(F.col("n_points") >= MIN_GROWTH_POINTS)
    )
    return (
        counted_assets.filter(F.isnotnull("row_count"))
        .join(forecasts, "uid", "left")
        .groupBy("agency")
        .agg(
            F.count("*").alias("n_assets"),
            F.count("projection").alias("n_fitted"),
            total("row_count").alias("total_rows"),
            F.sum(F.coalesce("projection", "row_count")).alias("projected_rows"),
        )
    )
