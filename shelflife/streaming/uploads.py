"""Streaming queries over the upload log: daily counts, missed updates and bursts.

Uploads are pre-aggregated map-side per asset and day or half hour before any shuffle on `uid`, so a live
feed that dominates the log does not cause task skew.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelflife.functions.measures import sum_columns
from shelflife.operators.assets import get_counted_assets
from shelflife.operators.freshness import is_measurable, with_age_limits
from shelflife.operators.uploads import (
    build_upload_calendars,
    upload_day,
    without_redeliveries,
)
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import union_all
from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Draft, Edition, OutputFolder
from shelflife.sources.scratch import materialize
from shelflife.streaming.runner import start_editions

DAILY_UPLOADS = "daily_uploads"
UPDATE_ALERTS = "update_alerts"
BURSTS = "bursts"

LATE_AFTER = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

_DAILY_SCHEMA = """
    agency string, upload_day date, n_uploads long, n_assets long, n_late long, last_updated_at timestamp_ntz
"""
_SESSION_SCHEMA = """
    uid string, started_at timestamp_ntz, ended_at timestamp_ntz, n_uploads long, min_rows long, max_rows long
"""


def _read_recent_rows(
    draft: Draft,
    table_name: str,
    batch_df: DataFrame,
    time_col: str,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Read the stored rows whose `time_col` is at or after the batch's minimum minus `lookback`.

    Batches arrive roughly in time order, so the scan can skip most files using their statistics.
    """
    stored_df = draft.read(table_name)
    if not draft.folders(table_name):
        return stored_df
    # Collect the bound as a string: a Python datetime would convert back to a timezone-aware timestamp.
    (min_time,) = batch_df.agg(F.min(time_col).cast("string")).first()
    lower_bound = F.lit(min_time).cast(batch_df.schema[time_col].dataType)
    return stored_df.filter(
        F.col(time_col) >= (lower_bound - lookback if lookback else lower_bound)
    )


def _deduplicate_across_batches(batch_df: DataFrame, draft: Draft) -> DataFrame:
    """Return the uploads not seen in earlier batches and record their ids. The batch must be deduplicated.

    A redelivery can arrive at any time, so the ids must be retained indefinitely. They are written to a table
    on shared storage rather than to streaming state, which would grow unbounded on the executors.
    """
    seen_cols = ["update_id", "received_at"]
    draft.declare("seen_uploads", batch_df.select(*seen_cols).schema)
    new_df = batch_df.join(
        _read_recent_rows(draft, "seen_uploads", batch_df, "received_at"),
        "update_id",
        "left_anti",
    )
    draft.append("seen_uploads", new_df.select(*seen_cols))
    return new_df


def start_daily_uploads(
    catalog: Catalog,
    output: OutputFolder,
    policy: Policy = PRODUCTION,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains `daily_uploads`: total and late dataset uploads per agency and day.

    The distinct asset count stays exact because each (asset, day) pair is counted only when it is first
    seen. Asset owners are snapshotted from the inventory on the first run.
    """
    key_cols = ["agency", "upload_day"]
    with output.next_edition() as initial_draft:
        if "owners" not in initial_draft:
            initial_draft.replace(
                "owners",
                get_counted_assets(catalog.inventory, policy).select("uid", "agency"),
            )
            initial_draft.declare(
                "seen_asset_days", StructType.fromDDL("uid string, upload_day date")
            )
            initial_draft.declare(DAILY_UPLOADS, StructType.fromDDL(_DAILY_SCHEMA))

    def aggregate_daily_counts(counts_df: DataFrame) -> DataFrame:
        last_updated_at = F.max("last_updated_at").alias("last_updated_at")
        return counts_df.groupBy(*key_cols).agg(
            *sum_columns("n_uploads", "n_assets", "n_late"), last_updated_at
        )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = batch_df.withColumn("upload_day", upload_day())
        seen_df = _read_recent_rows(
            draft, "seen_asset_days", batch_df, "upload_day"
        ).withColumn("n_assets", F.lit(0))
        asset_days_df = materialize(
            _deduplicate_across_batches(batch_df, draft)
            .groupBy("uid", "upload_day")
            .agg(
                F.count("*").alias("n_uploads"),
                F.count_if(
                    F.col("received_at") - F.col("updated_at") > LATE_AFTER
                ).alias("n_late"),
                F.max("updated_at").alias("last_updated_at"),
            )
            .join(seen_df, ["uid", "upload_day"], "left")
            .fillna({"n_assets": 1})
            .join(draft.read("owners"), "uid")
        )
        increments_df = aggregate_daily_counts(asset_days_df)
        existing_df = draft.read(DAILY_UPLOADS).join(
            increments_df, key_cols, "left_semi"
        )
        writes = (
            lambda: draft.append(
                "seen_asset_days",
                asset_days_df.filter("n_assets = 1").select("uid", "upload_day"),
            ),
            lambda: draft.upsert(
                DAILY_UPLOADS,
                key_cols,
                aggregate_daily_counts(union_all(existing_df, increments_df)),
            ),
        )
        run_concurrently(output.spark, writes)

    uploads_df = catalog.stream("asset_updates")
    return start_editions(
        catalog, uploads_df, output, process_batch, every, prepare=without_redeliveries
    )


def _find_missed_deadlines(calendars_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return the upload days whose next upload missed the deadline or has not arrived yet."""
    days_df = calendars_df.join(limits_df, "uid").select(
        "*", F.posexplode("days").alias("place", "last_upload")
    )
    return days_df.select(
        "uid",
        "last_upload",
        "agency",
        F.date_add("last_upload", "limit_days").alias("stale_from"),
        F.get("days", F.col("place") + 1).alias("resolved_on"),
    ).filter(F.isnull("resolved_on") | (F.col("resolved_on") > F.col("stale_from")))


def start_missed_updates(
    catalog: Catalog,
    output: OutputFolder,
    policy: Policy = PRODUCTION,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains `update_alerts`. Read the table with `read_alerts`.

    The state is each asset's set of upload days. Each batch rewrites the alerts of the affected assets, so a
    late-arriving upload can correct or retract an alert. The alert for an asset's latest upload is written in
    advance with its due date, so inactivity raises an alert without a timer or any further input.
    """
    calendars_df = build_upload_calendars(catalog.stream("asset_updates")).select(
        "uid", "days"
    )
    with output.next_edition() as initial_draft:
        if "limits" not in initial_draft:
            assets_df = with_age_limits(
                get_counted_assets(catalog.inventory, policy), catalog.rules, policy
            )
            initial_draft.replace(
                "limits",
                assets_df.filter(is_measurable()).select("uid", "agency", "limit_days"),
            )
            initial_draft.declare(
                UPDATE_ALERTS,
                _find_missed_deadlines(
                    calendars_df, initial_draft.read("limits")
                ).schema,
            )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.upsert(
            UPDATE_ALERTS,
            ["uid"],
            _find_missed_deadlines(batch_df, draft.read("limits")),
        )

    return start_editions(catalog, calendars_df, output, process_batch, every)


def read_alerts(edition: Edition, as_of: date) -> DataFrame:
    """Return the alerts due by `as_of`. An alert stays open until `resolved_on`, the next upload day."""
    due_df = edition.read(UPDATE_ALERTS).filter(
        (F.col("stale_from") <= as_of) & (F.col("last_upload") <= as_of)
    )
    return due_df.withColumn(
        "resolved_on", F.when(F.col("resolved_on") <= as_of, F.col("resolved_on"))
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_uploads").alias("n_uploads"),
        F.min("min_rows").alias("min_rows"),
        F.max("max_rows").alias("max_rows"),
    ]


def _aggregate_time_buckets(uploads_df: DataFrame) -> DataFrame:
    """Aggregate uploads per asset and time bucket. A bucket is `SESSION_GAP` long, so it never spans sessions."""
    updated_at = F.col("updated_at")
    row_count = F.col("row_count")
    single_sessions_df = uploads_df.withColumns(
        {
            "started_at": updated_at,
            "ended_at": updated_at,
            "n_uploads": F.lit(1),
            "min_rows": row_count,
            "max_rows": row_count,
        }
    )
    time_bucket = F.window(updated_at, f"{SESSION_GAP.seconds} seconds")
    return (
        single_sessions_df.groupBy("uid", time_bucket)
        .agg(*_session_aggregates())
        .drop("window")
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each asset's sessions that overlap or are at most `SESSION_GAP` apart."""
    asset_window = Window.partitionBy("uid").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "is_apart", F.col("started_at") - max_previous_end > SESSION_GAP
        )
        .withColumn("run_no", F.count_if("is_apart").over(asset_window))
        .groupBy("uid", "run_no")
        .agg(*_session_aggregates())
        .drop("run_no")
    )


def _find_mergeable_sessions(
    sessions_df: DataFrame, uploads_df: DataFrame
) -> DataFrame:
    """Return the stored sessions that the uploads could extend or merge."""
    bounds_df = uploads_df.groupBy(F.col("uid").alias("asset")).agg(
        (F.min("updated_at") - SESSION_GAP).alias("since"),
        (F.max("updated_at") + SESSION_GAP).alias("until"),
    )
    return sessions_df.join(
        bounds_df,
        F.expr("uid = asset AND ended_at >= since AND started_at <= until"),
        "left_semi",
    )


def start_update_bursts(
    catalog: Catalog, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `bursts`: per-asset sessions of two or more uploads with gaps up to `SESSION_GAP`.

    Single-upload sessions are also stored, since a late-arriving upload may merge them into a burst. Spark's
    session windows would require a watermark and would sort all of a live feed's uploads in one task.
    """
    table_filters = {
        BURSTS: F.col("n_uploads") > 1,
        "lone_uploads": F.col("n_uploads") == 1,
    }
    with output.next_edition() as initial_draft:
        for name in table_filters:
            initial_draft.declare(name, StructType.fromDDL(_SESSION_SCHEMA))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        event_times_df = batch_df.select("uid", F.col("updated_at").alias("ended_at"))
        recent_df = union_all(
            *(
                _read_recent_rows(draft, name, event_times_df, "ended_at", SESSION_GAP)
                for name in table_filters
            )
        )
        mergeable_df = _find_mergeable_sessions(recent_df, batch_df)
        sessions_df = materialize(
            _merge_sessions(
                union_all(
                    mergeable_df,
                    _aggregate_time_buckets(
                        _deduplicate_across_batches(batch_df, draft)
                    ),
                )
            )
        )
        writes = (
            partial(
                draft.upsert,
                name,
                ["uid", "started_at"],
                sessions_df.filter(predicate),
                removed=mergeable_df.filter(predicate),
            )
            for name, predicate in table_filters.items()
        )
        run_concurrently(output.spark, writes)

    uploads_df = catalog.stream("asset_updates")
    return start_editions(
        catalog, uploads_df, output, process_batch, every, prepare=without_redeliveries
    )
