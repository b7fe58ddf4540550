"""Clean the release tracker and join it to the inventory."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import elapsed_days, in_trailing_window, parse_timestamp
from shelflife.functions.json_text import first_link
from shelflife.operators.pulls import pull_key_columns, pull_scope_columns
from shelflife.policy import PRODUCTION, RELEASED, SCHEDULED, Policy
from shelflife.scaling.joins import first_row_per_key, union_all

# Maps the tracker's raw date columns to their names after parsing.
DATE_COLUMNS = {
    "original_plan_date": "original_at",
    "latest_plan_date": "plan_at",
    "release_date": "released_at",
}

# Deduplication keeps the earliest release per asset; the other columns are deterministic tie-breakers.
_DEDUP_ORDER_COLUMNS = (
    "released_at",
    "plan_at",
    "original_at",
    "release_status",
    "planned_by",
)
_TEXT_COLUMNS = {
    "dataset": "dataset",
    "dataset_description": "description",
    "url1": "link",
}


def is_released() -> Column:
    """Check whether the tracker marks the dataset as released."""
    return F.col("release_status") == RELEASED


def is_scheduled() -> Column:
    """Check whether the release is still scheduled, which counts as overdue once its deadline is reached."""
    return F.col("release_status") == SCHEDULED


def is_live(policy: Policy = PRODUCTION) -> Column:
    """Check whether the row's status counts toward compliance; removed plans do not."""
    return F.isnotnull("release_status") & F.col("release_status").isin(
        *policy.live_statuses
    )


def is_in_window(as_of: date | Column, policy: Policy = PRODUCTION) -> Column:
    """Check whether the release deadline falls in the reporting window ending on `as_of`."""
    return in_trailing_window(F.col("plan_at"), F.lit(as_of), policy.window_days)


def is_in_scope() -> Column:
    """Check whether a joined release has a counted asset or is still scheduled (and may have no asset yet)."""
    return (F.col("is_counted") | is_scheduled()).eqNullSafe(True)


def responsible_agency() -> Column:
    """Return a joined release's responsible agency: the inventory owner if released, falling back to `planned_by`."""
    return F.coalesce(F.when(is_released(), F.col("listed_agency")), "planned_by")


def get_earliest_releases(
    tracker: DataFrame,
    policy: Policy = PRODUCTION,
    *,
    texts: bool | Collection[str] = False,
) -> DataFrame:
    """Deduplicate live tracker rows to the earliest release per asset, keeping all rows without an asset id.

    The tracker's agency is renamed to `planned_by`. `delay_days` is the time from deadline to release, and
    `on_time` indicates whether that delay is within the grace period.

    Args:
        texts: True to include `dataset`, `description` and `link`, or a collection of these names to include
            all columns up to the last one named, in that order. They account for most of the tracker's size
            and are the final tie-breakers, so omitting trailing ones does not affect other columns.
    """
    text_names = list(_TEXT_COLUMNS.values())
    n_texts = (
        len(text_names)
        if texts is True
        else max((text_names.index(name) + 1 for name in texts or ()), default=0)
    )
    text_columns = dict(list(_TEXT_COLUMNS.items())[:n_texts])
    live = tracker.filter(is_live(policy)).select(
        *pull_scope_columns(tracker),
        "u_id",
        F.col("agency").alias("planned_by"),
        "release_status",
        *(
            parse_timestamp(F.col(raw), policy.date_formats).alias(name)
            for raw, name in DATE_COLUMNS.items()
        ),
        *(F.col(raw).alias(name) for raw, name in text_columns.items()),
    )
    order = [
        F.asc_nulls_last(name)
        for name in (*_DEDUP_ORDER_COLUMNS, *text_columns.values())
    ]
    # Null ids would all land in one partition, so they bypass the shuffle. `has_id` is a literal in each
    # union branch so that a downstream filter on it prunes the other branch from the plan.
    releases = union_all(
        first_row_per_key(
            live.filter(F.isnotnull("u_id")), pull_key_columns(live, "u_id"), order
        ).withColumn("has_id", F.lit(True)),
        live.filter(F.isnull("u_id")).withColumn("has_id", F.lit(False)),
    )
    if "link" in releases.columns:
        releases = releases.withColumn("link", first_link(F.col("link")))
    return releases.withColumn(
        "delay_days", elapsed_days(F.col("plan_at"), F.col("released_at"))
    ).withColumn("on_time", (F.col("delay_days") < policy.grace_days).eqNullSafe(True))


def join_assets(releases: DataFrame, assets: DataFrame, how: str = "left") -> DataFrame:
    """Join each release to its classified asset. Asset columns are null for unmatched releases.

    Both sides have one row per id, so the join has no skew.

    Args:
        how: "left", or "full" to also keep assets without a release.
    """
    join_keys = pull_key_columns(releases, "u_id")
    joined = releases.filter("has_id").join(
        assets.withColumn("u_id", F.col("uid")), join_keys, how
    )
    return union_all(joined, releases.filter(~F.col("has_id")))


def get_due_releases(
    releases: DataFrame,
    assets: DataFrame,
    as_of: date | Column,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return the joined releases that count toward compliance, with `responsible_agency` as `agency`.

    The reporting window is applied after deduplication, so an asset whose earliest release was due before
    the window is excluded from the metrics entirely.
    """
    joined = join_assets(releases.filter(is_in_window(as_of, policy)), assets)
    return joined.filter(is_in_scope()).withColumn("agency", responsible_agency())
