"""Check whether datasets are updated at their declared frequency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import total, sum_columns
from shelflife.functions.text import strip_white_space
from shelflife.operators.assets import classify_assets
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import lookup_join, top_rows
from shelflife.scaling.series import accumulate_daily_levels, explode_level_changes

ASSET_COUNT_COLUMNS = ("n_datasets", "total_rows", "n_measurable", "n_fresh")

# Broadcast threshold for the rules table, which is manually maintained and has a few dozen rows.
MAX_RULES_BYTES = 2**20


def is_automated() -> Column:
    """Return whether `automation` is exactly "Yes"; variants such as "yes" do not match."""
    return F.col("automation").eqNullSafe("Yes")


def is_measurable() -> Column:
    """Return whether an assessed asset counts as a dataset and has a frequency with an age limit."""
    return F.col("is_counted") & F.col("limit_days").isNotNull()


def get_age_limits(rules: DataFrame, policy: Policy = PRODUCTION) -> DataFrame:
    """Return the display label (`cadence`) and `limit_days` for each frequency the policy measures.

    Ages are whole days, so `limit_days` is the minimum stale age, e.g. 2 for a limit of 25 hours.
    """
    limit_hours = F.col(policy.limit_column)
    return rules.filter(limit_hours.isNotNull()).select(
        F.col("frequency_label").alias("frequency"),
        strip_white_space(F.col("frequency_label")).alias("cadence"),
        F.ceil(limit_hours / 24).cast("int").alias("limit_days"),
    )


def with_age_limits(
    assets: DataFrame, rules: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Add the `get_age_limits` columns, which are null unless the frequency matches a rule, including whitespace."""
    return lookup_join(
        assets,
        get_age_limits(rules, policy),
        ["frequency"],
        ["uid"],
        max_broadcast_bytes=MAX_RULES_BYTES,
    )


def with_freshness(
    assets: DataFrame,
    rules: DataFrame,
    as_of: date | Column,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Add `cadence`, `limit_days`, `age_days` and `is_fresh` to classified assets.

    `is_fresh` is null unless `is_measurable`.
    """
    within_limit = F.coalesce(
        F.col("age_days") < F.col("limit_days"), F.lit(policy.undated_is_fresh)
    )
    is_fresh = (
        within_limit | is_automated() if policy.trust_automation else within_limit
    )
    return (
        with_age_limits(assets, rules, policy)
        .withColumn("age_days", F.datediff(F.lit(as_of), "last_updated"))
        .withColumn("is_fresh", F.when(is_measurable(), is_fresh))
    )


def assess_assets(
    inventory: DataFrame,
    rules: DataFrame,
    as_of: date | Column,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Classify every inventory entry and assess its freshness."""
    return with_freshness(classify_assets(inventory, policy), rules, as_of, policy)


def get_measurable_assets(
    inventory: DataFrame,
    rules: DataFrame,
    as_of: date | Column,
    policy: Policy = PRODUCTION,
) -> DataFrame:
    """Return the rows of `assess_assets` with a non-null `is_fresh`."""
    return assess_assets(inventory, rules, as_of, policy).filter(is_measurable())


def asset_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `ASSET_COUNT_COLUMNS` over assessed, counted assets."""
    return [
        F.count("*").alias("n_datasets"),
        total("row_count").alias("total_rows"),
        F.count("is_fresh").alias("n_measurable"),
        F.count_if("is_fresh").alias("n_fresh"),
    ]


def aggregate_freshness_by_agency(measurable_assets: DataFrame) -> DataFrame:
    """Compute each agency's fresh ratio, along with counts of undated and automated datasets."""
    return measurable_assets.groupBy("agency").agg(
        F.count("*").alias("n_measurable"),
        F.count_if("is_fresh").alias("n_fresh"),
        (F.count_if("is_fresh") / F.count("*")).alias("fresh_ratio"),
        F.count_if(F.isnull("last_updated")).alias("n_undated"),
        F.count_if(is_automated()).alias("n_automated"),
        F.count_if(is_automated() & ~F.col("is_fresh")).alias("n_automated_stale"),
    )


def build_freshness_cube(counted_assets: DataFrame) -> DataFrame:
    """Build a cube of `ASSET_COUNT_COLUMNS` over agency, asset type and frequency.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). The cube expands each
    input row into eight, so the assets are pre-aggregated at the finest grain first.
    """
    dimensions = ["agency", "asset_type", "frequency"]
    pre_aggregated = counted_assets.groupBy(*dimensions).agg(*asset_count_aggregates())
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns(*ASSET_COUNT_COLUMNS),
        )
        .select("rolled_up", *dimensions, *ASSET_COUNT_COLUMNS)
        .withColumn("fresh_ratio", F.try_divide("n_fresh", "n_measurable"))
    )


def get_stalest_by_agency(measurable_assets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agency's `top_n` datasets by days stale, breaking ties by descending row count."""
    stale_assets = measurable_assets.filter(~F.col("is_fresh")).select(
        "agency",
        "uid",
        "name",
        F.col("cadence").alias("frequency"),
        "row_count",
        F.date_add("last_updated", "limit_days").alias("stale_since"),
        (F.col("age_days") - F.col("limit_days")).alias("days_stale"),
    )
    sort_order = [F.desc("days_stale"), F.desc_nulls_last("row_count"), F.asc("uid")]
    ranked = top_rows(stale_assets, ["agency"], sort_order, top_n, "list_no")
    return ranked.select("agency", "list_no", *stale_assets.columns[1:])


def forecast_freshness(
    measurable_assets: DataFrame, as_of: date, days_ahead: int = 30
) -> DataFrame:
    """Forecast each agency's daily freshness, assuming no further updates. Undated assets stay fresh."""
    stale_since = F.col("stale_since")
    deltas = measurable_assets.withColumn(
        "stale_since", F.date_add("last_updated", "limit_days")
    ).select(
        "agency",
        explode_level_changes(
            (F.lit(as_of), {"n_measurable": 1, "n_fresh": 1}),
            (stale_since, {"n_fresh": -1, "n_turning_stale": 1}),
            (F.date_add(stale_since, 1), {"n_turning_stale": -1}),
        ),
    )
    return accumulate_daily_levels(
        deltas, ["agency"], as_of, as_of + timedelta(days_ahead)
    ).select(
        "agency",
        "as_of",
        "n_measurable",
        "n_fresh",
        F.try_divide("n_fresh", "n_measurable").alias("fresh_ratio"),
        "n_turning_stale",
    )
