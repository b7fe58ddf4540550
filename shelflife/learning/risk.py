"""Risk models for late releases and stale datasets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import start_of_day
from shelflife.functions.text import format_yes_no
from shelflife.learning.regression import predict_probability
from shelflife.operators.freshness import is_automated
from shelflife.operators.history import adjacent_pull_value
from shelflife.operators.pulls import PullSequence, join_pull_sequence
from shelflife.policy import PRODUCTION, Policy
from shelflife.sources.scratch import materialize


def predict_late_release_risk(
    releases: DataFrame, train_before: date, as_of: date, policy: Policy = PRODUCTION
) -> DataFrame:
    """Predict `p_late`, the probability that a release due on or after `train_before` misses its grace period.

    The model is trained on releases due earlier. To avoid leakage, features cover only the planning agency's
    history and how the deadline was set. `was_late` holds the actual outcome for releases whose grace period
    expired before `as_of`.
    """
    deadline = F.to_date("plan_at")
    is_month_end = deadline == F.last_day(deadline)
    features = {
        "is_postponed": (F.col("plan_at") > F.col("original_at")).eqNullSafe(True),
        "is_advanced": (F.col("plan_at") < F.col("original_at")).eqNullSafe(True),
        "has_one_deadline": F.isnull("original_at"),
        "is_month_end": is_month_end,
        "is_quarter_end": is_month_end & (F.month(deadline) == F.quarter(deadline) * 3),
        "is_weekend": F.weekday(deadline) >= 5,
    }
    examples = materialize(
        releases.filter(F.isnotnull("plan_at")).select(
            "u_id",
            "planned_by",
            "dataset",
            "original_at",
            "plan_at",
            (~F.col("on_time")).alias("outcome"),
        )
    ).withColumns({"group": F.struct("planned_by"), "stratum": F.lit("all")})

    is_training = F.col("plan_at") < start_of_day(F.lit(train_before))
    is_outcome_known = F.col("plan_at") < start_of_day(
        F.lit(as_of - timedelta(policy.grace_days))
    )
    return predict_probability(
        examples.filter(is_training), examples.filter(~is_training), features
    ).select(
        "u_id",
        F.col("planned_by").alias("agency"),
        "dataset",
        "plan_at",
        F.when(is_outcome_known, F.col("outcome")).alias("was_late"),
        F.col("chance").alias("p_late"),
    )


def predict_stale_risk(assessed_assets: DataFrame, pulls: PullSequence) -> DataFrame:
    """Predict `p_stale`, the probability that a dataset in the second-to-last pull is stale in the latest pull.

    The model is trained on all earlier transitions between pulls and uses only the date of the latest pull, so
    `stale_next` is a valid holdout label. To forecast, add a future pull with no rows to `pulls`.

    Most datasets cannot reach their age limit by the next pull. For the rest, the outcome depends on whether an
    upload arrives, which is predicted from the declared frequency, automation status and agency.

    Args:
        assessed_assets: Output of `assess_assets_per_pull`.
    """
    freshness = assessed_assets.select(
        "snapshot_id",
        "uid",
        "agency",
        "limit_days",
        "age_days",
        "is_fresh",
        is_automated().alias("is_automated"),
    )
    age_at_next_pull = F.col("age_days") + F.datediff("next_as_of", "as_of")
    stratum = (
        F.when(~F.col("is_fresh"), "stale")
        .when(age_at_next_pull >= F.col("limit_days"), "due")
        .otherwise("safe")
    )
    examples = materialize(
        join_pull_sequence(freshness, pulls)
        .select(
            *freshness.columns,
            stratum.alias("stratum"),
            adjacent_pull_value(~F.col("is_fresh")).alias("outcome"),
        )
        .filter(F.col("snapshot_id") < pulls.last_id)
    ).withColumn("group", F.col("agency"))

    log_limit = F.log1p(F.greatest("limit_days", F.lit(0)))
    base_features = {
        "any": F.lit(1),
        "automated": F.col("is_automated").cast("int"),
        "log_limit": log_limit,
        "log_limit_squared": log_limit**2,
    }
    features = {
        f"{stratum_name}_{feature_name}": F.when(
            F.col("stratum") == stratum_name, value
        ).otherwise(0)
        for stratum_name in ("stale", "due")
        for feature_name, value in base_features.items()
    }
    scoring_pull_id = F.lit(pulls.second_last_id)
    train_df = examples.filter(
        (F.col("snapshot_id") < scoring_pull_id) & F.isnotnull("outcome")
    )
    return predict_probability(
        train_df, examples.filter(F.col("snapshot_id") == scoring_pull_id), features
    ).select(
        "uid",
        "agency",
        format_yes_no(F.col("is_fresh")).alias("fresh"),
        F.col("outcome").alias("stale_next"),
        F.col("chance").alias("p_stale"),
    )
