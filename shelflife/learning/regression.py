"""Binary outcome probabilities using Spark ML logistic regression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import total
from shelflife.learning.layout import repartition_deterministically
from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import materialize

# Smoothing weight: a group's observed rate outweighs its stratum prior once it has more examples than this.
PRIOR_WEIGHT = 10

# Spark ML merges partial sums in task completion order, so the low bits of each weight are nondeterministic. Rounding
# to this precision removes that noise while staying well within the solver's tolerance.
_WEIGHT_DECIMALS = 7


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _fit_logistic_regression(
    example_counts: DataFrame, feature_cols: list[Column], n_examples: int
) -> list[float]:
    """Return the intercept and feature weights, fitted with a standard normal prior (L2 penalty of 1 / `n_examples`).

    Examples are aggregated by label and feature values, so the solver iterates over weighted rows in parallel.
    """
    label = F.col("outcome").cast("double").alias("label")
    feature_array = F.array(*feature_cols).alias("combination")
    weighted = example_counts.groupBy(label, feature_array).agg(
        total("count").alias("count")
    )
    examples = repartition_deterministically(
        weighted, ["label", "combination"], n_examples
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1 / n_examples, standardization=False, tol=1e-4
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.col("combination")))
    )
    return [
        round(weight, _WEIGHT_DECIMALS)
        for weight in [model.intercept, *model.coefficients.toArray().tolist()]
    ]


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Fit a logistic regression and add `chance`, the probability of a true outcome, to `scoring_df`.

    Group cardinality is unbounded, so groups are target encoded rather than one-hot encoded. The encoding is
    the log-odds difference between the group's rate, smoothed towards its stratum's rate, and that stratum rate.
    Training uses leave-one-out encoding. Identical examples are fitted as one weighted row.

    Args:
        train_df: Rows with a boolean `outcome`, a non-null `group`, and a `stratum` from a small fixed set.
        scoring_df: Rows to score, with `group` and `stratum`.
        features: Non-null, low-cardinality numeric or boolean expressions that are valid on both DataFrames.
    """
    feature_cols = {name: value.cast("double") for name, value in features.items()}
    outcome = F.col("outcome")
    example_counts = materialize(
        train_df.withColumns(feature_cols)
        .groupBy("group", "stratum", "outcome", *feature_cols)
        .count()
    )
    count_aggs = [
        total("count", where=outcome).alias("n_true"),
        total("count").alias("n_all"),
    ]
    stratum_counts = example_counts.groupBy("stratum").agg(*count_aggs).collect()
    n_true = sum(row.n_true for row in stratum_counts)
    n_all = sum(row.n_all for row in stratum_counts)
    if n_true in (0, n_all):
        return scoring_df.withColumn("chance", F.lit((n_true + 1) / (n_all + 2)))

    stratum_rates = (
        F.when(F.col("stratum") == row.stratum, (row.n_true + 1) / (row.n_all + 2))
        for row in stratum_counts
    )
    prior = F.coalesce(*stratum_rates, F.lit(n_true / n_all))
    group_counts = example_counts.groupBy("group", "stratum").agg(*count_aggs)

    def build_features(n_positive: Column, n_examples: Column) -> list[Column]:
        smoothed_rate = (n_positive + PRIOR_WEIGHT * prior) / (
            n_examples + PRIOR_WEIGHT
        )
        return [
            _log_odds(prior),
            _log_odds(smoothed_rate) - _log_odds(prior),
            *map(F.col, feature_cols),
        ]

    leave_one_out_features = build_features(
        F.col("n_true") - outcome.cast("int"), F.col("n_all") - 1
    )
    intercept, *weights = _fit_logistic_regression(
        example_counts.join(group_counts, ["group", "stratum"]),
        leave_one_out_features,
        n_all,
    )
    terms = zip(weights, build_features(F.col("n_true"), F.col("n_all")))
    log_odds = intercept + sum(weight * value for weight, value in terms)
    return (
        lookup_join(
            scoring_df.withColumns(feature_cols),
            group_counts,
            on=["group", "stratum"],
            spread_by=scoring_df.columns,
        )
        .fillna(0, subset=["n_true", "n_all"])
        .select(*scoring_df.columns, (1 / (1 + F.exp(-log_odds))).alias("chance"))
    )
