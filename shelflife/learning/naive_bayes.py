"""Naive Bayes classifier that predicts an item's most likely class from its tokens.

The model is a table of informative tokens, trained by aggregation and applied with a join, so the
vocabulary can be any size. Items are assigned to folds by a hash of their `uid`, and each fold is scored
with counts from the other folds. This prevents label leakage and trains all folds in one pass.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import materialize

N_FOLDS = 5

# Pseudocount added to each token's counts, distributed across classes in proportion to their priors.
SMOOTHING_PSEUDOCOUNT = 3

# A token is informative if it occurs at least this often and its chi-squared statistic is this many standard
# deviations above the value expected by chance. Other tokens only add noise and overconfidence.
MIN_TOKEN_COUNT = 3
MIN_DEVIATIONS = 3


def _class_priors(class_counts: Sequence[Row], n_classes: int) -> Column:
    """Return an array of smoothed class priors, computed from all folds except the row's `fold`."""
    priors = []
    for fold in range(N_FOLDS):
        counts = Counter(range(n_classes))
        for row in class_counts:
            counts[row.class_no] += row["count"] if row.fold != fold else 0
        priors.append(
            [counts[class_no] / counts.total() for class_no in range(n_classes)]
        )
    return F.from_json(F.lit(json.dumps(priors)), "array<array<double>>")[F.col("fold")]


def _compute_token_weights(
    examples: DataFrame, priors: Column, n_classes: int, select_tokens: bool
) -> DataFrame:
    """Compute a `weights` array per `token` and `fold` with the token's contribution to each class's log-odds."""
    token_count = F.col("n_uses").cast("double")
    prior = priors[F.col("class_no")]
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != fold) for fold in range(N_FOLDS))
    )
    token_class_counts = (
        examples.select("class_no", "fold", F.explode("tokens").alias("token"))
        .groupBy("token", "class_no")
        .agg(out_of_fold_counts.alias("counts"))
        .select("token", "class_no", F.posexplode("counts").alias("fold", "n_uses"))
        .filter(token_count > 0)
    )
    if select_tokens:
        token_window = Window.partitionBy("token", "fold")
        total_count = F.sum(token_count).over(token_window)
        dof = n_classes - 1
        chi_squared = (
            F.sum(token_count * token_count / prior).over(token_window) / total_count
            - total_count
        )
        is_informative = (total_count >= MIN_TOKEN_COUNT) & (
            chi_squared > dof + MIN_DEVIATIONS * sqrt(2 * dof)
        )
        token_class_counts = token_class_counts.withColumn(
            "is_telling", is_informative
        ).filter("is_telling")

    weight = F.log1p(token_count / (SMOOTHING_PSEUDOCOUNT * prior)).cast("float")
    weights_by_class = F.map_from_entries(F.collect_list(F.struct("class_no", weight)))
    dense = F.transform(
        priors,
        lambda _, class_no: F.coalesce(
            F.col("by_class")[class_no], F.lit(0).cast("float")
        ),
    )
    sparse = token_class_counts.groupBy("token", "fold").agg(
        weights_by_class.alias("by_class")
    )
    return sparse.select("token", "fold", dense.alias("weights"))


def _score(features: DataFrame, model: DataFrame, priors: Column) -> DataFrame:
    """Predict the class index (`best_no`) and `confidence` per `fold` and array of informative tokens (`clues`)."""
    token_weights = (
        lookup_join(
            features.withColumn("token", F.explode_outer("clues")),
            model,
            on=["token", "fold"],
            spread_by=["clues"],
        )
        .groupBy("clues", "fold")
        .agg(F.sort_array(F.collect_list("weights")).alias("weights"))
    )
    log_priors = F.transform(priors, lambda prior: F.log(prior))
    log_scores = F.aggregate(
        "weights",
        log_priors,
        lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
    )
    scores, max_score = F.col("scores"), F.col("best")
    normalizer = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        token_weights.withColumn("scores", log_scores)
        .withColumn("best", F.array_max(scores))
        .select(
            "clues",
            "fold",
            (F.array_position(scores, max_score) - 1).cast("int").alias("best_no"),
            (1 / normalizer).alias("confidence"),
        )
    )


def predict_class(
    items: DataFrame, classes: Sequence[str], *, select_tokens: bool
) -> DataFrame:
    """Replace `tokens` with the predicted class (`suggested`) and its `confidence`, both null if no item is labeled.

    Args:
        items: Rows with `uid`, an array of distinct `tokens`, and a `label` that is a class or null.
        classes: Class names. Keep this list short, as the counts per class and fold are collected to the driver.
        select_tokens: Whether to drop uninformative tokens using chi-squared feature selection.
    """
    class_names = F.lit(list(classes)).cast("array<string>")
    indexed_items = materialize(
        items.withColumns(
            {
                "fold": F.pmod(F.xxhash64("uid"), F.lit(N_FOLDS)).cast("int"),
                "class_no": (F.array_position(class_names, F.col("label")) - 1).cast(
                    "int"
                ),
            }
        )
    )
    examples = indexed_items.filter(F.isnotnull("class_no"))
    class_counts = examples.groupBy("fold", "class_no").count().collect()
    if not class_counts:
        null_predictions = {
            "suggested": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return items.drop("tokens").withColumns(null_predictions)

    priors = _class_priors(class_counts, len(classes))
    model = materialize(
        _compute_token_weights(examples, priors, len(classes), select_tokens)
    )
    item_tokens = indexed_items.select(
        "uid", "fold", F.explode("tokens").alias("token")
    )
    informative_tokens = (
        lookup_join(
            item_tokens,
            model.drop("weights"),
            on=["token", "fold"],
            spread_by=["uid"],
            how="inner",
        )
        .groupBy("uid")
        .agg(F.sort_array(F.collect_list("token")).alias("clues"))
    )
    features = materialize(
        indexed_items.drop("tokens")
        .join(informative_tokens, "uid", "left")
        .withColumn("clues", F.nvl("clues", F.array()))
    )
    # Many items share the same tokens and the per-class weight arrays are wide, so score each combination only once.
    predictions = _score(features.select("clues", "fold").distinct(), model, priors)
    return lookup_join(
        features,
        materialize(predictions),
        on=["clues", "fold"],
        spread_by=["uid"],
        how="inner",
    ).select(
        *items.drop("tokens").columns,
        class_names[F.col("best_no")].alias("suggested"),
        "confidence",
    )
