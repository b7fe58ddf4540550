"""Streaming queries that monitor the change feed for unknown labels and scheduled dataset releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.functions.dates import elapsed_days
from shelflife.operators.assets import is_candidate
from shelflife.operators.releases import get_earliest_releases, is_scheduled
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import lookup_join
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Draft, OutputFolder
from shelflife.sources.scratch import materialize
from shelflife.streaming.runner import start_editions

VOCABULARY_ALERTS = "vocabulary_alerts"
RELEASE_OUTCOMES = "release_outcomes"

# Maps each inventory column monitored for unknown labels to its field name in the alerts.
WATCHED_FIELDS = {"type": "type", "update_updatefrequency": "frequency"}

_LABEL_KEY = ["field", "label"]


def _unpivot_labels(df: DataFrame, *id_cols: str) -> DataFrame:
    value_cols = [F.col(column).alias(name) for column, name in WATCHED_FIELDS.items()]
    return df.unpivot(list(id_cols), value_cols, *_LABEL_KEY).filter(
        F.isnotnull("label")
    )


def _aggregate_alerts(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy(*_LABEL_KEY).agg(
        F.count("*").alias("n_changes"),
        F.count_distinct("uid").alias("n_assets"),
        F.min("changed_at").alias("first_changed_at"),
        F.min_by("uid", F.struct("changed_at", "change_id")).alias("first_uid"),
    )


def start_vocabulary_alerts(
    catalog: Catalog, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `vocabulary_alerts`: types and frequencies not in the inventory or the rules.

    Only changes with an unknown label are stored, keyed by change id so that redeliveries are
    idempotent. Each batch recomputes the counts for the labels it contains.
    """
    changes_df = catalog.stream("inventory_changes").filter(~F.col("is_deleted"))
    labels_df = _unpivot_labels(changes_df, "change_id", "changed_at", "uid")
    rule_labels_df = catalog.rules.select(
        F.lit("frequency").alias("field"), F.col("frequency_label").alias("label")
    )
    with output.next_edition() as initial_draft:
        if "known_labels" not in initial_draft:
            initial_draft.replace(
                "known_labels",
                _unpivot_labels(catalog.inventory)
                .unionByName(rule_labels_df)
                .distinct(),
            )
            initial_draft.declare(
                VOCABULARY_ALERTS, _aggregate_alerts(labels_df).schema
            )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        known_df = draft.read("known_labels").withColumn("is_known", F.lit(True))
        joined_df = lookup_join(
            batch_df, known_df, on=_LABEL_KEY, spread_by=["change_id"]
        )
        unknown_df = materialize(
            joined_df.filter(F.isnull("is_known")).drop("is_known")
        )
        draft.upsert("sightings", ["field", "change_id"], unknown_df)
        affected_df = lookup_join(
            draft.read("sightings"),
            unknown_df.select(*_LABEL_KEY).distinct(),
            _LABEL_KEY,
            ["change_id"],
            "inner",
        )
        draft.upsert(VOCABULARY_ALERTS, _LABEL_KEY, _aggregate_alerts(affected_df))

    return start_editions(
        catalog,
        labels_df,
        output,
        process_batch,
        every,
        prepare=lambda batch_df: batch_df.distinct(),
    )


def _assess_arrivals(plans_df: DataFrame, policy: Policy) -> DataFrame:
    outcome = (
        F.when(F.isnull("arrived_at"), "waiting")
        .when(F.isnull("plan_at"), "undated")
        .when(F.col("delay_days") < policy.grace_days, "on_time")
        .otherwise("late")
    )
    return plans_df.withColumn(
        "delay_days", elapsed_days(F.col("plan_at"), F.col("arrived_at"))
    ).select(
        "u_id",
        "agency",
        "plan_at",
        "arrived_at",
        "delay_days",
        outcome.alias("outcome"),
    )


def start_release_arrivals(
    catalog: Catalog,
    output: OutputFolder,
    policy: Policy = PRODUCTION,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains `release_outcomes`: whether each scheduled, not yet listed asset arrived on time.

    An asset arrives with its first change to a type that counts as a dataset; a later deletion does not
    undo that. The state is this earliest timestamp per asset, which a late-arriving change can only move earlier.
    """
    with output.next_edition() as initial_draft:
        if RELEASE_OUTCOMES not in initial_draft:
            pending_df = (
                get_earliest_releases(catalog.tracker, policy)
                .filter(F.col("has_id") & is_scheduled())
                .join(catalog.inventory, F.col("u_id") == F.col("uid"), "left_anti")
                .withColumns(
                    {
                        "agency": F.col("planned_by"),
                        "arrived_at": F.lit(None).cast("timestamp_ntz"),
                    }
                )
            )
            initial_draft.replace(
                RELEASE_OUTCOMES, _assess_arrivals(pending_df, policy)
            )

    def process_batch(arrivals_df: DataFrame, draft: Draft) -> None:
        matched_plans_df = (
            draft.read(RELEASE_OUTCOMES).drop("arrived_at").join(arrivals_df, "u_id")
        )
        draft.upsert(
            RELEASE_OUTCOMES, ["u_id"], _assess_arrivals(matched_plans_df, policy)
        )

    first_seen_df = (
        catalog.stream("inventory_changes")
        .filter(~F.col("is_deleted") & is_candidate(policy))
        .groupBy(F.col("uid").alias("u_id"))
        .agg(F.min("changed_at").alias("arrived_at"))
    )
    return start_editions(catalog, first_seen_df, output, process_batch, every)
