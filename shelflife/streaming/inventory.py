"""Incremental updates to the inventory and per-agency metrics from the change feed.

The streaming state holds the latest change for each changed asset, including deletes. A change that arrives
after a newer one therefore has no effect and cannot restore a deleted asset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.functions.measures import sum_columns
from shelflife.operators.changes import get_latest_changes
from shelflife.operators.freshness import (
    ASSET_COUNT_COLUMNS,
    assess_assets,
    asset_count_aggregates,
)
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import union_all
from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Draft, OutputFolder
from shelflife.sources.schemas import INVENTORY_COLUMNS
from shelflife.streaming.families import (
    MEMBER_COLUMNS,
    apply_family_changes,
    store_families,
)
from shelflife.streaming.runner import start_editions

INVENTORY = "asset_inventory"
AGENCY_METRICS = "agency_figures"


def _seed_inventory(inventory_df: DataFrame, draft: Draft) -> None:
    if INVENTORY not in draft:
        draft.replace(
            INVENTORY,
            inventory_df.withColumn(
                "last_changed_at", F.lit(None).cast("timestamp_ntz")
            ),
        )


def _get_upsert_rows(winners: DataFrame) -> DataFrame:
    return winners.filter(~F.col("is_deleted")).select(
        *INVENTORY_COLUMNS, F.col("changed_at").alias("last_changed_at")
    )


def _update_inventory(winners: DataFrame, draft: Draft) -> None:
    draft.upsert(
        INVENTORY,
        ["uid"],
        _get_upsert_rows(winners),
        removed=winners.filter("is_deleted"),
    )


def start_inventory_upserts(
    catalog: Catalog, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert changes into `asset_inventory`, seeded from the catalog. Each batch writes only the changed rows."""
    with output.next_edition() as initial_draft:
        _seed_inventory(catalog.inventory, initial_draft)
    latest_changes_df = get_latest_changes(catalog.stream("inventory_changes"))
    return start_editions(catalog, latest_changes_df, output, _update_inventory, every)


def start_agency_figures(
    catalog: Catalog,
    output: OutputFolder,
    as_of: date,
    policy: Policy = PRODUCTION,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `asset_inventory` and each agency's `ASSET_COUNT_COLUMNS` in `agency_figures`.

    Each batch recomputes only the affected families and adds the delta to the stored metrics.
    The metrics are fully recomputed on every start, which is also how a new `as_of` or new rules take effect.
    """

    def compute_metrics(assets_df: DataFrame) -> DataFrame:
        null_columns = {
            name: F.lit(None).cast("string")
            for name in INVENTORY_COLUMNS
            if name not in MEMBER_COLUMNS
        }
        counted_df = assess_assets(
            assets_df.withColumns(null_columns), catalog.rules, as_of, policy
        ).filter("is_counted")
        return counted_df.groupBy("agency").agg(*asset_count_aggregates())

    def update_metrics(winners: DataFrame, draft: Draft) -> None:
        before_df, after_df = apply_family_changes(
            winners.select("uid"), _get_upsert_rows(winners), draft
        )
        retractions_df = compute_metrics(before_df).withColumns(
            {name: -F.col(name) for name in ASSET_COUNT_COLUMNS}
        )
        by_agency = union_all(
            draft.read(AGENCY_METRICS), retractions_df, compute_metrics(after_df)
        ).groupBy("agency")
        draft.replace(
            AGENCY_METRICS,
            by_agency.agg(*sum_columns(*ASSET_COUNT_COLUMNS)).filter("n_datasets > 0"),
        )

    def apply_batch(winners: DataFrame, draft: Draft) -> None:
        run_concurrently(
            output.spark,
            (
                lambda: update_metrics(winners, draft),
                lambda: _update_inventory(winners, draft),
            ),
        )

    with output.next_edition(as_of=str(as_of), rules=policy.label) as initial_draft:
        _seed_inventory(catalog.inventory, initial_draft)
        df = initial_draft.read(INVENTORY)
        steps = (
            lambda: initial_draft.replace(AGENCY_METRICS, compute_metrics(df)),
            lambda: store_families(df, initial_draft),
        )
        run_concurrently(output.spark, steps)
    latest_changes_df = get_latest_changes(catalog.stream("inventory_changes"))
    return start_editions(catalog, latest_changes_df, output, apply_batch, every)
