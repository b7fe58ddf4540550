"""Apply the reporting operators to a catalog pull."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.operators.assets import classify_assets
from shelflife.operators.freshness import with_freshness
from shelflife.operators.pulls import (
    PullSequence,
    filter_by_snapshot_id,
    filter_to_pulls,
)
from shelflife.operators.releases import get_earliest_releases
from shelflife.operators.reports import aggregate_agency_metrics, build_ledger
from shelflife.operators.validation import RAW_UPDATE_DATE_COLUMN, date_rejects
from shelflife.policy import PRODUCTION, Policy
from shelflife.sources.catalog import Catalog


@dataclass(frozen=True)
class Pull:
    """A point-in-time snapshot of the inventory and tracker, with the rules used to evaluate them.

    `as_of` is fixed here so that all reports in a run use the same date.
    """

    inventory: DataFrame
    tracker: DataFrame
    rules: DataFrame
    as_of: date | Column
    policy: Policy = PRODUCTION

    @classmethod
    def current(
        cls, catalog: Catalog, as_of: date, policy: Policy = PRODUCTION
    ) -> Pull:
        """Create a pull from the catalog's current inventory and tracker."""
        return cls(catalog.inventory, catalog.tracker, catalog.rules, as_of, policy)

    @classmethod
    def archived(
        cls,
        catalog: Catalog,
        snapshot_id: int,
        as_of: date,
        policy: Policy = PRODUCTION,
    ) -> Pull:
        """Create a pull from one archived snapshot. Results include its `snapshot_id`."""
        inventory = filter_by_snapshot_id(catalog.inventory_snapshots, snapshot_id)
        tracker = filter_by_snapshot_id(catalog.tracker_snapshots, snapshot_id)
        return cls(inventory, tracker, catalog.rules, as_of, policy)

    @classmethod
    def side_by_side(
        cls, catalog: Catalog, pulls: PullSequence, policy: Policy = PRODUCTION
    ) -> Pull:
        """Combine multiple snapshots in one query plan. Results include `snapshot_id` and `as_of`."""
        inventory = filter_to_pulls(catalog.inventory_snapshots, pulls)
        tracker = filter_to_pulls(catalog.tracker_snapshots, pulls)
        return cls(inventory, tracker, catalog.rules, F.col("as_of"), policy)

    def assets(self) -> DataFrame:
        """Return all inventory records with their classification, freshness and raw last update date."""
        classified_df = classify_assets(
            self.inventory, self.policy, keep=[RAW_UPDATE_DATE_COLUMN]
        )
        return with_freshness(classified_df, self.rules, self.as_of, self.policy)

    def ledger(
        self, *, texts: bool = False, assets: DataFrame | None = None
    ) -> DataFrame:
        """Join datasets to their due releases. The per-dataset reports require `texts=True`.

        Args:
            assets: A materialized result of `assets()` to use instead of recomputing it.
        """
        assets = (self.assets() if assets is None else assets).drop(
            RAW_UPDATE_DATE_COLUMN
        )
        releases = get_earliest_releases(self.tracker, self.policy, texts=texts)
        return build_ledger(assets, releases, self.as_of, self.policy)

    def tallies(self) -> DataFrame:
        """Return the per-agency counts used by the scorecard and the summary."""
        return aggregate_agency_metrics(self.ledger())

    def blocking_dates(self) -> DataFrame:
        """Return the unparseable dates that block publishing this pull."""
        return date_rejects(self.inventory, self.tracker, self.policy).filter(
            "blocking"
        )


def validate_pulls(
    catalog: Catalog, pulls: PullSequence, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return `snapshot_id`, `as_of` and `is_good` (no blocking dates) for each archived pull."""
    reject_counts = (
        Pull.side_by_side(catalog, pulls, policy)
        .blocking_dates()
        .groupBy("snapshot_id")
        .count()
    )
    joined_df = pulls.table.join(reject_counts, "snapshot_id", "left")
    return joined_df.select("snapshot_id", "as_of", F.isnull("count").alias("is_good"))
