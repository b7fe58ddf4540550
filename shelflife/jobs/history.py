"""Build history tables from the archive and update them incrementally as new pulls arrive."""

from __future__ import annotations

from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators import history
from shelflife.operators.pulls import (
    PULL_DATES_SCHEMA,
    get_complete_pull_dates,
    iter_pulls,
    build_pull_sequence,
    filter_by_snapshot_id,
)
from shelflife.operators.reports import agency_scorecard
from shelflife.operators.validation import date_rejects
from shelflife.policy import PRODUCTION, Policy
from shelflife.pull import Pull, validate_pulls
from shelflife.sources.catalog import Catalog, literal_table
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.scratch import materialize, scratch_space

# Backfill batch size. Each batch of snapshots is computed in one query plan and then committed.
SNAPSHOTS_PER_STEP = 16

# With more new pulls than this, a full rebuild of the asset history is cheaper than incremental updates.
MAX_INCREMENTAL_PULLS = 4


def write_date_rejects(
    archive: Catalog, output: OutputFolder, policy: Policy = PRODUCTION
) -> Edition:
    """Overwrite `date_rejects` with the unparseable dates from all archived pulls."""
    with scratch_space(output.spark), output.next_edition() as draft:
        draft.replace(
            "date_rejects",
            date_rejects(
                archive.inventory_snapshots, archive.tracker_snapshots, policy
            ),
        )
    return draft


def _rules_fingerprint(rules: DataFrame, policy: Policy) -> str:
    """Return a fingerprint that changes whenever a policy field or one of the policy's age limits changes."""
    hashes = F.xxhash64("frequency_label", policy.limit_column).cast("decimal(38)")
    return f"{policy.fingerprint}/{rules.filter(F.isnotnull(policy.limit_column)).agg(F.sum(hashes)).first()[0]}"


def backfill_scorecards(
    archive: Catalog,
    output: OutputFolder,
    policy: Policy = PRODUCTION,
    redo: Collection[int] = (),
) -> Edition:
    """Write the scorecard of every valid pull to `scorecards`, partitioned by snapshot.

    The `pulls` table tracks which pulls were processed and under which rules. Pulls already written or rejected under
    the same policy and age limits are skipped unless listed in `redo`. A run with no pending work writes nothing.
    """
    fingerprint = _rules_fingerprint(archive.rules, policy)
    edition = output.current()
    pull_dates = get_complete_pull_dates(archive.manifests)
    if "pulls" in edition:
        is_processed = (F.col("fingerprint") == fingerprint) & ~F.col(
            "snapshot_id"
        ).isin(list(redo))
        pull_dates = pull_dates.join(
            edition.read("pulls").filter(is_processed), "snapshot_id", "left_anti"
        )

    with scratch_space(output.spark):
        pending = iter_pulls(materialize(pull_dates))
        # The first run under these rules creates an edition even if there are no pulls to process.
        while (batch := list(islice(pending, SNAPSHOTS_PER_STEP))) or edition.notes.get(
            "fingerprint"
        ) != fingerprint:
            pulls = build_pull_sequence(
                literal_table(output.spark, batch, PULL_DATES_SCHEMA)
            )
            validation_results = materialize(validate_pulls(archive, pulls, policy))
            valid_pulls = Pull.side_by_side(
                archive,
                build_pull_sequence(validation_results.filter("is_good")),
                policy,
            )
            with output.next_edition(
                rules=policy.label, fingerprint=fingerprint
            ) as edition:
                snapshot_ids = [snapshot_id for snapshot_id, _ in batch]
                edition.replace_partitions(
                    "scorecards",
                    agency_scorecard(valid_pulls.tallies()),
                    "snapshot_id",
                    snapshot_ids,
                )
                edition.upsert(
                    "pulls",
                    ["snapshot_id"],
                    validation_results.withColumn("fingerprint", F.lit(fingerprint)),
                )
    return edition


def read_scorecard_history(edition: Edition) -> DataFrame:
    """Return the scorecards stored under the edition's rules, with the changes between consecutive pulls.

    Changes are computed at read time, so overwriting one snapshot cannot leave the next one stale.
    """
    valid_pulls = edition.read("pulls").filter(
        F.col("is_good") & (F.col("fingerprint") == edition.notes["fingerprint"])
    )
    return history.with_scorecard_changes(
        edition.read("scorecards"), build_pull_sequence(valid_pulls)
    )


def update_asset_history(archive: Catalog, output: OutputFolder) -> Edition:
    """Update `asset_versions` to the archive's latest complete pull, tracking processed pulls in `folded_pulls`.

    Pulls that arrive in order only upsert the versions they close and open. A late-arriving pull that
    falls between two processed pulls triggers a full rebuild.
    """
    pull_dates = get_complete_pull_dates(archive.manifests)
    edition = output.current()
    last_id, new_pulls = edition.notes.get("snapshot_id"), []
    if last_id is not None:
        unprocessed = pull_dates.join(
            edition.read("folded_pulls"), "snapshot_id", "left_anti"
        )
        new_pulls = list(islice(iter_pulls(unprocessed), MAX_INCREMENTAL_PULLS + 1))

    if (
        last_id is None
        or len(new_pulls) > MAX_INCREMENTAL_PULLS
        or any(snapshot_id < last_id for snapshot_id, _ in new_pulls)
    ):
        with scratch_space(output.spark):
            pulls = build_pull_sequence(pull_dates)
            with output.next_edition(snapshot_id=pulls.last_id) as edition:
                versions = history.asset_versions(archive.inventory_snapshots, pulls)
                edition.replace_all(
                    {"asset_versions": versions, "folded_pulls": pull_dates}
                )
        return edition

    for snapshot_id, as_of in new_pulls:
        with output.next_edition(snapshot_id=snapshot_id) as edition:
            inventory = filter_by_snapshot_id(archive.inventory_snapshots, snapshot_id)
            changes = history.compute_version_changes(
                edition.read("asset_versions"), inventory, as_of
            )
            edition.upsert("asset_versions", ["uid", "version_no"], changes)
            edition.append(
                "folded_pulls",
                literal_table(output.spark, [(snapshot_id, as_of)], PULL_DATES_SCHEMA),
            )
    return edition
