"""Track changes to assets and release plans across pulls.

Rows are deduplicated first, so a window partitioned by asset holds at most one row per pull. Rows outside
the given pulls are ignored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelflife.operators.freshness import get_measurable_assets
from shelflife.operators.pulls import (
    PullSequence,
    repartition_by_asset,
    join_pull_sequence,
    filter_to_pulls,
    deduplicate_inventory,
)
from shelflife.sources.schemas import INVENTORY_COLUMNS

ABSENT = "absent"

# Inventory columns that trigger a new asset version when they change, mapped to their names in the history.
VERSIONED_COLUMNS = {
    "datasetinformation_agency": "agency",
    "name": "name",
    "type": "asset_type",
    "update_updatefrequency": "frequency",
    "update_automation": "automation",
}


def _get_state_transitions(
    states: DataFrame, key_column: str, pulls: PullSequence
) -> DataFrame:
    """Return the `before` and `after` state for each pair of consecutive pulls and each key present in either.

    A state is null if the key is missing from that pull.
    """
    key_window = Window.partitionBy(key_column).orderBy("snapshot_id")
    state = F.col("state")
    snapshot_id = F.col("snapshot_id")
    sequenced = join_pull_sequence(states, pulls).withColumns(
        {
            "before": F.when(
                F.lag(snapshot_id).over(key_window) == F.col("previous_id"),
                F.lag(state).over(key_window),
            ),
            "stays": F.lead(snapshot_id).over(key_window).eqNullSafe(F.col("next_id")),
        }
    )
    transition = F.struct(snapshot_id, "previous_id", "before", state.alias("after"))
    removal = F.struct(
        F.when(~F.col("stays"), F.col("next_id")).alias("snapshot_id"),
        snapshot_id.alias("previous_id"),
        state.alias("before"),
        F.lit(None).alias("after"),
    )
    return sequenced.select(key_column, F.inline(F.array(transition, removal))).dropna(
        subset=["snapshot_id", "previous_id"]
    )


def _asset_history_window() -> WindowSpec:
    return Window.partitionBy("uid").orderBy("pull_no")


def adjacent_pull_value(value: Column, step: int = 1) -> Column:
    """Return the asset's `value` in the next pull, or in the previous pull if `step` is -1.

    Expects rows from `join_pull_sequence`. The result is null if the asset is missing from that pull.
    """
    is_adjacent = (
        F.lead("pull_no", step).over(_asset_history_window()) == F.col("pull_no") + step
    )
    return F.when(is_adjacent, F.lead(value, step).over(_asset_history_window()))


def _find_state_runs(
    df: DataFrame, state_column: str, pulls: PullSequence
) -> DataFrame:
    """Return the last row of each run of consecutive pulls in which an asset's `state_column` is unchanged.

    `run_no` numbers the asset's runs, `first` is the run's first pull, and `following` is the asset's row in
    the pull after the run, if any.
    """
    flagged = join_pull_sequence(df, pulls).withColumns(
        {
            "starts": ~adjacent_pull_value(F.col(state_column), step=-1).eqNullSafe(
                F.col(state_column)
            ),
            "following": adjacent_pull_value(
                F.struct(*df.drop("uid", "snapshot_id").columns)
            ),
        }
    )
    run_start = F.when(F.col("starts"), F.struct("snapshot_id", "as_of", "pull_no"))
    numbered = flagged.withColumns(
        {
            "run_no": F.count_if("starts").over(_asset_history_window()).cast("int"),
            "first": F.last(run_start, ignorenulls=True).over(_asset_history_window()),
        }
    )
    return numbered.filter(
        ~F.col("following")[state_column].eqNullSafe(F.col(state_column))
    )


def diff_inventories(inventories: DataFrame, pulls: PullSequence) -> DataFrame:
    """Return the assets added, removed or changed in each pull, with the names of the changed columns."""
    compare_columns = sorted(set(INVENTORY_COLUMNS) - {"uid"})
    repartitioned = repartition_by_asset(
        filter_to_pulls(inventories, pulls).drop("as_of")
    )
    states = deduplicate_inventory(repartitioned).select(
        "snapshot_id", "uid", F.struct(*compare_columns).alias("state")
    )
    before, after = F.col("before"), F.col("after")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in compare_columns
        ),
    )
    return (
        _get_state_transitions(states, "uid", pulls)
        .filter(~before.eqNullSafe(after))
        .select(
            "snapshot_id",
            "uid",
            "previous_id",
            F.when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            F.when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def count_status_transitions(releases: DataFrame, pulls: PullSequence) -> DataFrame:
    """Count total and postponed plans per pull and status transition.

    Args:
        releases: The earliest releases from the archived trackers.
    """
    state = F.struct("release_status", "plan_at").alias("state")
    states = releases.filter("has_id").select("snapshot_id", "u_id", state)
    return (
        _get_state_transitions(states, "u_id", pulls)
        .groupBy(
            "snapshot_id",
            F.coalesce("before.release_status", F.lit(ABSENT)).alias("from_status"),
            F.coalesce("after.release_status", F.lit(ABSENT)).alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_plans"),
            F.count_if(F.col("after.plan_at") > F.col("before.plan_at")).alias(
                "n_postponed"
            ),
        )
    )


def _versioned_state_struct() -> Column:
    return F.struct(
        *(F.col(source).alias(target) for source, target in VERSIONED_COLUMNS.items())
    ).alias("state")


def asset_versions(inventories: DataFrame, pulls: PullSequence) -> DataFrame:
    """Build the SCD Type 2 history of each asset's `VERSIONED_COLUMNS`, with one row per version.

    `valid_from` is the date of the version's first pull. `valid_to` is the date of the pull after its last,
    or null for the current version. An asset that is removed and later reappears gets a new version.
    """
    states = deduplicate_inventory(inventories).select(
        "snapshot_id", "uid", _versioned_state_struct()
    )
    return _find_state_runs(states, "state", pulls).select(
        "uid",
        F.col("run_no").alias("version_no"),
        "state.*",
        F.col("first.as_of").alias("valid_from"),
        F.col("next_as_of").alias("valid_to"),
    )


def compute_version_changes(
    versions: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Return the `asset_versions` rows that a new pull closes or opens, without rereading earlier pulls."""
    stored_state = F.struct(*VERSIONED_COLUMNS.values()).alias("state")
    latest_versions = versions.groupBy("uid").agg(
        F.max(F.struct("version_no", stored_state, "valid_from", "valid_to")).alias(
            "newest"
        )
    )
    previous_state = F.when(F.isnull("newest.valid_to"), F.col("newest.state"))
    closed_row = F.col("newest").withField("valid_to", F.lit(as_of))
    new_row = F.struct(
        (F.coalesce("newest.version_no", F.lit(0)) + 1).alias("version_no"),
        "state",
        F.lit(as_of).alias("valid_from"),
        F.lit(None).alias("valid_to"),
    )
    return (
        latest_versions.join(
            deduplicate_inventory(inventory).select("uid", _versioned_state_struct()),
            "uid",
            "full",
        )
        .filter(~previous_state.eqNullSafe(F.col("state")))
        .select(
            "uid",
            F.inline(
                F.array(
                    F.when(previous_state.isNotNull(), closed_row),
                    F.when(F.isnotnull("state"), new_row),
                )
            ),
        )
        .filter(F.isnotnull("version_no"))
        .select("uid", "version_no", "state.*", "valid_from", "valid_to")
    )


def assess_assets_per_pull(
    inventories: DataFrame, rules: DataFrame, pulls: PullSequence
) -> DataFrame:
    """Return the measurable assets of each archived pull, assessed as of that pull's date."""
    return get_measurable_assets(
        filter_to_pulls(inventories, pulls), rules, F.col("as_of")
    )


def stale_spells(measurable_assets: DataFrame, pulls: PullSequence) -> DataFrame:
    """Return one row per run of consecutive pulls in which a dataset was stale, with the reason it ended.

    Args:
        measurable_assets: The output of `assess_assets_per_pull`.
    """
    freshness_states = measurable_assets.select(
        "snapshot_id", "uid", "is_fresh", "agency", "cadence", "age_days"
    )
    end_reason = (
        F.when(F.isnull("next_id"), "ongoing")
        .when(F.isnull("following"), "not_measured")
        .when(F.col("following.cadence") != F.col("cadence"), "frequency_changed")
        .when(F.isnull("following.age_days"), "date_lost")
        .otherwise("updated")
    )
    return (
        _find_state_runs(freshness_states, "is_fresh", pulls)
        .filter(~F.col("is_fresh"))
        .select(
            "uid",
            F.col("first.snapshot_id").alias("first_snapshot_id"),
            F.col("snapshot_id").alias("last_snapshot_id"),
            (F.col("pull_no") - F.col("first.pull_no") + 1).alias("n_snapshots"),
            "agency",
            F.col("age_days").alias("last_age_days"),
            end_reason.alias("ended_by"),
        )
    )


def freshness_movements(measurable_assets: DataFrame, pulls: PullSequence) -> DataFrame:
    """Count the fresh datasets gained and lost since the previous pull, by pull, agency and cause.

    Gains minus losses equal the net change in the agency's fresh dataset count. Only "updated" and "aged"
    reflect actual or missed updates; the other causes are metadata or coverage changes.

    Args:
        measurable_assets: The output of `assess_assets_per_pull`.
    """
    state = F.struct("agency", "is_fresh", "cadence", "last_updated").alias("state")
    before, after = F.col("before"), F.col("after")
    losing_agency, gaining_agency = (
        F.when(asset["is_fresh"], asset["agency"]) for asset in (before, after)
    )
    cause = (
        F.when(before.isNull() | after.isNull(), "coverage_changed")
        .when(before["agency"] != after["agency"], "owner_changed")
        .when(before["cadence"] != after["cadence"], "frequency_changed")
        .when(
            before["last_updated"].isNull() | after["last_updated"].isNull(),
            "date_lost_or_found",
        )
        .when(after["is_fresh"], "updated")
        .otherwise("aged")
    )
    gain_loss_rows = F.stack(
        F.lit(2), gaining_agency, F.lit(True), losing_agency, F.lit(False)
    ).alias("agency", "is_gain")
    return (
        _get_state_transitions(
            measurable_assets.select("snapshot_id", "uid", state), "uid", pulls
        )
        .filter(~losing_agency.eqNullSafe(gaining_agency))
        .select("snapshot_id", cause.alias("cause"), gain_loss_rows)
        .filter(F.isnotnull("agency"))
        .groupBy("snapshot_id", "agency", "cause")
        .agg(
            F.count_if("is_gain").alias("n_gained"),
            F.count_if(~F.col("is_gain")).alias("n_lost"),
        )
    )


def with_scorecard_changes(scorecards: DataFrame, pulls: PullSequence) -> DataFrame:
    """Add each agency's change in fresh ratio and overdue count since the previous pull, or null if it was absent."""
    agency_window = Window.partitionBy("agency").orderBy("snapshot_id")
    is_consecutive = F.lag("snapshot_id").over(agency_window) == F.col("previous_id")

    def compute_delta(metric: str) -> Column:
        return F.when(is_consecutive, F.col(metric) - F.lag(metric).over(agency_window))

    return join_pull_sequence(scorecards.drop("as_of"), pulls).select(
        *scorecards.columns,
        compute_delta("fresh_ratio").alias("fresh_change"),
        compute_delta("n_overdue").alias("overdue_change"),
    )
