"""Reporting job: validate a pull, then publish its five report tables as one edition."""

from __future__ import annotations

import logging
from datetime import date
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelflife.jobs.splitting import PULLS_PER_SPLIT, partition_by_pull
from shelflife.operators import profiling, reports
from shelflife.operators.pulls import get_complete_pull_dates, iter_pulls
from shelflife.operators.validation import find_classified_date_rejects
from shelflife.policy import PRODUCTION, Policy
from shelflife.pull import Pull
from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.readers import TextLayout
from shelflife.sources.scratch import materialize, scratch_space

logger = logging.getLogger(__name__)

REPORT_TABLES = ("citywide", "agency", "datasets", "datasets_not_released", "dates")

# Maximum number of invalid dates listed in a validation error.
MAX_ERROR_EXAMPLES = 5

# Number of report editions a recurring run retains, including the current one.
RETAINED_EDITIONS = 3


class PullRefused(Exception):
    """Raised when a pull has unparseable dates in rows used by the reports. `examples` holds a sample of them."""

    def __init__(self, examples: list[Row]) -> None:
        self.examples = examples
        details = "; ".join(
            f"{row.source} {row.uid}: {row.column_name} is {row.bad_text!r}"
            for row in examples
        )
        super().__init__(
            f"Nothing was published, because of unreadable dates such as: {details}"
        )


def validate_assets(pull: Pull) -> DataFrame:
    """Validate the pull and return its classified assets, materialized for reuse by all downstream tables.

    Raises:
        PullRefused: The pull has a blocking date error.
    """
    assets = materialize(pull.assets())
    blocking_rejects = find_classified_date_rejects(
        assets, pull.tracker, pull.policy
    ).filter("blocking")
    # A sorted limit is one parallel scan; an unsorted one would scan a valid pull in ever larger batches of partitions.
    if examples := blocking_rejects.orderBy("source", "uid", "column_name").take(
        MAX_ERROR_EXAMPLES
    ):
        raise PullRefused(examples)
    return assets


def build_listing_tables(
    pull: Pull, assets: DataFrame, ledger: DataFrame
) -> dict[str, DataFrame]:
    """Build the three `REPORT_TABLES` that list datasets and sources. `ledger` must include its text columns."""
    detail = reports.dataset_detail(ledger, pull.policy)
    return {
        "datasets": detail,
        "datasets_not_released": reports.overdue_backlog(detail),
        "dates": reports.source_recency(assets, pull.as_of, pull.policy),
    }


def _build_metric_tables(ledger: DataFrame) -> dict[str, DataFrame]:
    agency_metrics = materialize(reports.aggregate_agency_metrics(ledger))
    return {
        "citywide": reports.overall_summary(agency_metrics),
        "agency": reports.agency_scorecard(agency_metrics),
    }


def _build_profile_tables(pull: Pull, assets: DataFrame) -> dict[str, DataFrame]:
    asset_types = assets.select(F.col("asset_type").alias("type"))
    counted_assets = assets.filter("is_counted")
    return {
        "value_profiles": profiling.value_profiles(
            asset_types, counted_assets, pull.tracker
        ),
        "unrecognized_frequencies": profiling.unrecognized_frequencies(
            counted_assets, pull.rules, pull.policy
        ),
    }


def publish(
    pull: Pull, output: OutputFolder, file_format: str = "parquet", **notes: Any
) -> Edition:
    """Overwrite the `REPORT_TABLES` and two data profiles that show whether the rules still fit the data.

    The inventory is classified once and joined to the tracker once, and all tables are built concurrently from the
    materialized results. Afterwards `<output>/<table>` holds exactly this run's rows.

    Raises:
        PullRefused: The pull has a blocking date error. Nothing is written.
    """
    notes.update(as_of=str(pull.as_of), rules=pull.policy.label)
    with scratch_space(output.spark), output.next_edition(**notes) as draft:
        assets = validate_assets(pull)

        def write(tables: dict[str, DataFrame]) -> None:
            draft.replace_all(tables, file_format)

        def write_reports() -> None:
            ledger = materialize(
                pull.ledger(texts=True, assets=assets).drop("snapshot_id")
            )
            jobs = (
                lambda: write(_build_metric_tables(ledger)),
                lambda: write(build_listing_tables(pull, assets, ledger)),
            )
            run_concurrently(output.spark, jobs)

        run_concurrently(
            output.spark,
            (write_reports, lambda: write(_build_profile_tables(pull, assets))),
        )
    return draft


def publish_snapshot(
    archive: Catalog,
    snapshot: tuple[int, date],
    output: OutputFolder,
    keep_editions: int = RETAINED_EDITIONS,
    file_format: str = "parquet",
    policy: Policy = PRODUCTION,
) -> bool:
    """Publish one archived pull, given as (id, date), and expire older editions. Return False if validation fails."""
    snapshot_id, as_of = snapshot
    try:
        publish(
            Pull.archived(archive, snapshot_id, as_of, policy),
            output,
            file_format,
            snapshot_id=snapshot_id,
        )
    except PullRefused as error:
        logger.warning("Snapshot %s is refused. %s", snapshot_id, error)
        return False
    if leftover_folders := output.expire(keep_editions):
        logger.warning(
            "Earlier runs left %d expired folders in %s; see its status.",
            len(leftover_folders),
            output.root,
        )
    return True


def publish_archive(
    archive: Catalog,
    output: OutputFolder,
    keep_editions: int = RETAINED_EDITIONS,
    file_format: str = "parquet",
    policy: Policy = PRODUCTION,
) -> None:
    """Publish every valid pull newer than the published one, oldest first. A rerun resumes where it stopped."""
    output.serve()
    pending = iter_pulls(
        get_complete_pull_dates(
            archive.manifests, after=output.current().notes.get("snapshot_id")
        )
    )
    while batch := list(islice(pending, PULLS_PER_SPLIT)):
        with scratch_space(output.spark):
            partitioned_archive = partition_by_pull(
                archive, [snapshot_id for snapshot_id, _ in batch]
            )
            for snapshot in batch:
                publish_snapshot(
                    partitioned_archive,
                    snapshot,
                    output,
                    keep_editions,
                    file_format,
                    policy,
                )


def run_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: date,
    file_format: str = "parquet",
    policy: Policy = PRODUCTION,
    target: str | None = None,
    layout: TextLayout = TextLayout(),
) -> Edition:
    """Publish the input folder's current pull to `<output_folder>/<target>`.

    The target defaults to the policy's name, so a run under test rules does not overwrite production.
    """
    pull = Pull.current(Catalog(spark, input_folder, layout=layout), as_of, policy)
    return publish(
        pull,
        OutputFolder(spark, output_folder).child(target or policy.name),
        file_format,
    )
