"""Recurring job that republishes the reports when a manifest for a newer valid pull arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelflife.jobs.publish import RETAINED_EDITIONS, publish_snapshot
from shelflife.operators.pulls import get_complete_pull_dates, iter_pulls
from shelflife.policy import PRODUCTION, Policy
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import OutputFolder
from shelflife.streaming.runner import start_batches


def start_report_refresh(
    archive: Catalog,
    output: OutputFolder,
    policy: Policy = PRODUCTION,
    file_format: str = "parquet",
    every: str | None = None,
    keep_editions: int = RETAINED_EDITIONS,
) -> StreamingQuery:
    """Stream the pull manifests and refresh the five report tables from the latest valid snapshot.

    The reports are fully recomputed because assessments change with the date alone, and a new parent can exclude
    existing datasets. Each edition records its `snapshot_id`, so duplicate, late and replayed manifests are no-ops.
    Of the editions published since the stream started, only the latest `keep_editions` are retained.
    """

    def publish_latest_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        catalog = archive.refreshed()
        new_pulls = get_complete_pull_dates(
            catalog.unexpired(batch_df), after=output.current().notes.get("snapshot_id")
        )
        for snapshot in iter_pulls(new_pulls, newest_first=True):
            if publish_snapshot(
                catalog, snapshot, output, keep_editions, file_format, policy
            ):
                return

    output.serve()
    return start_batches(
        archive,
        archive.stream("pull_manifests"),
        output,
        publish_latest_snapshot,
        every,
    )
