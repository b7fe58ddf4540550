"""Queries that run a streaming job until it has caught up and return its output table.

When rerun with the same `output_dir`, each job resumes and processes only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import Catalog
from shelflife.plans import FEED_END_DAY, REPORT_DAY, resolve_output_folder
from shelflife.streaming import ingest, inventory, uploads, watches


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw inventory records incrementally and return accepted and rejected counts per file."""
    output = resolve_output_folder(spark, output_dir)
    ingest.start_export_ingest(Catalog(spark, data_dir), output).awaitTermination()
    return ingest.read_load_summary(output.current())


def stream_inventory_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored inventory, handling late, duplicate and out-of-order events."""
    output = resolve_output_folder(spark, output_dir)
    inventory.start_inventory_upserts(
        Catalog(spark, data_dir), output
    ).awaitTermination()
    return output.read(inventory.INVENTORY)


def stream_agency_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_END_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each agency's size and freshness counts from the change feed, including retractions."""
    output = resolve_output_folder(spark, output_dir)
    inventory.start_agency_figures(
        Catalog(spark, data_dir), output, as_of
    ).awaitTermination()
    return output.read(inventory.AGENCY_METRICS)


def stream_daily_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deduplicated uploads per agency and day, assigning late arrivals to their event date."""
    output = resolve_output_folder(spark, output_dir)
    uploads.start_daily_uploads(Catalog(spark, data_dir), output).awaitTermination()
    return output.read(uploads.DAILY_UPLOADS)


def stream_missed_updates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return an alert for each missed update deadline, with the upload that resolved it."""
    output = resolve_output_folder(spark, output_dir)
    uploads.start_missed_updates(Catalog(spark, data_dir), output).awaitTermination()
    return uploads.read_alerts(output.current(), as_of)


def stream_update_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of uploads at most 30 minutes apart, which suggest failing loads or a live feed."""
    output = resolve_output_folder(spark, output_dir)
    uploads.start_update_bursts(Catalog(spark, data_dir), output).awaitTermination()
    return output.read(uploads.BURSTS)


def stream_vocabulary_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return asset types and frequencies that first appear in the change feed and match no rule."""
    output = resolve_output_folder(spark, output_dir)
    watches.start_vocabulary_alerts(Catalog(spark, data_dir), output).awaitTermination()
    return output.read(watches.VOCABULARY_ALERTS)


def stream_release_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each scheduled release not yet in the inventory, report whether its asset has arrived and was on time."""
    output = resolve_output_folder(spark, output_dir)
    watches.start_release_arrivals(Catalog(spark, data_dir), output).awaitTermination()
    return output.read(watches.RELEASE_OUTCOMES)
