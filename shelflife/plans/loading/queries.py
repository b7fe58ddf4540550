"""Queries that ingest raw data into tables and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import Catalog
from shelflife.jobs import ingest, merge
from shelflife.operators.exports import detect_schema_drift
from shelflife.plans import resolve_output_folder
from shelflife.scaling.joins import union_all


def _ingest_format(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: str
) -> DataFrame:
    export = (
        Catalog(spark, data_dir)
        .table("inventory_export")
        .filter(F.col("file_format") == file_format)
    )
    edition = ingest.ingest_inventory(export, resolve_output_folder(spark, output_dir))
    return edition.read("inventory_records").drop("file_name")


def ingest_inventory_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the export's JSON records into a typed table; numbers and booleans may be native or quoted."""
    return _ingest_format(spark, data_dir, output_dir, "json")


def ingest_inventory_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the export's CSV records into a typed table.

    Whitespace is preserved, and empty strings remain distinct from nulls.
    """
    return _ingest_format(spark, data_dir, output_dir, "csv")


def export_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the full export and return the quarantined records with their rejection reason and raw payload."""
    export = Catalog(spark, data_dir).table("inventory_export")
    return (
        ingest.ingest_inventory(export, resolve_output_folder(spark, output_dir))
        .read("quarantine")
        .drop("file_format")
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay repairable quarantined records into the typed table and return each quarantined record's outcome.

    The export is ingested first if no quarantine table exists.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    if "quarantine" not in output.current():
        ingest.ingest_inventory(catalog.table("inventory_export"), output)
    edition = ingest.replay_quarantine(catalog.inventory, output)
    quarantine_tables = (
        edition.read(name)
        for name in ("quarantine", "replayed_records")
        if name in edition
    )
    records = union_all(*quarantine_tables).join(
        edition.read("inventory_records"), "record_id", "left"
    )
    outcome = F.when(F.isnull("uid"), "held").otherwise("replayed").alias("outcome")
    return records.select(
        "record_id", "reason", outcome, "uid", "row_count", "derived_view"
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key occurrences in the export's JSON records to detect renamed, dropped and added fields."""
    return detect_schema_drift(Catalog(spark, data_dir).table("inventory_export"))


def ingest_tracker_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the tracker from the latest valid response for each page, and list the pages without one."""
    pages = Catalog(spark, data_dir).table("tracker_pages")
    return ingest.ingest_tracker(pages, resolve_output_folder(spark, output_dir)).read(
        "release_tracker"
    )


def merge_inventory_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the inventory and store the result, avoiding a full reload."""
    edition = merge.merge_inventory_changes(
        Catalog(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return edition.read("asset_inventory")
