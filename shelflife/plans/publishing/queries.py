"""Queries that publish reports and read back the results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import DEV, PRODUCTION, Catalog, Pull
from shelflife.jobs import ingest, sheets
from shelflife.jobs.publish import (
    RETAINED_EDITIONS,
    REPORT_TABLES,
    PullRefused,
    publish,
    publish_archive,
    run_reports,
)
from shelflife.operators import display, reports
from shelflife.plans import EXPORT_DAY, REPORT_DAY, resolve_output_folder
from shelflife.policy import COMMON_DATE_FORMATS
from shelflife.scaling.joins import union_all
from shelflife.sources.catalog import literal_table
from shelflife.sources.output import Edition
from shelflife.streaming.refresh import start_report_refresh

logger = logging.getLogger(__name__)

_PUBLISH_SUMMARY_SCHEMA = "table_name string, published boolean, n_rows long"
_SERVED_TABLES_SCHEMA = (
    "place string, snapshot_id long, table_name string, as_of date, n_rows long"
)
_SCORECARD_SCHEMA = "agency string, n_datasets long, total_rows long, fresh_ratio double, on_time_ratio double, n_overdue long"


def _run_unless_refused(publish_fn: Callable[[], Edition]) -> Edition | None:
    try:
        return publish_fn()
    except PullRefused as error:
        logger.warning("%s", error)
        return None


def _build_publish_summary(spark: SparkSession, edition: Edition | None) -> DataFrame:
    if edition is None:
        return literal_table(
            spark,
            [(name, False, None) for name in REPORT_TABLES],
            _PUBLISH_SUMMARY_SCHEMA,
        )
    counts = (
        edition.read(name).agg(F.lit(name), F.lit(True), F.count("*"))
        for name in REPORT_TABLES
    )
    return union_all(
        *(count_df.toDF("table_name", "published", "n_rows") for count_df in counts)
    )


def _read_published_scorecard(
    spark: SparkSession, edition: Edition | None
) -> DataFrame:
    return (
        edition.read("agency")
        if edition and "agency" in edition
        else literal_table(spark, [], _SCORECARD_SCHEMA)
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the production job and return the publish status and row count of each of the five report tables."""
    root = resolve_output_folder(spark, output_dir).root
    return _build_publish_summary(
        spark, _run_unless_refused(lambda: run_reports(spark, data_dir, root, as_of))
    )


def publish_dev_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish to the dev target under the dev policy and return the scorecard (empty if validation fails)."""
    root = resolve_output_folder(spark, output_dir).root
    edition = _run_unless_refused(
        lambda: run_reports(spark, data_dir, root, as_of, policy=DEV, target="dev")
    )
    return _read_published_scorecard(spark, edition)


def publish_with_date_forms(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Publish from the owner-entered inventory, accepting its additional date formats.

    Return the dataset detail report, or an empty DataFrame if validation fails.
    """
    catalog = Catalog(spark, data_dir)
    policy = replace(
        PRODUCTION, date_formats=tuple(date_formats), free_form_made_public=True
    )
    pull = Pull(
        catalog.table("typed_inventory"), catalog.tracker, catalog.rules, as_of, policy
    )
    edition = _run_unless_refused(
        lambda: publish(
            pull, resolve_output_folder(spark, output_dir).child(policy.name)
        )
    )
    return (
        edition.read("datasets")
        if edition
        else reports.dataset_detail(pull.ledger(texts=True)).filter(F.lit(False))
    )


def serve_current_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_editions: int = RETAINED_EDITIONS,
) -> DataFrame:
    """Publish each valid pull in order and return row counts for the retained editions and stable serving paths."""
    output = resolve_output_folder(spark, output_dir)
    publish_archive(Catalog(spark, data_dir), output, keep_editions)
    latest = output.current()
    if not latest.number:
        return literal_table(spark, [], _SERVED_TABLES_SCHEMA)

    retained_editions = map(
        output.edition,
        range(max(latest.number - keep_editions, 0) + 1, latest.number + 1),
    )
    tables = [
        ("edition", edition, name, edition.read(name))
        for edition in retained_editions
        for name in REPORT_TABLES
    ]
    tables += [
        ("current", latest, name, spark.read.parquet(f"{output.root}/{name}"))
        for name in REPORT_TABLES
    ]
    counts = (
        df.agg(
            F.lit(location).alias("place"),
            F.lit(edition.notes["snapshot_id"]).cast("long").alias("snapshot_id"),
            F.lit(name).alias("table_name"),
            F.lit(edition.notes["as_of"]).cast("date").alias("as_of"),
            F.count("*").alias("n_rows"),
        )
        for location, edition, name, df in tables
    )
    return union_all(*counts)


def reports_from_exports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the raw pull for `as_of`, publish its reports, and return the scorecard (empty if validation fails)."""
    raw_catalog = Catalog(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    return _read_published_scorecard(
        spark,
        _run_unless_refused(
            lambda: ingest.ingest_and_publish(raw_catalog, output, as_of)
        ),
    )


def refresh_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process pending pull manifests and return the latest published scorecard with its snapshot ID and date."""
    archive = Catalog(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    start_report_refresh(archive, output).awaitTermination()
    edition = output.current()
    return _read_published_scorecard(spark, edition).select(
        F.lit(edition.notes.get("snapshot_id")).cast("long").alias("snapshot_id"),
        F.lit(edition.notes.get("as_of")).cast("date").alias("as_of"),
        "*",
    )


def publish_sheets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all five reports as dashboard sheets and return the publish status and row count of each."""
    pull = Pull.current(Catalog(spark, data_dir), as_of)
    output = resolve_output_folder(spark, output_dir)
    return _build_publish_summary(
        spark, _run_unless_refused(lambda: sheets.export_sheets(pull, output))
    )


def _round_trip_sheet(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    return sheets.read_sheet(
        sheets.write_sheets(
            {name: df}, resolve_output_folder(df.sparkSession, output_dir)
        ),
        name,
    )


def scorecard_sheet_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the scorecard as a dashboard CSV sheet, with placeholder text for missing ratios, and read it back."""
    metrics = Pull.current(Catalog(spark, data_dir), as_of).tallies()
    return _round_trip_sheet(
        "agency", display.build_scorecard_sheet(metrics), output_dir
    )


def summary_sheet_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the overall summary as a dashboard CSV sheet and read it back."""
    metrics = Pull.current(Catalog(spark, data_dir), as_of).tallies()
    return _round_trip_sheet(
        "citywide", display.build_summary_sheet(metrics), output_dir
    )


def detail_sheet_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the dataset detail report as a dashboard CSV sheet and read it back with all values preserved."""
    detail = reports.dataset_detail(
        Pull.current(Catalog(spark, data_dir), as_of).ledger(texts=True)
    )
    return _round_trip_sheet("datasets", display.cast_to_strings(detail), output_dir)
