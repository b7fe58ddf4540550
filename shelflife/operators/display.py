"""Format reports as text sheets with fixed headers and placeholders for null ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import format_ratio
from shelflife.operators.reports import aggregate_overall_metrics

# Placeholders for null ratios in the agency sheet.
NO_MEASURABLE_DATASETS = "No automated datasets"
NO_DUE_RELEASES = "No datasets in the tracker"

# Ordered column-to-header mapping for each sheet. The display layer binds to these exact headers, so they
# must not change, including the double space in one of them.
SHEET_HEADERS = {
    "citywide": {
        "scope": "Scope",
        "total_rows": "Number of rows",
        "n_datasets": "Number of datasets",
        "fresh_text": "Percent of datasets updated on time",
        "on_time_text": "Percent of planned releases released on time within last 12 months",
        "n_overdue": "Number of overdue for release datasets",
    },
    "agency": {
        "agency": "Agency",
        "n_datasets": "Number of datasets",
        "total_rows": "Number of rows",
        "fresh_text": "Percent of datasets updated on time",
        "on_time_text": "Percent of planned releases released on time within last 12 months",
        "n_overdue": "Number of overdue for release datasets",
    },
    "datasets": {
        "agency": "Agency",
        "dataset_name": "Dataset name",
        "url": "URL",
        "asset_type": "Asset type",
        "made_public": "Date made public",
        "last_updated": "Last updated on",
        "automation": "Automation",
        "frequency": "Update frequency",
        "updated_on_time": "Updated on time",
        "plan_date": "Latest Open Data Plan release date",
        "release_date": "Open Data Plan release date",
        "released_on_time": "Planned releases released on  time within last 12mo?",
        "row_count": "Number of rows",
        "release_status": "Open Data Plan release status",
        "description": "Description",
    },
    "datasets_not_released": {
        "agency": "Agency",
        "dataset_name": "Dataset name",
        "description": "Description",
        "plan_date": "Latest Open Data Plan release date",
    },
    "dates": {"source": "Source", "updated_on": "Updated on"},
}


def _with_formatted_ratios(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "fresh_text": format_ratio("n_fresh", "n_measurable"),
            "on_time_text": format_ratio("n_on_time", "n_due"),
        }
    )


def build_scorecard_sheet(metrics: DataFrame) -> DataFrame:
    """Build the agency scorecard with formatted ratios. Ratios range from 0 to 1, despite the "Percent" headers."""
    scorecard = _with_formatted_ratios(metrics.filter(F.isnotnull("agency"))).select(
        *SHEET_HEADERS["agency"]
    )
    return scorecard.fillna(
        {"fresh_text": NO_MEASURABLE_DATASETS, "on_time_text": NO_DUE_RELEASES}
    )


def build_summary_sheet(metrics: DataFrame) -> DataFrame:
    """Build the citywide summary row with formatted ratios. Null ratios appear as empty cells."""
    return _with_formatted_ratios(aggregate_overall_metrics(metrics)).select(
        *SHEET_HEADERS["citywide"]
    )


def cast_to_strings(report: DataFrame) -> DataFrame:
    """Cast all columns to strings, with dates as yyyy-MM-dd and counts as plain integers. Nulls are preserved."""
    return report.select(*(F.col(name).cast("string") for name in report.columns))


def apply_display_headers(df: DataFrame, sheet: str) -> DataFrame:
    """Select a sheet's columns and rename them to their display headers."""
    return df.select(
        *(F.col(name).alias(header) for name, header in SHEET_HEADERS[sheet].items())
    )


def restore_column_names(df: DataFrame, sheet: str) -> DataFrame:
    """Rename display headers back to column names, reversing `apply_display_headers`."""
    return df.withColumnsRenamed(
        {header: name for name, header in SHEET_HEADERS[sheet].items()}
    )
