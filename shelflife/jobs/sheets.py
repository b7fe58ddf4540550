"""Export reports as CSV sheets for the display layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelflife.jobs.publish import build_listing_tables, validate_assets
from shelflife.operators import display
from shelflife.operators.reports import aggregate_agency_metrics
from shelflife.pull import Pull
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.scratch import materialize, scratch_space


def write_sheets(sheets: Mapping[str, DataFrame], output: OutputFolder) -> Edition:
    """Overwrite the given sheets as CSV files with display headers. Each task writes its own file."""
    with output.next_edition() as draft:
        draft.replace_all(
            {
                name: display.apply_display_headers(df, name)
                for name, df in sheets.items()
            },
            "csv",
        )
    return draft


def read_sheet(edition: Edition, name: str) -> DataFrame:
    """Read a sheet with its declared schema and restore the report's column names."""
    return display.restore_column_names(edition.read(name), name)


def export_sheets(pull: Pull, output: OutputFolder) -> Edition:
    """Validate a pull and overwrite all five sheets in one edition.

    Raises:
        PullRefused: The pull has a blocking date error. Nothing is written.
    """
    with scratch_space(output.spark):
        assets = validate_assets(pull)
        ledger = materialize(pull.ledger(texts=True, assets=assets))
        metrics = materialize(aggregate_agency_metrics(ledger))
        sheets = {
            name: display.cast_to_strings(df)
            for name, df in build_listing_tables(pull, assets, ledger).items()
        }
        sheets.update(
            citywide=display.build_summary_sheet(metrics),
            agency=display.build_scorecard_sheet(metrics),
        )
        return write_sheets(sheets, output)
