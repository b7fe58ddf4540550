"""Streaming ingestion of raw inventory records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.functions.measures import total
from shelflife.operators.exports import (
    accepted_records,
    parse_records,
    rejected_records,
)
from shelflife.scaling.joins import union_all
from shelflife.session import run_concurrently
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Draft, Edition, OutputFolder
from shelflife.streaming.runner import start_editions

_TABLE_BUILDERS = {
    "inventory_records": accepted_records,
    "quarantine": rejected_records,
}


def start_export_ingest(
    catalog: Catalog, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Append each record to `inventory_records` or `quarantine`. Each batch commits to both tables atomically."""
    export_stream = catalog.stream("inventory_export")
    with output.next_edition() as initial_draft:
        parsed_df = parse_records(export_stream)
        for name, build in _TABLE_BUILDERS.items():
            initial_draft.declare(name, build(parsed_df).schema)

    def append_batch(batch_df: DataFrame, draft: Draft) -> None:
        run_concurrently(
            output.spark,
            (
                partial(draft.append, name, build(batch_df))
                for name, build in _TABLE_BUILDERS.items()
            ),
        )

    return start_editions(
        catalog, export_stream, output, append_batch, every, prepare=parse_records
    )


def read_load_summary(edition: Edition) -> DataFrame:
    """Summarize the accepted and quarantined records for each source file."""
    records_df = union_all(
        edition.read("inventory_records"), edition.read("quarantine")
    )
    return records_df.groupBy("file_name").agg(
        F.count_if(F.isnull("reason")).alias("n_accepted"),
        total("row_count").alias("total_rows"),
        F.count("reason").alias("n_rejected"),
        F.count_if(F.col("reason") == "malformed").alias("n_malformed"),
    )
