"""Parse raw export records and API pages into typed rows. Invalid records never raise exceptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.functions.csv_text import parse_csv_record
from shelflife.functions.json_text import (
    parse_json_map,
    parse_json_record,
    parse_json_records,
)
from shelflife.functions.measures import sum_columns
from shelflife.scaling.joins import first_row_per_key, lookup_join, union_all
from shelflife.sources.schemas import INVENTORY_COLUMNS, TRACKER_COLUMNS
from shelflife.sources.scratch import materialize, materialize_observing

HTTP_OK = 200

# Validation regex and target type for each non-string inventory column.
_TYPED_COLUMNS = {
    "row_count": (r"\A-?\d+\z", "long"),
    "derived_view": (r"(?i)\A(?:true|false)\z", "boolean"),
}


def _cast_record(record: Column) -> Column:
    """Cast a struct of strings to the inventory column types and add a rejection `reason`, null if valid."""
    values = {name: record[name] for name in INVENTORY_COLUMNS}
    reason = F.when(record.isNull(), "malformed").when(
        F.coalesce(record["uid"], F.lit("")) == "", "no_uid"
    )
    for name, (pattern, data_type) in _TYPED_COLUMNS.items():
        values[name] = F.when(
            record[name].rlike(pattern), record[name].try_cast(data_type)
        )
        reason = reason.when(
            record[name].isNotNull() & values[name].isNull(), "bad_value"
        )
    return F.struct(
        *(value.alias(name) for name, value in values.items()), reason.alias("reason")
    )


def parse_records(export: DataFrame) -> DataFrame:
    """Parse each raw inventory record once, skipping CSV headers.

    `reason` is null for accepted records, and otherwise "unknown_format", "malformed", "no_uid" or
    "bad_value". The raw `body` is retained only for rejected records.
    """
    body = F.col("body")
    file_format = F.col("file_format")
    is_header = (file_format == "csv") & body.eqNullSafe(",".join(INVENTORY_COLUMNS))
    record = F.when(
        file_format == "json",
        bind_once(parse_json_record(body, INVENTORY_COLUMNS), _cast_record),
    ).when(
        file_format == "csv",
        bind_once(parse_csv_record(body, INVENTORY_COLUMNS), _cast_record),
    )
    reason = F.when(F.isnull("record"), "unknown_format").otherwise(
        F.col("record.reason")
    )
    return (
        export.filter(~is_header)
        .withColumn("record", evaluate_once(record))
        .select(
            "record_id",
            "file_name",
            "file_format",
            *(f"record.{name}" for name in INVENTORY_COLUMNS),
            reason.alias("reason"),
            F.when(reason.isNotNull(), body).alias("body"),
        )
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_records` with their lineage columns. Duplicate uids are retained."""
    return records.filter(F.isnull("reason")).select(
        "record_id", "file_name", *INVENTORY_COLUMNS
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_records`, with the raw body for repair and replay."""
    return records.filter(F.isnotnull("reason")).select(
        "record_id", "file_name", "reason", "body", "file_format"
    )


def repair_rejected_records(quarantine: DataFrame, inventory: DataFrame) -> DataFrame:
    """Repair recoverable rows from `rejected_records` and return them with the `accepted_records` schema.

    Unparseable numbers and booleans become null. A missing uid is filled in from the inventory if exactly one entry
    has the same URL. Records that cannot be parsed or still have no uid are dropped.
    """
    parseable = quarantine.filter(F.col("reason").isin("no_uid", "bad_value"))
    records = materialize(
        parse_records(parseable).select("record_id", "file_name", *INVENTORY_COLUMNS)
    )
    uid_by_url = inventory.groupBy("url").agg(
        F.count("*").alias("n"), F.min("uid").alias("only_uid")
    )
    joined = lookup_join(
        records,
        uid_by_url.filter("n = 1 AND url != ''").drop("n"),
        on=["url"],
        spread_by=["record_id"],
    )
    repaired = joined.withColumn(
        "uid", F.coalesce(F.nullif("uid", F.lit("")), "only_uid")
    )
    return repaired.filter(F.isnotnull("uid")).select(*records.columns)


def get_latest_records(accepted: DataFrame) -> DataFrame:
    """Build an inventory from accepted records, keeping the last ingested record for each uid."""
    return first_row_per_key(accepted, ["uid"], [F.desc("record_id")]).select(
        *INVENTORY_COLUMNS
    )


def detect_schema_drift(export: DataFrame) -> DataFrame:
    """Count the JSON records and files that contain each observed top-level key and each expected column."""
    keys = F.array_distinct(F.map_keys(parse_json_map(F.col("body"))))
    # Each record also emits a null sentinel key, which gives the total record count without parsing twice.
    json_records = export.filter(F.col("file_format") == "json").withColumn(
        "keys", evaluate_once(keys)
    )
    per_file_counts = (
        json_records.withColumn(
            "field", F.explode(F.array_append("keys", F.lit(None).cast("string")))
        )
        .groupBy("field", "file_name")
        .agg(
            F.count("*").alias("n_present"), F.min("record_id").alias("first_record_id")
        )
    )
    expected_fields = export.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(INVENTORY_COLUMNS))).alias("field")
    )
    field_stats, metrics = materialize_observing(
        union_all(per_file_counts, expected_fields)
        .groupBy("field")
        .agg(
            *sum_columns("n_present"),
            F.count("file_name").alias("n_files"),
            F.min("first_record_id").alias("first_record_id"),
        ),
        n_records=F.max("n_present"),
    )
    return field_stats.filter(F.isnotnull("field")).select(
        "field",
        F.col("field").isin(*INVENTORY_COLUMNS).alias("expected"),
        "n_present",
        (metrics["n_records"] - F.col("n_present")).alias("n_absent"),
        "n_files",
        "first_record_id",
    )


def select_best_fetches(pages: DataFrame) -> DataFrame:
    """Return each page's latest valid response with parsed `entries`, or else its latest attempt with null `entries`."""
    entries = F.when(
        F.col("http_status") == HTTP_OK,
        parse_json_records(F.col("body"), TRACKER_COLUMNS),
    )
    fetches = pages.select(
        "page_no",
        "fetch_id",
        "fetched_at",
        "http_status",
        evaluate_once(entries).alias("entries"),
    )
    return first_row_per_key(
        fetches, ["page_no"], [F.isnull("entries"), F.desc("fetch_id")]
    )


def extract_tracker_entries(fetches: DataFrame) -> DataFrame:
    """Explode the output of `select_best_fetches` into tracker rows with their page number and 1-based position."""
    entries = fetches.select("page_no", F.posexplode("entries").alias("place", "entry"))
    return entries.select(
        "page_no",
        (F.col("place") + 1).alias("entry_no"),
        *(f"entry.{name}" for name in TRACKER_COLUMNS),
    )


def missing_pages(fetches: DataFrame) -> DataFrame:
    """Return the pages from `select_best_fetches` that need a retry, with the status of their latest attempt."""
    return fetches.filter(F.isnull("entries")).drop("entries")
