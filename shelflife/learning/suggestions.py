"""Suggestions for missing metadata that would otherwise exclude a dataset from the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import total
from shelflife.functions.text import tokenize_title
from shelflife.learning.naive_bayes import predict_class
from shelflife.operators.uploads import build_upload_calendars
from shelflife.policy import NO_AGENCY
from shelflife.sources.scratch import materialize_observing

FREQUENCY_CLASSES = ("Daily", "Weekly", "Monthly", "Quarterly", "Annually")

# An agency needs at least 1 / MAX_AGENCY_CLASSES of the titled datasets to be suggested, which caps the class count.
MAX_AGENCY_CLASSES = 200


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    return F.floor(F.log2(value) * buckets_per_doubling).cast("string")


def suggest_frequency(datasets: DataFrame, uploads: DataFrame) -> DataFrame:
    """Suggest one of `FREQUENCY_CLASSES` for datasets with uploads whose frequency is missing or in that set.

    Upload cadence is the bucketed number of upload days plus the bucketed median gap. The two are strongly
    correlated, so they are combined into one token to keep naive Bayes from double-counting the evidence.
    """
    frequency = F.col("frequency")
    cadence = F.concat_ws(
        "/",
        _log_bucket(F.col("n_upload_days"), 2),
        _log_bucket(F.col("median_gap_days"), 1),
    )
    examples = (
        datasets.filter(frequency.isNull() | frequency.isin("", *FREQUENCY_CLASSES))
        .join(build_upload_calendars(uploads), "uid")
        .select(
            "uid",
            F.nullif(frequency, F.lit("")).alias("label"),
            "n_upload_days",
            F.array(cadence).alias("tokens"),
        )
    )
    return predict_class(examples, FREQUENCY_CLASSES, select_tokens=False).select(
        "uid",
        F.col("label").alias("stated"),
        "n_upload_days",
        "suggested",
        "confidence",
    )


def suggest_agency(datasets: DataFrame) -> DataFrame:
    """Suggest an agency from title tokens for datasets that belong to a large agency or have none."""
    agency = F.col("agency")
    titled_datasets = datasets.filter(F.col("name") != "")
    agency_counts, metrics = materialize_observing(
        titled_datasets.groupBy(agency).count(), n_titled=total("count")
    )
    large_agencies = agency_counts.filter(
        (F.col("count") * MAX_AGENCY_CLASSES >= metrics["n_titled"])
        & (agency != NO_AGENCY)
    )
    classes = sorted(row.agency for row in large_agencies.collect())
    # Uppercasing first also case-folds letters such as "ß", which have no single-character uppercase mapping.
    tokens = tokenize_title(F.upper("name"))
    examples = titled_datasets.filter(agency.isin(*classes, NO_AGENCY)).select(
        "uid",
        agency,
        F.nullif(agency, F.lit(NO_AGENCY)).alias("label"),
        tokens.alias("tokens"),
    )
    return predict_class(examples, classes, select_tokens=True).select(
        "uid", "agency", "suggested", "confidence"
    )
