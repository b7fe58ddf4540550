"""Profile the input data to detect drift from what the reports expect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelflife.functions.text import is_blank, strip_white_space
from shelflife.operators.freshness import get_age_limits
from shelflife.policy import PRODUCTION, WHOLE_CATALOG, Policy
from shelflife.scaling.joins import union_all
from shelflife.scaling.ordering import with_preceding_aggregates

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8% and use at most 16 KB.
SKETCH_BITS = 14


def value_profiles(
    inventory: DataFrame, counted_assets: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Count occurrences of each asset type, update frequency and release status, numbered in label order.

    Labels are free text with unbounded cardinality, so the row numbering is distributed.
    """
    sources_by_field = {
        "type": inventory,
        "frequency": counted_assets,
        "release_status": tracker,
    }
    labels = union_all(
        *(
            df.select(F.lit(name).alias("field"), F.col(name).alias("label"))
            for name, df in sources_by_field.items()
        )
    )
    numbered = with_preceding_aggregates(
        labels.groupBy("field", "label").agg(F.count("*").alias("n_rows")),
        by=["field"],
        order=[F.asc_nulls_last("label")],
        n_before=(F.sum, F.lit(1)),
    )
    sort_no = F.coalesce("n_before", F.lit(0)) + 1
    return numbered.select(
        "field", sort_no.cast("int").alias("sort_no"), "label", "n_rows"
    )


def unrecognized_frequencies(
    counted_assets: DataFrame, rules: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return frequencies that have no age limit, with any rule label that matches after trimming and lowercasing."""
    known_frequencies = get_age_limits(rules, policy).select("frequency")
    normalized_frequency = F.lower(strip_white_space(F.col("frequency"))).alias(
        "loose_form"
    )
    suggested_labels = known_frequencies.groupBy(normalized_frequency).agg(
        F.min("frequency").alias("near_label")
    )
    return (
        counted_assets.groupBy("frequency")
        .agg(
            F.count("*").alias("n_assets"),
            F.count_distinct("agency").alias("n_agencies"),
        )
        .join(known_frequencies, "frequency", "left_anti")
        .select("*", normalized_frequency)
        .join(suggested_labels, "loose_form", "left")
        .drop("loose_form")
    )


def compute_metadata_completeness(counted_assets: DataFrame, as_of: date) -> DataFrame:
    """Count each agency's datasets with a missing or invalid value, for each field the reports depend on."""
    validity_checks = {
        "name": ~is_blank(F.col("name")),
        "url": ~is_blank(F.col("url")),
        "made_public": F.col("made_public") <= as_of,
        "last_updated": F.col("last_updated") <= as_of,
        "automation": F.col("automation").isin("Yes", "No"),
        "frequency": ~is_blank(F.col("frequency")),
        "row_count": F.col("row_count") >= 0,
    }
    counts = counted_assets.groupBy("agency").agg(
        F.count("*").alias("n_datasets"),
        *(F.count_if(check).alias(name) for name, check in validity_checks.items()),
    )
    return counts.unpivot(
        ["agency", "n_datasets"], list(validity_checks), "field", "n_usable"
    ).select(
        "agency",
        "field",
        "n_datasets",
        (F.col("n_datasets") - F.col("n_usable")).alias("n_unusable"),
        F.try_divide("n_usable", "n_datasets").alias("usable_ratio"),
    )


def compute_size_and_age_quantiles(counted_assets: DataFrame, as_of: date) -> DataFrame:
    """Compute approximate `QUANTILES` of dataset size and age, per agency and overall, using mergeable sketches."""
    values = (
        counted_assets.withColumn(
            "age_days", F.datediff(F.lit(as_of), "last_updated").cast("long")
        )
        .unpivot("agency", ["row_count", "age_days"], "measure", "value")
        .filter(F.isnotnull("value"))
    )
    quantiles = values.groupingSets(
        [["measure", "agency"], ["measure"]], "measure", "agency"
    ).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return quantiles.select(
        F.when(F.isnull("agency"), WHOLE_CATALOG).otherwise("Agency").alias("scope"),
        F.coalesce("agency", F.lit("")).alias("agency"),
        "measure",
        "n_values",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute exact null and empty counts and approximate distinct counts for all other columns, grouped on `by`.

    All columns are profiled in a single scan, and only fixed-size sketches are shuffled.
    """

    def profile_column(name: str) -> Column:
        value = F.col(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        # Hash the values first, because the HLL sketch rejects booleans and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value == "" if is_string else F.lit(False)).alias("n_empty"),
            F.hll_sketch_estimate(sketch).alias("est_distinct"),
        )

    profiles = F.array(*(profile_column(name) for name in df.columns if name != by))
    return (
        df.groupBy(by).agg(profiles.alias("profiles")).select(by, F.inline("profiles"))
    )
