"""Queries on dataset counts and sizes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import Catalog
from shelflife.operators import assets, profiling, quantity
from shelflife.plans import REPORT_DAY


def counted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned assets that count as datasets: eligible types, excluding children of published parents."""
    datasets = assets.get_counted_assets(Catalog(spark, data_dir).inventory)
    return datasets.drop(
        "listed_agency", "derived_view", "parent_uid", "is_candidate", "is_counted"
    )


def agency_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's dataset and row counts, with a breakdown of its excluded assets."""
    return quantity.count_assets_by_agency(
        assets.classify_assets(Catalog(spark, data_dir).inventory)
    )


def published_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published parents with the count and size of their excluded children (views and their siblings)."""
    return quantity.summarize_published_parents(
        assets.classify_assets(Catalog(spark, data_dir).inventory)
    )


def catalog_growth(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute new and cumulative dataset and row counts per agency and publication month."""
    return quantity.compute_monthly_growth(counted_assets(spark, data_dir), as_of)


def dominant_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of datasets that accounts for 90% of all rows, largest first."""
    return quantity.find_dominant_datasets(counted_assets(spark, data_dir))


def approx_size_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute approximate quantiles of dataset size and age, per agency and overall."""
    return profiling.compute_size_and_age_quantiles(
        counted_assets(spark, data_dir), as_of
    )
