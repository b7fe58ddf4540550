"""Lineage queries that traverse parent links to any depth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife import Catalog
from shelflife.operators import lineage
from shelflife.operators.assets import classify_assets
from shelflife.operators.freshness import assess_assets
from shelflife.operators.impact import measure_impact
from shelflife.plans import REPORT_DAY


def lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's root and depth, and whether its lineage is complete, broken or cyclic."""
    return lineage.trace_roots(Catalog(spark, data_dir).inventory)


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream assets, datasets and agencies that a change to each asset would affect."""
    return measure_impact(classify_assets(Catalog(spark, data_dir).inventory))


def stale_upstream(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return assets that depend directly or transitively on a stale dataset, with the nearest stale ancestor."""
    catalog = Catalog(spark, data_dir)
    return lineage.find_stale_upstream(
        assess_assets(catalog.inventory, catalog.rules, as_of)
    )


def inherited_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each asset without an agency, return the agency of its nearest ancestor that has one."""
    return lineage.inherit_agencies(Catalog(spark, data_dir).inventory)
