"""Deterministic partitioning of training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 500_000


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Hash-partition and sort up to `n_rows` rows by a unique key, independent of session config and input layout."""
    n_partitions = max(MIN_PARTITIONS, n_rows // ROWS_PER_PARTITION + 1)
    return df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
