"""Join, top-N and deduplication helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Use several salts per shuffle partition so that hash partitioning distributes rows evenly.
SALTS_PER_PARTITION = 8


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check if the optimizer's size estimate is within `max_bytes` (default: the auto-broadcast threshold)."""
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a salted "left" or "inner" shuffle join that handles skewed or null join keys in `rows`.

    The salt is a hash of the `spread_by` columns, which should vary within a join key. Each lookup row is
    replicated only for the salts that occur with its key, so a hot key is spread across the cluster while a
    rare key needs a single copy. Rows with a null key skip the shuffle. `rows` is read more than once.
    """
    n_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    has_key = reduce(and_, map(F.isnotnull, on))
    existing_columns = {name.lower() for name in [*rows.columns, *lookup_df.columns]}
    salt_column = next(
        name for name in map("_salt_{}".format, count()) if name not in existing_columns
    )
    salted_df = rows.filter(has_key).withColumn(
        salt_column, F.pmod(F.xxhash64(*spread_by), F.lit(n_salts))
    )
    replicated_df = (
        salted_df.select(*on, salt_column).distinct().join(lookup_df, list(on))
    )
    joined_df = salted_df.join(replicated_df, [*on, salt_column], how).drop(salt_column)
    return union_all(joined_df, rows.filter(~has_key)) if how == "left" else joined_df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key. Broadcast it if it fits, else use `salted_join`."""
    if fits_broadcast(lookup_df, max_broadcast_bytes):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, spread_by, how)


def top_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    limit: int,
    number_as: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in the `number_as` column.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most `limit` rows
    per task.
    """
    ranked_df = rows.withColumn(
        number_as, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(F.col(number_as) <= limit)


def first_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `order`."""
    return top_rows(rows, key, order, 1, "_place").drop("_place")


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    With mostly unique keys this outperforms `distinct` and `dropDuplicates`, and still allows column pruning.
    """
    return first_row_per_key(rows, key, [F.asc(key[0])])
