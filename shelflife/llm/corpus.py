"""Shared helpers for text operators: reading tables, deduplicating by id and splitting text into words."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.scaling.joins import top_rows

WHITESPACE = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<name>.parquet` under `base_path`."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITESPACE}]+"), "")


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}_{suffix}" for suffix in count())
        if name not in existing_names
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and return one row per id.

    Among duplicates, keep the row with the smallest `content` (nulls last), using the other columns to break ties.
    Uniqueness is checked first to avoid shuffling the full table when there are no duplicates.
    """
    valid_df = df.filter(F.col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    rank_col = unused_column_name(df, "place")
    return top_rows(
        valid_df,
        [id_column],
        [F.asc_nulls_last(content), F.to_json(F.struct("*"))],
        1,
        rank_col,
    ).drop(rank_col)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with only `doc_id` and `text`, both non-null."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).withColumn("text", text_or_empty())
