"""Named queries for the text operators. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
    token_files,
)
from shelflife.llm.corpus import read_corpus_table, text_or_empty
from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import new_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 85% Jaccard similarity on five-word shingles."""
    return near_duplicates.group_near_duplicates(
        _read_documents(spark, data_dir), percent=85
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-limited shards and read back each document's shard assignment."""
    stored_docs, directory = sharding.write_shards(
        _read_documents(spark, data_dir), output_dir or new_folder(spark)
    )
    assignments = stored_docs.select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "shard"
    )
    shards = directory.select(
        "shard", "depth", F.col("n_bytes").alias("shard_bytes"), "oversized"
    )
    joined = lookup_join(assignments, shards, on=["shard"], spread_by=["doc_id"])
    return joined.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "oversized"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mix balanced by source, language and topic."""
    sampling_df = mixing.with_sampling(_read_documents(spark, data_dir))
    return sampling_df.select(
        "doc_id", *mixing.DIMENSIONS, "n_tokens", "probability", "sampled"
    )


def token_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC files and build a per-document manifest from them."""
    output_path = output_dir or new_folder(spark)
    token_files.write_token_files(_read_documents(spark, data_dir), output_path)
    return token_files.build_token_manifest(spark, output_path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and pass/fail flag."""
    reject_count_cols = (f"n_{reason}_lines" for reason in quality.LINE_REJECT_REASONS)
    quality_df = quality.with_quality(_read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *quality.METRICS,
        "base_failed",
        "kept",
        *reject_count_cols,
        "lost_share",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the rest."""
    return repeats.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, and which benchmark items it matches."""
    return decontamination.summarize_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
