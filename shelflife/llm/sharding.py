"""Partition documents into size-limited shards using extendible hashing.

A document's *address* is the 64-bit hash of its id. A shard holds the addresses that start with its *prefix*,
and the *directory* lists the prefixes. A bucket is split on its next bit only if it exceeds the byte limit, so
other shards keep their names and documents as the corpus grows. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.corpus import deduplicate_by_id, unused_column_name, text_or_empty
from shelflife.scaling.joins import lookup_join, union_all
from shelflife.sources.scratch import materialize, materialize_observing

MAX_SHARD_BYTES = 16 << 20

_ADDRESS_BITS = 64


def address(doc_id: Column) -> Column:
    """Return the 64-bit hash of an id as a zero-padded bit string."""
    return F.lpad(F.bin(F.xxhash64(doc_id.cast("long"))), _ADDRESS_BITS, "0")


def _split_buckets(
    doc_sizes: DataFrame, first_depth: int, last_depth: int, max_bytes: int
) -> DataFrame:
    """Map each `slot` (a prefix of `last_depth` bits) to the `bucket` with the shortest prefix that needs no split.

    `bucket` is null if the slot itself is too large. Documents are aggregated once by slot, then rolled up by depth.
    """
    slots = doc_sizes.groupBy(F.substring("address", 1, last_depth).alias("slot")).agg(
        F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    )
    depths = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(first_depth), F.lit(last_depth)))
    )
    buckets = depths.withColumn("prefix", F.left("slot", "depth")).withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("prefix"))
            for name in ("n_docs", "n_bytes")
        }
    )
    is_final = (
        (F.col("n_bytes") <= max_bytes)
        | (F.col("n_docs") == 1)
        | (F.col("depth") == _ADDRESS_BITS)
    )
    shallowest_bucket = F.min(
        F.when(is_final, F.struct("depth", "prefix", "n_docs", "n_bytes"))
    )
    return buckets.groupBy("slot").agg(shallowest_bucket.alias("bucket"))


def build_shard_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, bits_per_pass: int = 10
) -> DataFrame:
    """Build the shard directory by splitting buckets until each holds at most `max_bytes` of UTF-8 text.

    A document over the limit cannot be split and gets its own shard, flagged `oversized`. Null text counts as
    zero bytes. Empty buckets are omitted. Rows with a null id are dropped, rows with the same id count as
    one document, and other columns are ignored.

    Args:
        bits_per_pass: Number of split levels resolved per pass over the document sizes. Does not affect the result.

    Returns:
        One row per shard: its name `shard`, its `prefix` of `depth` bits, `n_docs`, `n_bytes` and `oversized`.
    """
    if max_bytes < 1 or bits_per_pass < 1:
        raise ValueError("max_bytes and bits_per_pass must be positive")
    size_cols = (
        address(F.col("doc_id")).alias("address"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
    )
    pending = materialize(
        deduplicate_by_id(docs.select("doc_id", "text")).select(*size_cols)
    )
    final_buckets, first_depth = [], 0
    while True:
        last_depth = min(first_depth + bits_per_pass - 1, _ADDRESS_BITS)
        slots, metrics = materialize_observing(
            _split_buckets(pending, first_depth, last_depth, max_bytes),
            n_open=F.count_if(F.isnull("bucket")),
        )
        final_buckets.append(slots.filter(F.isnotnull("bucket")).select("bucket.*"))
        if not metrics["n_open"]:
            break
        matches_slot = F.substring("address", 1, last_depth) == F.col("slot")
        pending = materialize(
            pending.join(slots.filter(F.isnull("bucket")), matches_slot, "left_semi")
        )
        first_depth = last_depth + 1

    shard = F.concat(F.lit("s"), "prefix").alias("shard")
    oversized = (F.col("n_bytes") > max_bytes).alias("oversized")
    return materialize(
        union_all(*final_buckets)
        .distinct()
        .select(shard, "prefix", "depth", "n_docs", "n_bytes", oversized)
    )


def with_shard(
    df: DataFrame, directory: DataFrame, together: bool = False
) -> DataFrame:
    """Add or replace `shard` by looking up `doc_id` in the directory; null if the id is null or no shard matches.

    Args:
        together: Also colocate each shard's rows in one partition, reusing the shuffle of the join, which supports
            a directory of any size. Intended for rows with unique ids, which hash evenly.
    """
    # Addresses are uniformly distributed, so only a few shards share a prefix at the minimum depth.
    min_depth = directory.agg(F.min("depth")).first()[0] or 0
    slot_col = unused_column_name(df, "slot")
    entries_col = unused_column_name(df, "entries")
    slots = directory.groupBy(F.substring("prefix", 1, min_depth).alias(slot_col)).agg(
        F.collect_list(F.struct("prefix", "shard")).alias(entries_col)
    )
    doc_address = F.when(F.isnotnull("doc_id"), address(F.col("doc_id")))
    keyed = df.withColumn(slot_col, F.substring(doc_address, 1, min_depth))
    if together:
        joined = keyed.repartition(slot_col).join(
            slots.hint("shuffle_hash"), slot_col, "left"
        )
    else:
        joined = lookup_join(keyed, slots, [slot_col], ["doc_id"])
    matching_entry = F.get(
        F.filter(entries_col, lambda entry: doc_address.startswith(entry["prefix"])), 0
    )
    return joined.withColumn("shard", matching_entry["shard"]).drop(
        slot_col, entries_col
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under `<output_dir>/shards`, then write `<output_dir>/directory`.

    Returns:
        The documents with their `shard`, and the directory from `build_shard_directory`, both read back from storage.
    """
    directory = build_shard_directory(docs, max_bytes)
    sharded = with_shard(deduplicate_by_id(docs), directory, together=True)
    sharded.sortWithinPartitions("shard", "doc_id").write.parquet(
        f"{output_dir}/shards", partitionBy="shard"
    )
    directory.write.parquet(f"{output_dir}/directory")
    spark = docs.sparkSession
    return (
        spark.read.schema(sharded.schema).parquet(f"{output_dir}/shards"),
        spark.read.schema(directory.schema).parquet(f"{output_dir}/directory"),
    )
