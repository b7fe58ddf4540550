"""Store token IDs in ORC files that support parallel scans by stripe and point lookups by document.

Each row contains `doc_id`, `n_tokens` and `ids`. Rows are sorted by `doc_id` across files, in file name order. ORC
run-length encodes the integers and stores min/max `doc_id` statistics for each stripe and row group, along with Bloom
filters. Readers can therefore split the files by stripe and skip data through predicate pushdown.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.batches import slice_batches
from shelflife.llm.corpus import select_document_texts
from shelflife.llm.encoding import TextEncoder
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SCHEMA = "doc_id long, n_tokens long, ids array<int>"

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class OrcLayout:
    """Physical layout settings for the ORC files. They do not affect the stored data.

    Attributes:
        text_bytes_per_file: Approximate size of the text that each task encodes into one file.
        rows_per_index_entry: Row index stride, the smallest unit of documents that a lookup reads.
    """

    text_bytes_per_file: int = 128 << 20
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positive_rate: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positive_rate,
        }


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document in full, append `eos_id`, and write the token IDs to a new directory, sorted by `doc_id`.

    Null or empty text is stored as just the EOS token. Rows with a null `doc_id` are dropped, the rest are
    deduplicated by `doc_id`, and extra columns are ignored. Empty input produces a directory with no rows.

    Args:
        tokenizer_file: Local path to a `tokenizers` JSON file, whose contents are shipped to the executors. Defaults
            to `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = path.read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json, eos_id)
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            n_tokens = ids.value_lengths().cast("int64")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    texts = select_document_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    # Round up to full task waves to avoid idle cores, but cap at about one file per batch to avoid small files.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_bytes / layout.text_bytes_per_file / n_cores)
    n_files = min(
        n_waves * n_cores,
        math.ceil(n_bytes / min(_BATCH_BYTES, layout.text_bytes_per_file)),
    )
    sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encoded = sorted_texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode_batches, SCHEMA
    )
    encoded.write.options(**layout.options()).orc(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the tokenized documents. Filters on `doc_id` are pushed down to the ORC indexes and Bloom filters.

    Files are split on stripe boundaries into partitions sized by `spark.sql.files.maxPartitionBytes`.
    """
    return spark.read.schema(SCHEMA).orc(input_dir)


def with_stream_offsets(docs: DataFrame) -> DataFrame:
    """Add `start`, the total token count of all preceding documents. This shuffles the rows, so drop `ids` first."""
    with_offsets = with_preceding_aggregates(
        docs, [], ["doc_id"], start=(F.sum, F.col("n_tokens"))
    )
    return with_offsets.withColumn("start", F.zeroifnull("start"))


def build_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan all token IDs and build a manifest that lets a data loader locate and verify each document.

    Returns:
        `doc_id`, `start`, `n_tokens`, and `ids_crc32`, the CRC-32 of the token IDs as little-endian uint32 values.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            n_tokens = batch["ids"].value_lengths().cast("int64")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "ids_crc32": pa.array(checksums, pa.int64()),
                }
            )

    tokens = read_token_files(spark, input_dir).select("doc_id", "ids")
    doc_metadata = materialize(
        tokens.mapInArrow(
            compute_checksums, "doc_id long, n_tokens long, ids_crc32 long"
        )
    )
    return with_stream_offsets(doc_metadata).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
