"""Exact substring deduplication: use suffix arrays to remove every passage that is repeated in a corpus.

1. Split texts into segments so that identical windows fall in segments with the same anchor (see `anchors`).
2. Partition the segments by anchor into shards of bounded size. Each shard's suffix array and longest common
   prefix (LCP) array identify the duplicate windows within it.
3. Salt hot anchors across several shards. Each of those shards emits its distinct windows for the anchor as a
   sorted run, and the runs are merged using binary search to find cross-shard duplicates.

Partitioning by content means that a shard is merged only with shards that could contain the same windows.
Hashes are used only for partitioning; equality is always checked on the actual bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.anchors import MAX_LENGTH, MIN_LENGTH, find_candidate_segments
from shelflife.llm.batches import get_byte_buffers, slice_batches, run_start_mask
from shelflife.llm.corpus import select_document_texts
from shelflife.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_matches,
    encode_shard_symbols,
    build_suffix_array,
)

_SPAN_SCHEMA = "doc_id long, start int, end int"
_BATCH_BYTES = 4 << 20

# Each shard result row is either a duplicate span or a sorted `run` of windows for one `part` of an anchor's merge.
_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, part long, run binary"
_RESULT_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "start": pa.int32(),
    "end": pa.int32(),
    "anchor": pa.int64(),
    "part": pa.int64(),
    "run": pa.binary(),
}


def _build_result_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    """Build a result batch from the given columns, filling the remaining columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {
            name: (
                pa.array(columns[name], arrow_type)
                if name in columns
                else pa.nulls(n_rows, arrow_type)
            )
            for name, arrow_type in _RESULT_ARROW_TYPES.items()
        }
    )


def _run_record_dtype(length: int) -> np.dtype:
    return np.dtype([("window", f"S{length}"), ("doc_id", "<i8"), ("start", "<i4")])


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into shards, ending each at the first slice boundary at or past `shard_bytes`."""
    remainder = []
    for batch in filter(len, batches):
        segments = pa.concat_batches([*remainder, batch])
        slice_starts = np.flatnonzero(
            run_start_mask(segments["anchor"].to_numpy(), segments["slice"].to_numpy())
        )
        byte_offsets = get_byte_buffers(segments["data"])[1][slice_starts]
        start = 0
        while (
            end := np.searchsorted(byte_offsets, byte_offsets[start] + shard_bytes)
        ) < len(slice_starts):
            yield segments[slice_starts[start] : slice_starts[end]]
            start = end
        remainder = [segments[slice_starts[start] :]]
    yield from remainder


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a shard, then its sorted runs for the cross-shard merge."""
    data, offsets = get_byte_buffers(shard["data"])
    anchors, n_slices, doc_ids, starts = (
        shard[name].to_numpy() for name in ("anchor", "n_slices", "doc_id", "start")
    )
    symbols = encode_shard_symbols(data, offsets)
    suffix_array = build_suffix_array(symbols)
    matches_prev = build_lcp_array(symbols, suffix_array) >= length
    bounds = offsets + np.arange(len(offsets))

    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array] = matches_prev | np.append(matches_prev[1:], False)
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(bounds, range_starts, "right") - 1
    shift = starts[rows] - bounds[rows]
    yield _build_result_batch(
        doc_id=doc_ids[rows],
        start=range_starts + shift,
        end=range_ends - 1 + length + shift,
    )

    for anchor in np.unique(anchors[n_slices > 1]):
        anchor_rows = np.flatnonzero(anchors == anchor)
        distinct_starts = suffix_array[
            ~matches_prev
            & (suffix_array >= bounds[anchor_rows[0]])
            & (suffix_array < bounds[anchor_rows[-1] + 1])
        ]
        rows = np.searchsorted(bounds, distinct_starts, "right") - 1
        is_full_window = distinct_starts + length < bounds[rows + 1]
        rows, local_offsets = (
            rows[is_full_window],
            (distinct_starts - bounds[rows])[is_full_window],
        )
        windows = sliding_window_view(data, length)[offsets[rows] + local_offsets]
        run = np.empty(len(rows), _run_record_dtype(length))
        run["window"] = windows.view(f"S{length}")[:, 0]
        run["doc_id"], run["start"] = doc_ids[rows], starts[rows] + local_offsets
        # Use as many merge partitions as the anchor has slices, so each is about the size of one slice.
        part_ids = (
            np.fromiter(map(zlib.crc32, windows), np.int64) % n_slices[anchor_rows[0]]
        )
        part_order = np.argsort(part_ids, kind="stable")
        part_starts = np.flatnonzero(run_start_mask(part_ids[part_order]))
        serialized_runs = [
            part_run.tobytes()
            for part_run in np.split(run[part_order], part_starts[1:])
        ]
        yield _build_result_batch(
            anchor=np.full(len(part_starts), anchor),
            part=part_ids[part_order][part_starts],
            run=serialized_runs,
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(batches, shard_bytes):
        yield from _search_shard(shard, length)


def _merge_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Convert sorted shard results to spans: pass existing spans through and merge runs by (`anchor`, `part`)."""

    def iter_keyed_results() -> Iterator[tuple]:
        for batch in batches:
            yield None, batch.filter(batch["run"].is_null())
            runs = batch.filter(batch["run"].is_valid())
            for anchor, part, run in zip(runs["anchor"], runs["part"], runs["run"]):
                yield (anchor.as_py(), part.as_py()), np.frombuffer(
                    run.as_py(), _run_record_dtype(length)
                )

    for key, group in groupby(
        (result for result in iter_keyed_results() if len(result[1])), itemgetter(0)
    ):
        spans = map(itemgetter(1), group)
        if key is not None:
            spans = (
                _build_result_batch(
                    doc_id=matches["doc_id"].copy(),
                    start=matches["start"].copy(),
                    end=matches["start"] + length,
                )
                for matches in find_cross_run_matches(spans)
            )
        yield from (
            batch.select(["doc_id", "start", "end"]) for batch in spans if len(batch)
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans where they are adjacent or overlap, and remove the bytes they cover."""
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in slice_batches(batches, "data", _BATCH_BYTES):
        removed_spans, kept_bytes = [], []
        for data, spans in zip(batch["data"].to_pylist(), batch["spans"]):
            starts, ends = [], []
            if spans.is_valid:
                span_starts = spans.values.field("start").to_numpy()
                max_ends = np.maximum.accumulate(spans.values.field("end").to_numpy())
                gaps = span_starts[1:] > max_ends[:-1]
                starts, ends = (
                    span_starts[np.append(True, gaps)].tolist(),
                    max_ends[np.append(gaps, True)].tolist(),
                )
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(
                b"".join(
                    data[end:start] for end, start in zip([0, *ends], [*starts, None])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(get_byte_buffers(batch["data"])[1]),
                "spans": pa.array(removed_spans, spans_type),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 1 << 19,
    slice_segments: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first; they may overlap or be in
    the same document, but never cross a document boundary. Nothing is removed from null, empty or short texts.
    Rows with a null id are dropped, rows with the same id count as one document rather than as repeats of each
    other, and other columns are ignored.

    Args:
        shard_bytes: Target shard size. Building a shard's suffix array takes about 60 times this much memory.
        slice_segments: Anchors with more segments are salted across shards. Neither setting affects the result.

    Returns:
        One row per document: `doc_id`; `n_bytes`; `spans`, the merged removed ranges as byte offsets `start` and
        `end` (exclusive); the remaining `kept_bytes`; and their decoded `text`, with U+FFFD for truncated characters.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH or min(shard_bytes, slice_segments) < 1:
        raise ValueError(
            f"length must be from {MIN_LENGTH} to {MAX_LENGTH}, and shards and slices cannot be empty"
        )
    texts = select_document_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )
    n_slices = F.ceil(F.col("n_segments") / slice_segments)
    spans = (
        find_candidate_segments(texts, length)
        .withColumns(
            {
                "n_slices": n_slices,
                "slice": F.pmod(F.xxhash64("doc_id", "start"), n_slices),
            }
        )
        .drop("n_segments")
        .repartition("anchor", "slice")
        # Use a total order so that a retried task builds the same shards.
        .sortWithinPartitions("anchor", "slice", "doc_id", "start")
        .mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            _RESULT_SCHEMA,
        )
        .repartition("anchor", "part", "doc_id")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(partial(_merge_shards, length=length), _SPAN_SCHEMA)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept_bytes binary"
    deduped = texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, output_schema
    )
    return deduped.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
