"""Minimizer-based text segmentation that gives identical windows the same key regardless of position.

A *window* is `length` consecutive bytes of a text. Its *anchor* (minimizer) is the shorter substring with the
smallest hash, which depends only on the window's bytes. Adjacent windows usually share an anchor, and a run of
such windows is a *segment*. Identical windows can only occur in segments with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    get_byte_buffers,
    slice_batches,
    run_start_mask,
    mix_hash64,
)
from shelflife.sources.scratch import materialize

MIN_LENGTH, MAX_LENGTH = 8, 4096

# Anchors are computed in blocks small enough to fit in the CPU cache and to use 16-bit positions.
_BLOCK_WINDOWS = 1 << 15
_BATCH_BYTES = 2 << 20


def _find_anchor_positions(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor position of each window in a block (leftmost on ties) and the hash at each position."""
    hashes = mix_hash64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
    width = 8
    while 6 * width <= length:
        hashes = mix_hash64(hashes[:-width]) + hashes[width:]
        width = 2 * width
    min_keys = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(16) | np.arange(
        len(hashes), dtype=np.uint32
    )
    n_candidates, n_covered = length - width + 1, 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    return min_keys.astype(np.uint16), hashes


def _segment_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, length: int
) -> dict[str, np.ndarray]:
    """Return the segments whose windows start in the block at `block_start`. `data` holds the concatenated texts."""
    positions, hashes = _find_anchor_positions(
        data[block_start : block_start + _BLOCK_WINDOWS + length - 1], length
    )
    is_start = run_start_mask(positions)
    for boundaries in (offsets - block_start, offsets - block_start - length + 1):
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(positions))]] = True
    starts = np.flatnonzero(is_start)
    row_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
    in_bounds = block_start + starts + length <= offsets[row_indices + 1]
    starts, row_indices, n_windows = (
        starts[in_bounds],
        row_indices[in_bounds],
        np.diff(starts, append=len(positions))[in_bounds],
    )

    # In periodic text the anchor position advances every few bytes while its value stays the same. Merge these runs.
    anchors = hashes[positions[starts]].view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(anchors, row_indices, starts // length))
    return {
        "anchor": anchors[run_starts],
        "row": row_indices[run_starts],
        "start": (block_start + starts - offsets[row_indices])[run_starts].astype(
            np.int32
        ),
        "n_windows": np.add.reduceat(n_windows, run_starts).astype(np.int32),
        "is_periodic": np.diff(run_starts, append=len(starts)) > 1,
    }


def _segment_texts(texts: DataFrame, length: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _BATCH_BYTES):
            data, offsets = get_byte_buffers(batch["data"])
            block_starts = range(0, len(data) - length + 1, _BLOCK_WINDOWS)
            if blocks := [
                pa.record_batch(_segment_block(data, offsets, start, length))
                for start in block_starts
            ]:
                segments = pa.concat_batches(blocks)
                yield segments.set_column(
                    1, "doc_id", batch["doc_id"].take(segments["row"])
                )

    return texts.mapInArrow(
        segment_batches,
        "anchor long, doc_id long, start int, n_windows int, is_periodic boolean",
    )


def find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return segments whose anchor occurs more than once in the corpus. Only these can contain duplicate windows.

    Candidates are found by shuffling positions only; their bytes are extracted afterwards.

    Args:
        texts: One row per document, with `doc_id` and the document bytes in `data`.

    Returns:
        `anchor`, `n_segments` (segments sharing the anchor), `doc_id`, `start` and `data` (bytes the windows cover).
    """
    segments = materialize(_segment_texts(texts, length))
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("n_segments"), F.bool_or("is_periodic").alias("recurs")
    )
    # Materialize this side of the join too, so that AQE skew join handling can split partitions with hot anchors.
    repeated_anchors = materialize(
        anchor_stats.filter("n_segments > 1 OR recurs").drop("recurs")
    )
    spans_agg = F.collect_list(
        F.struct("anchor", "n_segments", "start", "n_windows")
    ).alias("places")

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _BATCH_BYTES):
            data, offsets = get_byte_buffers(batch["data"])
            row_indices, spans = (
                batch["places"].value_parent_indices(),
                batch["places"].flatten(),
            )
            starts = offsets[row_indices.to_numpy()] + spans.field("start").to_numpy()
            ends = starts + spans.field("n_windows").to_numpy() + length - 1
            content = data.tobytes()
            yield pa.record_batch(
                {
                    **{
                        name: spans.field(name)
                        for name in ("anchor", "n_segments", "start")
                    },
                    "doc_id": batch["doc_id"].take(row_indices),
                    "data": pa.array(
                        [
                            content[start:end]
                            for start, end in zip(starts.tolist(), ends.tolist())
                        ]
                    ),
                }
            )

    texts_with_spans = texts.join(
        segments.join(repeated_anchors, "anchor").groupBy("doc_id").agg(spans_agg),
        "doc_id",
    )
    return texts_with_spans.mapInArrow(
        extract_segments,
        "anchor long, n_segments long, start int, doc_id long, data binary",
    )
