"""Near-duplicate document detection using MinHash LSH with tensored banding and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Form an LSH bucket key from each pair of a set's half-keys (`minhash.TensoredBanding`). The most central member
   of each bucket is its *hub*, and all buckets with the same hub form a *candidate group*.
3. Compare each member with its hub. This resolves a cluster of near duplicates with one comparison per document.
4. Members of a candidate group may match each other without matching the hub. Those that share enough shingles
   to do so are compared in bounded tiles (pairs of blocks), which emit only the edges that merge components.
   If that takes too many tiles, step 3 is repeated first, with hubs selected using the full shingle sets.

Buckets are never truncated or expanded into all pairs. Every join on a potentially skewed key has a materialized
table on the other side, so that adaptive query execution (AQE) can split the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.batches import slice_batches
from shelflife.llm.corpus import select_document_texts, deduplicate_by_id
from shelflife.llm.minhash import (
    TensoredBanding,
    intersection_sizes,
    compute_shingle_sets,
)
from shelflife.scaling.graphs import connected_components
from shelflife.scaling.joins import first_row_per_key, lookup_join, union_all
from shelflife.sources.scratch import materialize, materialize_observing

# Approximate limits on the sets and shingles per block (one side of a tile), whichever is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 19

# If the average member would be replicated to more tiles than this, try reselecting the hubs first.
MAX_TILES_PER_MEMBER = 4

_BATCH_BYTES = 2 << 20


def _is_similar(
    n_shared: Column | np.ndarray, total_size: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether two sets whose sizes sum to `total_size` have a Jaccard similarity of at least `percent`."""
    return 100 * n_shared >= percent * (total_size - n_shared)


def _materialize_for_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame and add a sort-merge join hint.

    The optimizer greatly underestimates the size of exploded keys and shingles and would otherwise broadcast them.
    """
    return materialize(df).hint("merge")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: TensoredBanding
) -> DataFrame:
    """Compute each document's `n_shingles`, 128-bit shingle set `digest` (null for an empty set) and `halves`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            sets = list(compute_shingle_sets(batch["text"], shingle_words))
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "halves": pa.array(
                        list(banding.half_keys(sets)), pa.list_(pa.int64())
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, halves array<long>",
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents with at least two shared half-keys, since only these can share a bucket key.

    `centrality` is the total frequency of those half-keys. It is highest for the original of a set of edited copies.
    """
    half_keys = sketches.select("doc_id", F.explode("halves").alias("half"))
    shared_keys = _materialize_for_shuffle_join(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    return (
        half_keys.join(shared_keys, "half")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )


def _assign_bucket_hubs(candidates: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the `hub` and hub `centrality` of each of its buckets; `label` starts as `doc_id`."""
    first_halves = candidates.select(
        "*", F.posexplode("halves").alias("place", "first")
    )
    pairs = first_halves.withColumn(
        "second", F.explode(F.slice("halves", F.col("place") + 2, F.size("halves")))
    )
    entries = pairs.select(
        F.xxhash64("first", "second").alias("key"), "doc_id", "centrality"
    )
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.struct("centrality", "doc_id")).alias("top")
    )
    hubs = _materialize_for_shuffle_join(
        buckets.filter("n > 1").select(
            "key", F.col("top.doc_id").alias("hub"), "top.centrality"
        )
    )
    return (
        entries.drop("centrality")
        .join(hubs, "key")
        .drop("key")
        .withColumn("label", F.col("doc_id"))
    )


def _compare_with_hubs(
    candidate_groups: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Flag members that match their hub as `linked`, and set their `label` to the most central matching hub."""
    hub_sets = shingle_sets.select(
        F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles")
    )
    n_shingles = F.size("shingles").cast("long")
    n_shared = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    is_match = _is_similar(n_shared, n_shingles + F.size("hub_shingles"), percent)
    pairs = (
        candidate_groups.filter("doc_id != hub")
        .distinct()
        .join(shingle_sets, "doc_id")
        .join(hub_sets, "hub")
    )
    compared = pairs.select(
        *candidate_groups.columns,
        n_shingles.alias("n_shingles"),
        is_match.alias("linked"),
    )
    best_match = F.max(F.when(F.col("linked"), F.struct("centrality", "hub"))).over(
        Window.partitionBy("doc_id")
    )
    return compared.withColumn("label", F.coalesce(best_match["hub"], "label")).drop(
        "centrality"
    )


def _find_unresolved_members(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return members of multi-label groups, with their shingles and the groups' minimum set size (`least_size`)."""
    group_stats = members.groupBy("hub").agg(
        (F.min("label") < F.max("label")).alias("is_mixed"),
        F.min("n_shingles").alias("least_size"),
    )
    return (
        members.join(materialize(group_stats.filter("is_mixed")), "hub")
        .groupBy("doc_id", "label", "n_shingles")
        .agg(F.min("least_size").alias("least_size"))
        .join(shingle_sets, "doc_id")
    )


def _filter_linkable_members(unresolved: DataFrame, percent: int) -> DataFrame:
    """Return the `doc_id` of each unresolved member that could match a member with a different label.

    Only shingles that occur under multiple labels can contribute to such a match. Counting them gives a guaranteed
    upper bound on similarity, which prunes texts that only quote a common passage and copies with unique edits. The
    new `centrality` is proportional to the cosine similarity between a member's set and the sum of all sets.
    """
    postings = unresolved.select(
        "doc_id", "label", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("label") < F.max("label")).alias("is_shared")
    shared = _materialize_for_shuffle_join(
        postings.groupBy("shingle")
        .agg(is_shared, F.count("*").alias("n"))
        .filter("is_shared")
    )
    counts = (
        postings.join(shared, "shingle")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"), F.sum("n").alias("n"))
    )
    max_shared = F.col("n_shared")
    centrality = (F.col("n") / F.sqrt("n_shingles")).alias("centrality")
    can_match = _is_similar(
        max_shared, F.col("n_shingles") + F.greatest("least_size", max_shared), percent
    )
    return (
        unresolved.join(counts, "doc_id").filter(can_match).select("doc_id", centrality)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each candidate group's members into blocks and replicate each block to its (`low`, `high`) tiles.

    The largest label's blocks are numbered last and never paired with each other, as they are already connected.
    """
    members = members.withColumn(
        "load", F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    )
    label_loads = members.groupBy("hub", "label").agg(F.sum("load").alias("load"))
    largest = F.max(F.struct("load", "label"))
    group_stats = label_loads.groupBy("hub").agg(
        F.count("*").alias("n_labels"),
        largest["label"].alias("main_label"),
        F.ceil(largest["load"]).alias("n_main"),
        F.ceil(F.sum("load") - largest["load"]).alias("n_other"),
    )
    is_main = F.col("label") == F.col("main_label")
    n_main = F.col("n_main")
    n_other = F.col("n_other")
    id_hash = F.xxhash64("doc_id")
    replicated = members.join(
        materialize(group_stats.filter("n_labels > 1")), "hub"
    ).select(
        "hub",
        "doc_id",
        "label",
        F.when(is_main, n_other + F.pmod(id_hash, n_main))
        .otherwise(F.pmod(id_hash, n_other))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
            )
        ).alias("partner"),
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _spanning_forest(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges with the same connectivity, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
            yield high, low


def _links_within_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    def compare_blocks(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        left_sets = left["shingles"].combine_chunks()
        right_sets = right["shingles"].combine_chunks()
        total_sizes = np.add.outer(
            left_sets.value_lengths().to_numpy(), right_sets.value_lengths().to_numpy()
        )
        rows, columns = np.nonzero(
            _is_similar(intersection_sizes(left_sets, right_sets), total_sizes, percent)
        )
        edges = zip(
            left["label"].to_numpy()[rows].tolist(),
            right["label"].to_numpy()[columns].tolist(),
        )
        nodes, targets = (
            np.array(list(_spanning_forest(sorted(set(edges)))), np.int64)
            .reshape(-1, 2)
            .T
        )
        return pa.table({"node": nodes, "target": targets})

    return (
        tiles.join(shingle_sets, "doc_id")
        .groupBy("hub", "low", "high")
        .applyInArrow(compare_blocks, "node long, target long")
    )


def _build_edges(
    candidate_groups: DataFrame, shingle_sets: DataFrame, percent: int
) -> Iterator[DataFrame]:
    """Yield (`node`, `target`) edge lists that together connect all matching documents in each candidate group."""
    prev_n_tiled = math.inf
    while True:
        members = materialize(
            _compare_with_hubs(candidate_groups, shingle_sets, percent)
        )
        yield members.filter("linked").select(
            F.col("doc_id").alias("node"), F.col("hub").alias("target")
        )

        unresolved = materialize(_find_unresolved_members(members, shingle_sets))
        shingle_sets = unresolved.select("doc_id", "shingles").hint("merge")
        linkable = materialize(
            members.join(_filter_linkable_members(unresolved, percent), "doc_id")
        )
        tiles, metrics = materialize_observing(
            _assign_tiles(linkable),
            n_tiled=F.count("*"),
            n_members=F.count_if(F.col("partner") == 0),
        )
        if (
            not MAX_TILES_PER_MEMBER * metrics["n_members"]
            < metrics["n_tiled"]
            <= prev_n_tiled / 2
        ):
            break
        prev_n_tiled = metrics["n_tiled"]
        hubs = materialize(
            linkable.groupBy("hub").agg(
                F.max(F.struct("centrality", "doc_id")).alias("top")
            )
        )
        new_hub = F.col("top.doc_id").alias("hub")
        candidate_groups = linkable.join(hubs, "hub").select(
            "doc_id", "label", new_hub, "top.centrality"
        )
    if metrics["n_tiled"]:
        yield _links_within_tiles(tiles, shingle_sets, percent)


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    banding: TensoredBanding | None = None,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `percent`.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text
    forms a single shingle. Every match is verified on the full shingle sets, stored as 64-bit hashes.
    Null or blank text has an empty set and matches nothing. Rows with a null id are dropped, rows with the
    same id count as one document, and columns other than `doc_id` and `text` are ignored.

    Args:
        banding: The LSH scheme. The default has a false negative rate of 1e-6 at the threshold, and less above it.

    Returns:
        One row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept`
        (whether the document has that id).
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    texts = select_document_texts(docs)
    sketches = materialize(
        _compute_sketches(
            texts,
            shingle_words,
            banding or TensoredBanding.for_similarity(percent / 100),
        )
    )
    deduped = materialize(
        first_row_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], [F.asc("doc_id")]
        )
    )

    candidates = materialize(_find_candidates(deduped))
    shingle_sets = _materialize_for_shuffle_join(
        _shingle_documents(
            texts.join(candidates.hint("merge"), "doc_id", "left_semi"), shingle_words
        )
    )
    edges = union_all(
        *_build_edges(_assign_bucket_hubs(candidates), shingle_sets, percent)
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    groups = deduped.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("id")
    )
    component_id = F.coalesce("id", "doc_id")
    return lookup_join(
        sketches, materialize(groups), on=["digest"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, choosing the minimum id and preserving the schema."""
    duplicate_ids = (
        group_near_duplicates(docs, percent, shingle_words)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return (
        deduplicate_by_id(docs)
        .join(duplicate_ids, "doc_id", "left_anti")
        .to(docs.schema)
    )
