"""Detect benchmark contamination in training documents using spaced seeds, which tolerate token substitutions.

A *seed* is the hash of the tokens at the 1 positions of a fixed mask; tokens at the 0 positions are ignored. Document
seeds are joined to benchmark seeds, and the region around each hit is then verified token by token.
Fixed-size Bloom filters prune non-matching seeds and texts before the shuffles. Only DataFrame functions
are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import evaluate_once
from shelflife.llm.bit_filters import apply_bloom_filter
from shelflife.llm.corpus import select_document_texts, deduplicate_by_id, text_or_empty
from shelflife.sources.scratch import materialize

# A token is a run of letters and digits, or a single character from scripts written without spaces.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]+|[\u3040-\u9fff]"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    An overlap is `window` consecutive tokens of a benchmark item that appear in a document with at most
    `max_substitutions` substitutions. To rule out false negatives, every possible set of substituted positions
    must be avoided by at least one mask placement within the window.
    """

    masks: tuple[str, ...] = ("1110111", "111010011")
    window: int = 13
    max_substitutions: int = 2

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError(
                "A mask consists of ones and zeros, and has a one at both ends."
            )
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.max_substitutions
        ):
            if all(
                any(placement >> pos & 1 for pos in substituted_positions)
                for placement in placements
            ):
                raise ValueError(
                    f"The masks can miss a window with {self.max_substitutions} substitutions."
                )


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _generate_seeds(
    df: DataFrame, key: str, tokens_col: Column, masks: tuple[str, ...]
) -> DataFrame:
    """Return the `key`, token position (`place`) and `seed` for each mask at every position where it fits."""
    hashed = df.select(
        key,
        evaluate_once(F.transform(tokens_col, lambda token: F.xxhash64(token))).alias(
            "hashes"
        ),
    )
    pos = F.col("place")

    def compute_seed(mask: str) -> Column:
        selected_hashes = (
            F.get("hashes", pos + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            pos + len(mask) <= F.size("hashes"),
            F.xxhash64(F.lit(int(mask, 2)), *selected_hashes),
        )

    exploded = hashed.select(
        key, "hashes", F.posexplode("hashes").alias("place", "hash")
    )
    return exploded.select(
        key, "place", F.explode(F.array(*map(compute_seed, masks))).alias("seed")
    ).filter("seed IS NOT NULL")


def _find_candidate_regions(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the candidate `regions` around each document's seed hits, one per benchmark item and alignment."""
    item_seeds = _generate_seeds(
        items, "item", F.col("item_tokens"), seeds.masks
    ).withColumnRenamed("place", "item_place")
    doc_seeds = _generate_seeds(texts, "doc_id", tokens(F.col("text")), seeds.masks)
    hits = apply_bloom_filter(doc_seeds, item_seeds, F.col("seed")).join(
        item_seeds, "seed"
    )
    alignments = hits.groupBy(
        "doc_id", "item", (F.col("place") - F.col("item_place")).alias("shift")
    ).agg(F.min("item_place").alias("first_hit"), F.max("item_place").alias("last_hit"))
    item_start = F.greatest(
        F.col("first_hit") - seeds.window + 1, -F.col("shift"), F.lit(0)
    )
    region = F.struct(
        "item",
        item_start.alias("item_start"),
        (item_start + F.col("shift")).alias("doc_start"),
        (F.col("last_hit") + seeds.window - item_start).alias("size"),
    )
    return alignments.groupBy("doc_id").agg(F.collect_list(region).alias("regions"))


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    distinct_items = benchmark.groupBy(
        tokens(text_or_empty()).alias("item_tokens")
    ).agg(F.min("item_id").alias("item_id"))
    items = materialize(distinct_items.withColumn("item", F.xxhash64("item_tokens")))
    regions = materialize(_find_candidate_regions(texts, items, seeds))
    candidates = (
        apply_bloom_filter(texts, regions, F.xxhash64("doc_id"))
        # Force a sort-merge join: region arrays compress so well that their on-disk size could trigger a broadcast.
        .join(regions.hint("merge"), "doc_id")
        .select(
            "doc_id", "regions", evaluate_once(tokens(F.col("text"))).alias("tokens")
        )
        .select("doc_id", "tokens", F.inline("regions"))
        .withColumn("tokens", F.slice("tokens", F.col("doc_start") + 1, F.col("size")))
        .join(items, "item")
    )
    expected = F.slice("item_tokens", F.col("item_start") + 1, F.col("size"))
    compared = candidates.withColumn(
        "same",
        evaluate_once(
            F.array_compact(F.zip_with("tokens", expected, lambda a, b: a == b))
        ),
    )

    def count_substitutions(start: Column, size: Column) -> Column:
        return F.size(F.array_remove(F.slice("same", start + 1, size), True))

    window_size = F.least(F.size("item_tokens"), F.lit(seeds.window))
    max_substitutions = F.when(
        window_size == seeds.window, seeds.max_substitutions
    ).otherwise(0)
    match_starts = F.filter(
        F.sequence(F.lit(0), F.size("same")),
        lambda start: (start + window_size <= F.size("same"))
        & (count_substitutions(start, window_size) <= max_substitutions),
    )
    overlap_start = F.array_min("starts")
    n_tokens = F.array_max("starts") - F.array_min("starts") + window_size
    return (
        compared.withColumn("starts", evaluate_once(match_starts))
        .filter(F.size("starts") > 0)
        .select(
            "doc_id",
            "item_id",
            (F.col("doc_start") + overlap_start).alias("doc_start"),
            (F.col("item_start") + overlap_start).alias("item_start"),
            n_tokens.alias("n_tokens"),
            count_substitutions(overlap_start, n_tokens).alias("n_substitutions"),
        )
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row for each alignment at which a document overlaps a benchmark item.

    Items shorter than the window must match exactly and in full. Items that are null, empty or shorter than every
    mask are too short to indicate contamination and never match. Items with identical tokens are deduplicated,
    keeping the smallest id, which may be null. Documents with a null id are dropped and the rest are deduplicated
    by id. Null text has no tokens, and extra columns are ignored.

    Args:
        benchmark: Test items with `item_id` and `text`. May be arbitrarily large.

    Returns:
        `doc_id`, `item_id`, `doc_start` and `item_start` (token offsets of the first overlapping window),
        `n_tokens` (span length through the end of the last window) and `n_substitutions` within that span.
    """
    return _find_overlaps(select_document_texts(docs), benchmark, seeds)


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Summarize `find_benchmark_overlaps` per document: a `contaminated` flag, overlap statistics and `item_ids`."""
    texts = select_document_texts(docs)
    overlap_stats = (
        _find_overlaps(texts, benchmark, seeds)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_overlaps"),
            F.max("n_tokens").cast("long").alias("longest_overlap"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return texts.join(overlap_stats, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_overlaps").alias("contaminated"),
        *(F.zeroifnull(name).alias(name) for name in ("n_overlaps", "longest_overlap")),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Deduplicate documents by id and drop those matched by `find_benchmark_overlaps`, preserving the input schema."""
    contaminated_ids = (
        find_benchmark_overlaps(docs, benchmark, seeds).select("doc_id").distinct()
    )
    return (
        deduplicate_by_id(docs)
        .join(materialize(contaminated_ids), "doc_id", "left_anti")
        .to(docs.schema)
    )
