"""Word shingling, MinHash half-keys and exact set intersections, computed per batch within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelflife.llm.batches import run_start_mask, mix_hash64

# Process long texts and large blocks in chunks of this many shingles to bound matrix size.
_SHINGLES_PER_BATCH = 4096


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words forms a single shingle, and a text without words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded_words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded_words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded_words.indices.to_numpy()
    ]
    offsets = np.searchsorted(
        tokens.value_parent_indices().filter(is_word).to_numpy(),
        np.arange(len(texts) + 1),
    )

    # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for shift in range(1, shingle_size):
        ngram_hashes.append(mix_hash64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
    for start, end in pairwise(offsets.tolist()):
        width = max(1, min(shingle_size, end - start))
        shingles = np.sort(ngram_hashes[width - 1][start : end - width + 1])
        yield shingles[run_start_mask(shingles)]


@dataclass(frozen=True)
class TensoredBanding:
    """MinHash LSH banding in which each hash table is keyed by a pair of half-keys.

    Each set gets `n_halves` half-keys, each built from `hashes_per_half` MinHash values. Every pair of half-keys
    forms the key of one table, so the number of MinHash values grows only as the square root of the number of tables.
    Two sets collide in at least one table if any two of their half-keys match.
    """

    n_halves: int
    hashes_per_half: int = 4
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float = 1e-6
    ) -> TensoredBanding:
        """Return the smallest banding that stays within `max_false_negative_rate` at the given similarity."""
        hashes_per_half = max(
            size for size in range(1, 5) if size == 1 or similarity**size >= 1 / 3
        )
        bandings = (cls(n_halves, hashes_per_half) for n_halves in count(2))
        return next(
            banding
            for banding in bandings
            if banding.miss_chance(similarity) <= max_false_negative_rate
        )

    @property
    def n_tables(self) -> int:
        return self.n_halves * (self.n_halves - 1) // 2

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match on fewer than two half-keys."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** self.n_halves + self.n_halves * p_match * (
            1 - p_match
        ) ** (self.n_halves - 1)

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half-keys per set. Keys encode their position, so they match only at the same position."""
        n_hashes = self.n_halves * self.hashes_per_half
        multipliers = np.random.RandomState(self.seed).randint(
            0, 2**32, (n_hashes, 1), np.uint32
        ) | np.uint32(1)
        signatures = np.full(
            (len(shingle_sets), n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                # Force odd values, since zero would be the minimum under every multiplier.
                values = shingles[start : start + _SHINGLES_PER_BATCH].astype(
                    np.uint32
                ) | np.uint32(1)
                np.minimum(signature, (multipliers * values).min(axis=1), out=signature)
        keys = np.arange(self.n_halves, dtype=np.uint64)
        for minhashes in np.split(signatures, self.hashes_per_half, axis=1):
            keys = mix_hash64(keys) + minhashes
        return keys.view(np.int64)


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right shingle sets."""
    common_shingles = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )

    def iter_incidence_chunks(shingle_sets: pa.ListArray) -> Iterator[np.ndarray]:
        columns = (
            pc.index_in(shingle_sets.flatten(), pa.array(common_shingles))
            .fill_null(-1)
            .to_numpy()
        )
        sort_order = np.argsort(columns)
        rows = shingle_sets.value_parent_indices().to_numpy()[sort_order]
        columns = columns[sort_order]
        for start in range(0, len(common_shingles), _SHINGLES_PER_BATCH):
            entries = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH])
            )
            matrix = np.zeros((len(shingle_sets), _SHINGLES_PER_BATCH), np.float32)
            matrix[rows[entries], columns[entries] - start] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right)
    ):
        sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    return sizes
