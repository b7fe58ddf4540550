"""Vectorized NumPy routines for building per-shard suffix arrays and merging sorted windows across shards.

A shard is a concatenation of many short strings. Its `symbols` are positive integers, with a zero sentinel after
each string. A sentinel never matches anything, even another sentinel, so matches cannot cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shelflife.llm.batches import run_start_mask


def encode_shard_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings `data[offsets[i]:offsets[i + 1]]` as zero-terminated symbols, densely numbered from 1."""
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    return np.insert(byte_to_symbol[data], offsets[1:], 0)


def _sort_by_keys(
    keys: np.ndarray, suffixes: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by `keys`. Sorting bit-packed integers is several times faster than `argsort`."""
    if 3 * suffix_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], suffixes[order]
    packed = keys << suffix_bits | suffixes
    packed.sort()
    return packed >> suffix_bits, packed & ((1 << suffix_bits) - 1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many symbols as fit in one machine word. A suffix's rank is the start index of
    its group. Each pass sorts only the groups that still have ties, keyed by the rank of the suffix `depth`
    symbols ahead, which doubles the sorted prefix length.
    """
    n = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    suffix_bits = n.bit_length()
    depth = (63 - suffix_bits) // symbol_bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    in_string = np.ones(n, bool)
    for offset in range(depth):
        symbol = padded[offset : offset + n] * in_string
        in_string = symbol != 0
        keys <<= symbol_bits
        keys |= symbol

    indices = np.arange(n, dtype=np.int32)
    ranks = np.empty(n, np.int32)
    keys, suffixes = _sort_by_keys(keys, np.arange(n), suffix_bits)
    is_group_start = run_start_mask(keys) | ~in_string[suffixes]
    while len(indices):
        groups = np.maximum.accumulate(indices * is_group_start)
        ranks[suffixes] = groups
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = groups[is_tied].astype(np.int64) << suffix_bits | ranks[suffixes + depth]
        keys, suffixes = _sort_by_keys(keys, suffixes, suffix_bits)
        is_group_start = run_start_mask(keys)
        depth *= 2

    suffix_array = np.empty(n, np.int64)
    suffix_array[ranks] = np.arange(n)
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix array entry and its predecessor.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next, so matched
    symbols are never compared again. The scan is vectorized across all strings.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    lcp = np.zeros(len(symbols), np.int32)
    positions = np.flatnonzero((symbols != 0) & (np.roll(symbols, 1) == 0))
    n_matched = np.zeros_like(positions)
    while len(positions):
        lcp[positions] = n_matched
        symbol = symbols[positions + n_matched]
        is_match = (symbol == symbols[predecessors[positions] + n_matched]) & (
            symbol != 0
        )
        positions += ~is_match
        n_matched = np.maximum(n_matched + 2 * is_match - 1, 0)
        in_string = symbols[positions] != 0
        if not in_string.all():
            positions = positions[in_string]
            n_matched = n_matched[in_string]
    return lcp[suffix_array]


def find_cross_run_matches(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge sorted runs using binary search and yield the records whose `window` appears in more than one run.

    Each run must be non-empty, with distinct windows in ascending order. Runs of similar size are merged and
    deduplicated as they arrive, so memory usage is proportional to the number of distinct windows.
    """
    stack: list[np.ndarray] = []

    def merge_last_two() -> np.ndarray:
        newer, older = stack.pop(), stack.pop()
        positions = np.searchsorted(older["window"], newer["window"])
        is_match = (
            older["window"][np.minimum(positions, len(older) - 1)] == newer["window"]
        )
        stack.append(np.insert(older, positions[~is_match], newer[~is_match]))
        return np.concatenate([older[positions[is_match]], newer[is_match]])

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_last_two()
    while len(stack) > 1:
        yield merge_last_two()
