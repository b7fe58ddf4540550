"""Fixed-size Bloom filters over any number of 64-bit hashes, implemented with DataFrame functions.

The high bits of a hash select a word, and the low 12 bits select two bits in that word. False positives are possible
but false negatives are not, so the filters can safely prune rows before an exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A broadcast filter has at most 2**20 words; a filter embedded in the query plan as a literal has 2**13.
_BROADCAST_WORD_BITS, _CONSTANT_WORD_BITS = 20, 13


def _word_index(hash_col: Column, word_bits: int) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - word_bits).cast("int")


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        part.bitwiseAND(63).cast("int")
        for part in (hash_col, F.shiftright(hash_col, 6))
    ]


def _has_bits_set(bits: Column, hash_col: Column) -> Column:
    first, second = (F.getbit(bits, pos) == 1 for pos in _bit_positions(hash_col))
    return first & second


def _build_filter_words(
    members: DataFrame, hash_col: Column, word_bits: int
) -> DataFrame:
    """Return the index (`word`) and bitmask (`bits`) of each non-zero word, in at most `2**word_bits` rows."""
    first, second = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in _bit_positions(hash_col)
    )
    return members.groupBy(_word_index(hash_col, word_bits).alias("word")).agg(
        F.bit_or(first.bitwiseOR(second)).alias("bits")
    )


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, hash_col: Column
) -> DataFrame:
    """Keep rows whose `hash_col` value occurs in `members`, plus a few false positives, without shuffling `df`."""
    words = F.broadcast(_build_filter_words(members, hash_col, _BROADCAST_WORD_BITS))
    word_matches = _word_index(hash_col, _BROADCAST_WORD_BITS) == F.col("word")
    return df.join(
        words, word_matches & _has_bits_set(F.col("bits"), hash_col), "left_semi"
    )


def build_bloom_predicate(
    members: DataFrame, hash_col: Column
) -> Callable[[Column], Column]:
    """Return a predicate that tests whether a hash might occur in `members`. Unlike a join, it works inside arrays."""
    bits_by_word = dict(
        _build_filter_words(members, hash_col, _CONSTANT_WORD_BITS).collect()
    )
    words_csv = ",".join(
        str(bits_by_word.get(word, 0)) for word in range(2**_CONSTANT_WORD_BITS)
    )
    words = F.split(F.lit(words_csv), ",").cast("array<long>")
    return lambda value: _has_bits_set(
        words[_word_index(value, _CONSTANT_WORD_BITS)], value
    )
