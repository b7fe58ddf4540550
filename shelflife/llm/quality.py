"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Rows are evaluated independently, so there is no shuffle and duplicate documents cannot cause skew.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.llm.corpus import WHITESPACE, unused_column_name, text_or_empty, words

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5

# Terminal punctuation with optional closing quotes. Scripts that use the full-width forms put no space after them.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_NON_DECORATIVE_TEXT = r"[^!#*$%&|<>^~=]+"
_MENU_SEPARATOR = r"\s[|>»›·•]\s"

# Link labels that make up an entire line, and phrases typical of footers and consent banners.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line and document filters.

    Attributes:
        max_words_per_link: A line with separators such as `|` is a menu if its items average at most this many words.
        max_boilerplate_chars: Longer lines are exempt from the `boilerplate_phrases` check.
        min_repeated_line_words: Minimum word count for a duplicate of an earlier line to count as boilerplate.
        max_decoration_share: Maximum fraction of symbols such as `#`, `*` and `!` in a line; two are always allowed.
        max_lost_share: Maximum fraction of a document's characters that line filtering may remove.
        min_words, max_repeat_percent: Thresholds for the base rule, which applies to the original text.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_words_per_link: int = 3
    max_boilerplate_chars: int = 200
    min_repeated_line_words: int = 5
    max_decoration_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    """Compute the `METRICS` for one UTF-8 text."""
    tokens = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(tokens[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    n_repeat_words = prev_end = 0
    if len(counts) < len(ngrams):
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            n_repeat_words += start + _WINDOW_WORDS - max(start, prev_end)
            prev_end = start + _WINDOW_WORDS
    word_chars = len(b"".join(tokens).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(tokens),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def _metrics_struct(text: Column) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_metrics(text.as_py()) for text in texts],
            pa.struct(dict.fromkeys(METRICS, pa.int64())),
        )

    return F.arrow_udf(
        compute_batch_metrics, StructType([StructField(m, LongType()) for m in METRICS])
    )(text.cast("binary"))


def _phrases_to_regex(phrases: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _line_reject_reason(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    """Return the first of `LINE_REJECT_REASONS` that applies, or null for prose and blank lines."""
    n_words = F.size(words(line))
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
    is_menu = line.rlike(_MENU_SEPARATOR) & (
        n_words - n_separators <= rules.max_words_per_link * (n_separators + 1)
    )
    is_nav_label = line.rlike(
        rf"^[\s\p{{P}}\p{{S}}]*+{_phrases_to_regex(rules.navigation_labels)}[\s\p{{P}}\p{{S}}]*+$"
    )
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & line.rlike(
        _phrases_to_regex(rules.boilerplate_phrases)
    )
    n_decorations = F.length(F.regexp_replace(line, _NON_DECORATIVE_TEXT, ""))
    has_excess_symbols = n_decorations > F.greatest(
        F.lit(2), F.length(line) * rules.max_decoration_share
    )
    return (
        F.when(~line.rlike(f"[^{WHITESPACE}]"), None)
        .when(is_menu | is_nav_label, "navigation")
        .when(
            is_boilerplate
            | (is_duplicate & (n_words >= rules.min_repeated_line_words)),
            "boilerplate",
        )
        .when(has_excess_symbols | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def classify_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a text's lines in order, as structs of `number`, `line` and `fault` (the reject reason, if any)."""

    def classify_sorted(sorted_lines: Column) -> Column:
        def with_reject_reason(entry: Column, index: Column) -> Column:
            is_duplicate = entry["line"].eqNullSafe(
                F.get(sorted_lines, index - 1)["line"]
            )
            reason = _line_reject_reason(entry["line"], is_duplicate, rules)
            return F.struct(
                entry["number"].alias("number"),
                entry["line"].alias("line"),
                reason.alias("fault"),
            )

        return F.transform(sorted_lines, with_reject_reason)

    # Sort to make duplicate lines adjacent; scanning all earlier lines for each line would be quadratic.
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, number: F.struct(line.alias("line"), number.alias("number")),
    )
    return F.sort_array(bind_once(F.sort_array(lines), classify_sorted))


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each row.

    All rows are returned regardless of id, and duplicate rows get identical results. Null or blank text has no words
    and is rejected. A document exactly at a threshold passes. Input columns with the names below are overwritten.

    Returns:
        The input columns plus: `n_words`; `word_chars`, the number of code points in words; `n_symbols`, the count
        of `#*$%&|<>` characters; `n_dup_lines`, the count of non-blank lines that duplicate an earlier one;
        `n_repeat_words`, the count of words in repeated 5-grams; `base_failed`, set for too few words or too much
        repetition; `n_<reason>_lines` for each of `LINE_REJECT_REASONS`; `cleaned_text`; `lost_share`; and `kept`.
    """
    metrics_col = unused_column_name(docs, "measures")
    lines_col = unused_column_name(docs, "lines")
    df = docs.withColumn(metrics_col, evaluate_once(_metrics_struct(text_or_empty())))
    df = df.withColumn(lines_col, evaluate_once(classify_lines(text_or_empty(), rules)))
    metrics = F.col(metrics_col)
    lines = F.col(lines_col)

    def count_rejected_lines(reason: str) -> Column:
        return F.size(F.filter(lines, lambda entry: entry["fault"] == reason)).cast(
            "long"
        )

    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    cleaned_text = F.array_join(
        F.filter(lines, lambda entry: entry["fault"].isNull())["line"], "\n"
    )
    n_chars = F.length(text_or_empty())
    lost_share = (n_chars - F.length(cleaned_text)) / F.greatest(n_chars, F.lit(1))
    return df.withColumns(
        {
            **{name: metrics[name] for name in METRICS},
            "base_failed": base_failed,
            **{
                f"n_{reason}_lines": count_rejected_lines(reason)
                for reason in LINE_REJECT_REASONS
            },
            "cleaned_text": cleaned_text,
            "lost_share": lost_share,
            "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        }
    ).drop(metrics_col, lines_col)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the input columns for rows that pass `with_quality`, with `text` cleaned and any `n_chars` updated."""
    quality_df = with_quality(
        docs.select(F.struct("*").withField("text", F.lit("")).alias("row"), "text"),
        rules,
    )
    row = F.col("row").withField("text", F.col("cleaned_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("cleaned_text").cast("long"))
    return (
        quality_df.filter("kept")
        .select(evaluate_once(row).alias("row"))
        .select("row.*")
    )
