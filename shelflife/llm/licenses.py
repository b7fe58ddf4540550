"""License detection using the Dice coefficient between the word bigrams of a passage and a template.

The Dice coefficient is twice the intersection size divided by the sum of the two set sizes. It can reach a threshold
`t` only if neither set is more than `(2 - t) / t` times the size of the other, so each passage is joined only to
templates of a compatible size. Each set must also share `t / (2 - t)` of its bigrams with the other, which filters out
most documents in one pass and prunes ordinary prose from the rest before the join. These bounds cause no false
negatives. Only DataFrame functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.llm.bit_filters import build_bloom_predicate
from shelflife.llm.corpus import select_document_texts, text_or_empty
from shelflife.llm.license_templates import standard_templates
from shelflife.scaling.joins import lookup_join
from shelflife.sources.catalog import literal_table
from shelflife.sources.scratch import materialize

# Broadcast threshold for the materialized template index; large enough for several thousand licenses.
MAX_BROADCAST_BYTES = 64 << 20

_SIZE_CLASSES_PER_DOUBLING = 4

# Text that varies between copies of a license: the copyright statement (up to its period) and URLs.
_VARIABLE_PARTS = (
    r"(?:copyright|©|\(c\))[ ©]*+(?:\(c\) *+)?\d{4}[^.\n]*+|https?://\S*[^\s.!?]"
)
# A paragraph ends at a line that is blank or contains only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*+\n"
_SENTENCE_BREAK = r"(?:[.!?]\s|\n)\s*+"


def _normalize_text(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(F.lower(text), _VARIABLE_PARTS, " "),
        F.lit("licence"),
        F.lit("license"),
    )


def _map_bigrams(
    normalized: Column, combine: Callable[[Column, Column], Column] = F.xxhash64
) -> Column:
    """Apply `combine` to each pair of adjacent words, where a word is a sequence of letters and digits."""

    def combine_adjacent(tokens: Column) -> Column:
        return F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda token, i: combine(tokens[i], token),
        )

    return bind_once(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), combine_adjacent
    )


def _bigram_hashes(normalized: Column) -> Column:
    """Return the distinct hashes of the word bigrams."""
    return F.array_distinct(_map_bigrams(normalized))


def _min_shared_bigrams(n_bigrams: Column, threshold_pct: int) -> Column:
    """Return the minimum overlap a set of `n_bigrams` bigrams needs to reach the Dice threshold."""
    return F.ceil(n_bigrams.cast("long") * threshold_pct / (200 - threshold_pct))


def _size_class(n_bigrams: Column) -> Column:
    return F.floor(F.log2(F.greatest(n_bigrams, F.lit(1))) * _SIZE_CLASSES_PER_DOUBLING)


def _build_template_index(templates: DataFrame, threshold_pct: int) -> DataFrame:
    """Index templates with the min and max size of a matching passage, one row per size class in that range."""
    hashed = templates.select(
        "license", _bigram_hashes(_normalize_text(text_or_empty())).alias("known")
    )
    size = F.size("known").cast("long")
    with_bounds = (
        hashed.filter(F.isnotnull("license") & (size > 0))
        .distinct()
        .withColumns(
            {
                "min_size": _min_shared_bigrams(size, threshold_pct),
                "max_size": F.floor(size * (200 - threshold_pct) / threshold_pct),
            }
        )
    )
    size_classes = F.sequence(
        _size_class(F.col("min_size")), _size_class(F.col("max_size"))
    )
    return materialize(with_bounds.withColumn("size_class", F.explode(size_classes)))


def _filter_by_markers(
    texts: DataFrame, templates: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep texts that may contain a *marker* bigram (prefix filtering).

    Each template has one more marker than a match can omit. The longest bigrams are used, as they are rarest elsewhere.
    """

    def length_desc_key(first: Column, second: Column) -> Column:
        return F.struct(
            -F.length(F.concat(first, second)),
            F.xxhash64(first, second).alias("bigram"),
        )

    def take_prefix(bigrams: Column) -> Column:
        return F.slice(
            bigrams,
            1,
            (
                F.size(bigrams)
                - _min_shared_bigrams(F.size(bigrams), threshold_pct)
                + 1
            ).cast("int"),
        )

    ranked_bigrams = F.array_distinct(
        F.sort_array(_map_bigrams(_normalize_text(text_or_empty()), length_desc_key))[
            "bigram"
        ]
    )
    may_be_marker = build_bloom_predicate(
        templates.select(
            F.explode(bind_once(ranked_bigrams, take_prefix)).alias("marker")
        ),
        F.col("marker"),
    )
    return texts.filter(
        F.exists(_map_bigrams(_normalize_text(F.col("text"))), may_be_marker)
    )


def _extract_candidate_passages(
    texts: DataFrame,
    may_be_in_templates: Callable[[Column], Column],
    threshold_pct: int,
) -> DataFrame:
    """Return the `passage` index and `bigrams` of each passage with enough template overlap to possibly match."""

    def count_template_bigrams(bigrams: Column) -> Column:
        return F.size(F.filter(bigrams, may_be_in_templates)).cast("long")

    def has_min_overlap(bigrams: Column) -> Column:
        return 200 * count_template_bigrams(bigrams) >= threshold_pct * F.size(
            bigrams
        ).cast("long")

    def keep_if_license_like(sentence: Column) -> Column:
        return F.when(bind_once(_bigram_hashes(sentence), has_min_overlap), sentence)

    def collect_sentences_and_runs(sentences: Column) -> Column:
        runs = F.split(F.array_join(sentences, " ", null_replacement="\n"), r" ?\n\s*+")
        return F.concat(F.array_compact(sentences), runs)

    def split_passages(text: Column) -> Column:
        license_spans = bind_once(
            F.transform(F.split(text, _SENTENCE_BREAK), keep_if_license_like),
            collect_sentences_and_runs,
        )
        return F.array_distinct(
            F.concat(
                F.array(text),
                F.split(text, _PARAGRAPH_BREAK),
                F.split(text, "\n"),
                license_spans,
            )
        )

    passages = texts.select(
        "doc_id",
        F.posexplode(bind_once(_normalize_text(F.col("text")), split_passages)).alias(
            "passage", "text"
        ),
    )
    hashed = passages.select(
        "doc_id",
        "passage",
        evaluate_once(_bigram_hashes(F.col("text"))).alias("bigrams"),
    )
    return hashed.filter(
        count_template_bigrams(F.col("bigrams"))
        >= _min_shared_bigrams(F.size("bigrams"), threshold_pct)
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, threshold_pct: int = 80
) -> DataFrame:
    """Detect the licenses declared in any passage of each document.

    Passages are the full text, its paragraphs, lines and sentences, and each run of consecutive license-like
    sentences, such as a multi-paragraph license header in a source file. A sentence is license-like if the percentage
    of its bigrams found in the templates is at least half of `threshold_pct`.

    Case, punctuation, whitespace, copyright statements and URLs are ignored. A passage is assigned the license of its
    most similar template if the Dice coefficient is at least `threshold_pct` percent. Ties are broken by the longer
    template, then by license name. Null or empty text has no license. Rows with a null ID are dropped, rows with the
    same ID are treated as one document, and other columns are ignored.

    Args:
        templates: DataFrame with `license` and `text` columns. Defaults to `standard_templates`. Templates with a
            null license or fewer than two words are ignored.

    Returns:
        One row per document with `doc_id`, the best-matching `license` and its `dice` coefficient (both null if
        nothing matches), and a sorted array of all matched `licenses`.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    if templates is None:
        templates = literal_table(
            docs.sparkSession, standard_templates(), "license string, text string"
        )
    texts = select_document_texts(docs)
    size = F.size("bigrams")
    template_index = _build_template_index(templates, threshold_pct)
    may_be_in_templates = build_bloom_predicate(
        template_index.select(F.explode("known").alias("bigram")), F.col("bigram")
    )
    passages = _extract_candidate_passages(
        _filter_by_markers(texts, templates, threshold_pct),
        may_be_in_templates,
        threshold_pct,
    )
    candidates = lookup_join(
        passages.withColumn("size_class", _size_class(size)),
        template_index,
        on=["size_class"],
        spread_by=["doc_id", "passage"],
        how="inner",
        max_broadcast_bytes=MAX_BROADCAST_BYTES,
    )
    n_shared = F.size(F.array_intersect("bigrams", "known")).cast("long")
    combined_size = size.cast("long") + F.size("known")
    in_size_range = size.between(F.col("min_size"), F.col("max_size"))
    matches = candidates.filter(
        in_size_range & (200 * n_shared >= threshold_pct * combined_size)
    )

    rank_key = F.struct(
        (-2 * n_shared / combined_size).alias("negated_dice"),
        -F.size("known"),
        "license",
    )
    per_passage = matches.groupBy("doc_id", "passage").agg(
        F.min(rank_key).alias("best")
    )
    per_document = per_passage.groupBy("doc_id").agg(
        F.min("best").alias("best"),
        F.sort_array(F.collect_set("best.license")).alias("licenses"),
    )
    return texts.join(per_document, "doc_id", "left").select(
        "doc_id",
        "best.license",
        (-F.col("best.negated_dice")).alias("dice"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )
