"""Matching planned titles to the names of published datasets of the same agency.

Two titles match if they share at least four fifths of the words in either. No match is missed, and an
agency's plans are never compared with all of its datasets:

* Titles of ordinary length match only if they are equal once a word or two are left out. Datasets are
  counted per such subset of their words, and plans look the counts up. No pairs are formed at all.
* Long titles have too many subsets. Two of them can match only if they share several of their rarest words
  (extended prefix filtering; Wang, Li and Feng, SIGMOD 2012), and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import evaluate_once
from shelflife.functions.text import tokenize_title
from shelflife.operators.releases import is_scheduled
from shelflife.scaling.joins import lookup_join, salted_join, union_all
from shelflife.sources.scratch import materialize, materialize_observing

# A match may lack one word in five. So a title of up to 14 words shares all but at most two with its
# match, and a longer one can only match titles of 12 words or more.
WORDS_PER_MISMATCH = 5
MAX_SHORT_TITLE_WORDS = 14
MAX_SHORT_TITLE_MISMATCHES = 2
MIN_LONG_MATCH_WORDS = 12

# A long title's signatures have five words, and one fewer from each of these lengths on, to keep them few.
MAX_SIGNATURE_WORDS = 5
SIGNATURE_LENGTH_THRESHOLDS = (25, 35, 60, 300)


def _max_missing_words() -> Column:
    """How many of a title's words a match may lack."""
    return F.floor(F.size("words") / WORDS_PER_MISMATCH).cast("int")


def _min_overlap(n_words: Column) -> Column:
    """The fewest shared words with which two titles that have `n_words` between them match."""
    return F.ceil(n_words * (WORDS_PER_MISMATCH - 1) / (2 * WORDS_PER_MISMATCH - 1))


def _jaccard_similarity(n_shared: Column, n_words: Column) -> Column:
    return (n_shared / (n_words - n_shared)).alias("similarity")


def _join_exploded(
    rows: DataFrame, table: DataFrame, on: list[str], spread_by: str
) -> DataFrame:
    """An inner join of exploded titles. They are far larger than they are estimated, so neither is broadcast."""
    return salted_join(
        rows.hint("merge"), table.hint("merge"), on, [spread_by], "inner"
    )


def _explode_word_subsets(titles: DataFrame) -> DataFrame:
    """One row for each way to leave out up to `_spare_words` words, with what remains as `subset`."""
    # The words left out are chosen by position, the second before the first; position -1 holds no word.
    nothing = F.lit(-1)
    first_choices = F.sequence(
        nothing,
        F.when(_max_missing_words() >= 1, F.size("words") - 1).otherwise(nothing),
    )
    second_choices = F.sequence(
        nothing,
        F.when(
            _max_missing_words() >= 2, F.greatest(F.col("first_out") - 1, nothing)
        ).otherwise(nothing),
    )
    kept = F.array_except(
        "words",
        F.array(
            F.get("words", F.col("first_out")), F.get("words", F.col("second_out"))
        ),
    )
    return (
        titles.filter(F.size("words") <= MAX_SHORT_TITLE_WORDS)
        .withColumn("first_out", F.explode(first_choices))
        .withColumn("second_out", F.explode(second_choices))
        .withColumns({"subset": F.array_join(kept, " "), "n_kept": F.size(kept)})
    )


def _match_short_titles(plans: DataFrame, datasets: DataFrame) -> DataFrame:
    """Partial results for `_best_match`, over the matches in which both titles are of ordinary length."""
    key = ["subset", "agency", "n_dataset_words"]
    index = (
        _explode_word_subsets(datasets)
        .withColumn("n_dataset_words", F.size("words"))
        .groupBy(*key)
        .agg(F.count("*").alias("n_datasets"), F.min("asset").alias("asset"))
    )
    n_words = F.size("words") + F.col("n_dataset_words")
    n_kept = F.col("n_kept")
    needed = _min_overlap(n_words)
    probes = (
        _explode_word_subsets(plans)
        .withColumn(
            "n_dataset_words",
            F.explode(F.sequence(n_kept, n_kept + MAX_SHORT_TITLE_MISMATCHES)),
        )
        .filter(n_kept >= needed)
    )
    hits = _join_exploded(probes, index, key, spread_by="dataset")
    # At these lengths a match shares the needed words or one more. One that shares one more is counted
    # under needed + 1 of the smaller subsets, and its single larger subset takes the surplus back.
    n_matches = F.when(n_kept == needed, 1).otherwise(-needed) * F.col("n_datasets")
    return hits.select(
        "agency",
        "dataset",
        "asset",
        _jaccard_similarity(n_kept, n_words),
        n_matches.alias("n_matches"),
    )


def build_long_word_sets(plans: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distinct set of `words` among an agency's longer titles, with them also sorted `by_rarity`.

    Equal word sets are thus compared once, however many plans (`n_plans`) and datasets (`n_matches`) have them.
    """
    titles = union_all(plans, datasets).filter(F.size("words") >= MIN_LONG_MATCH_WORDS)
    word_sets = materialize(
        titles.groupBy("agency", "words")
        .agg(
            F.count("dataset").alias("n_plans"),
            F.count("asset").alias("n_matches"),
            F.min("asset").alias("asset"),
        )
        .withColumn(
            "set_id", F.unhex(F.sha2(F.to_json(F.struct("agency", "words")), 224))
        )
    )
    uses = word_sets.select("agency", "set_id", F.explode("words").alias("word"))
    rarest_first = (
        _join_exploded(
            uses,
            uses.groupBy("word", "agency").count(),
            ["word", "agency"],
            spread_by="set_id",
        )
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "by_rarity"
            )
        )
    )
    return materialize(word_sets.join(rarest_first, "set_id"))


def _signature_length(n_words: Column) -> Column:
    return MAX_SIGNATURE_WORDS - sum(
        (n_words >= length).cast("int") for length in SIGNATURE_LENGTH_THRESHOLDS
    )


def _generate_signatures(word_sets: DataFrame) -> DataFrame:
    """Each `set_id` with a `signature` for every choice of words that could be the rarest it shares with a match.

    At most `_spare_words` of a title's words are not shared, so no more can be skipped on the way to these. A pair
    meets on signatures of the size that suits the longer title.
    """
    n_words = F.size("words")
    longest_match = F.floor(n_words * WORDS_PER_MISMATCH / (WORDS_PER_MISMATCH - 1))
    sizes = F.sequence(_signature_length(longest_match), _signature_length(n_words))
    rows = word_sets.withColumn("size", F.explode(sizes))
    rows = rows.withColumns({"signature": F.xxhash64("agency"), "skipped": F.lit(0)})
    for place in range(MAX_SIGNATURE_WORDS):
        is_taken = F.col("size") > place
        skipped = F.col("skipped")
        choices = F.sequence(
            skipped, F.when(is_taken, _max_missing_words()).otherwise(skipped)
        )
        word = F.when(is_taken, F.get("by_rarity", skipped + place))
        rows = rows.withColumn("skipped", F.explode(choices)).withColumn(
            "signature", F.xxhash64("signature", word)
        )
    return rows.select("set_id", "signature")


def find_candidate_pairs(word_sets: DataFrame) -> DataFrame:
    """The `plan_set_id` and `set_id` of the `long_word_sets` that share a signature, among them all that match."""
    wanted = _generate_signatures(word_sets.filter("n_plans > 0")).withColumnRenamed(
        "set_id", "plan_set_id"
    )
    offered = materialize(_generate_signatures(word_sets.filter("n_matches > 0")))
    return (
        _join_exploded(offered, wanted, ["signature"], spread_by="set_id")
        .drop("signature")
        .distinct()
    )


def _match_long_titles(plans: DataFrame, datasets: DataFrame) -> DataFrame:
    """Partial results for `_best_match`, over the matches in which either title is long."""
    word_sets = build_long_word_sets(plans, datasets)
    plan_sets = word_sets.select(
        F.col("set_id").alias("plan_set_id"), F.col("words").alias("plan_words")
    )
    candidates = (
        find_candidate_pairs(word_sets)
        .join(word_sets, "set_id")
        .join(plan_sets, "plan_set_id")
    )

    n_shared = F.size(F.array_intersect("words", "plan_words"))
    n_words = F.size("words") + F.size("plan_words")
    is_not_ordinary = (
        F.greatest(F.size("words"), F.size("plan_words")) > MAX_SHORT_TITLE_WORDS
    )
    matches = candidates.filter(
        is_not_ordinary & (n_shared >= _min_overlap(n_words))
    ).select(
        "agency",
        F.col("plan_words").alias("words"),
        "asset",
        _jaccard_similarity(n_shared, n_words),
        "n_matches",
    )
    long_plans = plans.filter(F.size("words") >= MIN_LONG_MATCH_WORDS)
    best = _select_best_match(matches, "words")
    return _join_exploded(
        long_plans, best, ["agency", "words"], spread_by="dataset"
    ).drop("words")


def _select_best_match(matches: DataFrame, plan: str) -> DataFrame:
    """Per agency and value of the column `plan`: the most similar `asset`, and the sum of `n_matches`."""
    return matches.groupBy("agency", plan).agg(
        F.min(F.struct(-F.col("similarity"), "asset"))["asset"].alias("asset"),
        F.max("similarity").alias("similarity"),
        F.sum("n_matches").alias("n_matches"),
    )


def link_unmatched_releases(tracker: DataFrame, counted: DataFrame) -> DataFrame:
    """The scheduled titles without an asset id that match datasets: how many, and the most similar one.

    Among equally similar datasets the least uid is chosen.
    """
    plans, seen = materialize_observing(
        tracker.filter(F.isnull("u_id") & is_scheduled() & F.isnotnull("agency"))
        .select("agency", "dataset")
        .distinct()
        .withColumn("words", evaluate_once(tokenize_title(F.col("dataset"))))
        .filter(F.size("words") > 0),
        n_long=F.count_if(F.size("words") >= MIN_LONG_MATCH_WORDS),
    )
    planners = plans.select("agency").distinct()
    datasets = lookup_join(
        counted.select("agency", "uid", "name"), planners, ["agency"], ["uid"], "inner"
    ).select(
        "agency",
        F.struct("uid", "name").alias("asset"),
        evaluate_once(tokenize_title(F.col("name"))).alias("words"),
    )
    matches = _match_short_titles(plans, datasets)
    if seen["n_long"]:
        matches = matches.unionByName(_match_long_titles(plans, datasets))
    return _select_best_match(matches, "dataset").select(
        "agency", "dataset", "asset.*", "similarity", "n_matches"
    )
