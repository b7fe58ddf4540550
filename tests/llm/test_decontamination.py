"""Test spaced-seed decontamination against a brute-force check of all alignments, using synthetic items and edits."""

from itertools import combinations
from random import Random

import pytest

from shelflife.llm import queries
from shelflife.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    summarize_contamination,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, assert_scalable, make_df

pytestmark = pytest.mark.usefixtures("native")


def _make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id long, text string"))


def test_rejects_incomplete_or_malformed_masks():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="ones and zeros"):
        SpacedSeeds(masks=("0110",))


def test_matches_with_at_most_two_substitutions(spark):
    item = generate_sentence(1, 13)
    substitutions = [
        positions
        for n_replaced in range(4)
        for positions in combinations(range(13), n_replaced)
    ]
    variants = (replace_words(item, positions, "x") for positions in substitutions)
    texts = {
        doc_id: "pad " * (doc_id % 3) + variant + " pad" * (doc_id % 2)
        for doc_id, variant in enumerate(variants)
    }
    assert_rows_equal(
        find_benchmark_overlaps(
            documents(spark, texts), _make_benchmark_df(spark, [(7, item)])
        ),
        [
            (doc_id, 7, doc_id % 3, 0, 13, len(positions))
            for doc_id, positions in enumerate(substitutions)
            if len(positions) < 3
        ],
    )


def test_small_vocabulary_texts_match_brute_force(cluster):
    rng = Random(1)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "B,", "c"], [5, 3, 1], k=rng.randrange(max_words))
        )

    texts = {doc_id: generate_text(60) for doc_id in range(150)}
    items = {item_id: generate_text(25) for item_id in range(15)}
    overlaps_df = find_benchmark_overlaps(
        documents(cluster, texts), _make_benchmark_df(cluster, items.items())
    )
    assert_scalable(overlaps_df)
    expected = brute_force.find_contaminated_pairs(texts, items)
    assert 50 < len(expected) < 1000
    assert_rows_equal(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_handles_case_punctuation_and_scripts_without_spaces(spark):
    item = generate_sentence(1, 30)
    cjk_item = "次の数列の和を求めよただし初項は一とする"
    texts = {
        1: f"Quiz:\n{item.upper().replace(' ', ' -- ')}",
        2: f"問題{cjk_item}です",
        3: generate_sentence(2, 30),
    }
    summary_df = summarize_contamination(
        documents(spark, texts), _make_benchmark_df(spark, [(8, item), (9, cjk_item)])
    )
    assert_rows_equal(
        summary_df,
        [(1, True, 1, 30, [8]), (2, True, 1, len(cjk_item), [9]), (3, False, 0, 0, [])],
    )


def test_handles_edge_case_rows_in_both_inputs(spark):
    items = [
        (None, EDGE_CASE_TEXTS[4]),
        (1, None),
        (2, ""),
        (3, "endoftext"),
        *[(4, EDGE_CASE_TEXTS[6][-200:])] * 2,
    ]
    decontaminated_df = drop_contaminated(
        make_edge_case_documents(spark), _make_benchmark_df(spark, items)
    )
    assert decontaminated_df.dtypes == make_edge_case_documents(spark).dtypes
    assert_rows_equal(
        decontaminated_df.select("doc_id", "text"),
        [item for item in EDGE_CASE_TEXTS.items() if item[0] not in (4, 6)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert_rows_equal(
        summarize_contamination(
            documents(spark, {}),
            _make_benchmark_df(spark, [(1, generate_sentence(1, 20))]),
        ),
        [],
    )
    assert_rows_equal(
        summarize_contamination(
            documents(spark, {1: generate_sentence(1, 20)}),
            _make_benchmark_df(spark, []),
        ),
        [(1, False, 0, 0, [])],
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = brute_force.find_contaminated_pairs(
        load_sample_texts(small_dir), load_sample_texts(small_dir, "benchmark")
    )
    assert expected
    assert_rows_equal(
        queries.benchmark_contamination(spark, small_dir).selectExpr(
            "doc_id", "explode(item_ids)"
        ),
        expected,
    )
