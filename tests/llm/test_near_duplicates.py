"""Test near-duplicate grouping against a brute-force pairwise comparison, using synthetic near-duplicates."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelflife.llm import near_duplicates, queries
from shelflife.llm.minhash import (
    TensoredBanding,
    intersection_sizes,
    compute_shingle_sets,
)
from shelflife.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
)
from tests.support import assert_rows_equal, simulate_executor_loss


def test_hashed_shingles_preserve_set_and_intersection_sizes():
    rng = Random(1)
    fragments = ["a ", "A ", "b\t", "É ", "é ", "\n", "\x0c", "\xa0", "\x1c", "a b "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)
    ] + [generate_sentence(1, 9000)] * 2
    hashed_sets = pa.array(
        [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(
                pa.array(["sliced off", *texts])[1:], 5
            )
        ]
    )
    reference_sets = list(map(brute_force.shingles, texts))
    assert intersection_sizes(hashed_sets, hashed_sets).tolist() == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


@pytest.mark.parametrize("texts", [[""], [" ", ""], ["one"], ["one two", "three"]])
def test_handles_batch_with_fewer_words_than_shingle_size(texts):
    assert [len(shingles) for shingles in compute_shingle_sets(pa.array(texts), 5)] == [
        bool(text.strip()) for text in texts
    ]


def test_false_negative_rate_matches_banding_prediction():
    banding = TensoredBanding(n_halves=6)
    values = np.random.default_rng(1).integers(0, 2**63, (4000, 50), np.uint64)
    n_matching_keys = (
        banding.half_keys(list(values[:, :45]))
        == banding.half_keys(list(values[:, 5:]))
    ).sum(axis=1)
    assert np.mean(n_matching_keys < 2) == pytest.approx(
        banding.miss_chance(0.8), abs=0.025
    )


def test_tensoring_needs_far_fewer_hashes_than_separate_tables():
    banding = TensoredBanding.for_similarity(0.85)
    assert banding.miss_chance(0.85) <= 1e-6
    assert (banding.n_halves * banding.hashes_per_half, banding.n_tables) == (96, 276)


def test_variants_chains_and_threshold_cases_match_brute_force_across_tiles(
    cluster, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    rng = Random(2)
    base_text = generate_sentence(1, 120)
    chain_words = generate_sentence(2, 400).split(" ")
    edits = (rng.sample(range(0, 120, 8), rng.randrange(6)) for _ in range(150))
    variants = [
        replace_words(base_text, positions, rng.choice("xy")) for positions in edits
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    threshold_texts = [
        " ".join(generate_sentence(seed, 104).split(" ")[:n])
        for seed, n in ((3, 104), (3, 89), (4, 104), (4, 88))
    ]
    short_texts = ["Tiny text", "tiny\nTEXT", "tiny text too", "É", "é"]
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 1000),
            variants + chain_texts + threshold_texts + short_texts,
        )
    )

    groups_df = group_near_duplicates(documents(cluster, texts), 85)
    expected = brute_force.find_near_duplicate_groups(texts, 85)
    for _ in range(2):
        assert_rows_equal(groups_df, expected)
        simulate_executor_loss(cluster)


def test_duplicates_and_shared_passages_skip_tile_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    monkeypatch.setattr(
        near_duplicates, "_links_within_tiles", lambda *_: pytest.fail("a tile is left")
    )
    base_text = generate_sentence(1, 140)
    variants = [
        replace_words(
            base_text, range(10 + n % 20, 130, 120 // (1 + n % 4)), f"own{n}_"
        )
        for n in range(1200)
    ]
    shared_passage_texts = [
        f"{generate_sentence(2, 60)} {generate_sentence(100 + n, 15)}"
        for n in range(600)
    ]
    groups_df = group_near_duplicates(
        documents(
            spark, dict(enumerate([base_text] * 900 + variants + shared_passage_texts))
        ),
        85,
    )
    assert_rows_equal(
        groups_df.groupBy("component_id").count().filter("count > 1"), [(0, 900 + 600)]
    )


def test_sample_documents_match_brute_force(spark, medium_dir):
    expected = brute_force.find_near_duplicate_groups(load_sample_texts(medium_dir), 85)
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_dir), expected)


def test_deduplicates_edge_case_rows_and_preserves_schema(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.dtypes == make_edge_case_documents(spark).dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [item for item in EDGE_CASE_TEXTS.items() if item[0] != 3],
    )


def test_empty_input_produces_no_groups(spark):
    assert_rows_equal(group_near_duplicates(documents(spark, {})), [])
