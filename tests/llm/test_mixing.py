"""Test that raking meets all feasible marginal targets and that sampling follows the resulting probabilities."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from shelflife.llm import mixing, queries
from shelflife.llm.mixing import MixtureConfig, rake, sample_mixture, with_sampling
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support import assert_rows_equal, make_df, physical_plan

CODES = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
UNIFORM_TARGETS = [np.ones(2), np.ones(2)]
LABELLED_SCHEMA = "doc_id long, text string, lang string, source string"


def _compute_shares(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    token_counts = np.array([400, 100, 100, 100])
    assert token_counts * rake(
        token_counts, CODES, UNIFORM_TARGETS, 60
    ) == pytest.approx([20, 10, 10, 20], abs=1e-4)


def test_raking_caps_cell_probability_at_one():
    token_counts = np.array([400, 100, 100, 10])
    assert token_counts * rake(
        token_counts, CODES, UNIFORM_TARGETS, 160
    ) == pytest.approx([10, 70, 70, 10], abs=1e-3)


def test_undersized_category_is_fully_sampled_and_shortfall_redistributed():
    token_counts = np.array([10, 500, 1000])
    assert token_counts * rake(
        token_counts, [np.arange(3)], [np.ones(3)], 310
    ) == pytest.approx([10, 150, 150])


def test_conflicting_targets_warn_and_prioritize_first_dimension():
    with pytest.warns(UserWarning, match="cannot all be met"):
        probabilities = rake(
            np.array([100, 100]),
            [np.arange(2)] * 2,
            [np.array([1.0, 3.0]), np.ones(2)],
            40,
        )
    assert probabilities == pytest.approx([0.1, 0.3])


def test_sample_matches_targets_in_all_three_dimensions(spark):
    rng, rows = Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "spam", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                "word " * rng.randrange(40 if source == "books" else 20),
                lang,
                source,
                doc_id % 2,
            )
        )
    docs = make_df(
        spark, rows, "doc_id long, text string, lang string, source string, theme int"
    )
    targets = {
        "source": {"web": 0.4, "books": 0.5, "spam": 0, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.3, "1": 0.7},
    }
    config = MixtureConfig(targets, keep_share=0.3, topic_column="theme")

    sampling_rows = with_sampling(docs, config).collect()
    for dimension, weights in targets.items():
        assert _compute_shares(
            sampling_rows, dimension, "probability"
        ) == pytest.approx(weights, abs=1e-5)
        assert _compute_shares(sampling_rows, dimension, "sampled") == pytest.approx(
            weights, abs=0.02
        )
    assert sum(
        row.n_tokens * row.probability for row in sampling_rows
    ) == pytest.approx(0.3 * sum(r.n_tokens for r in sampling_rows))
    resampled_df = sample_mixture(docs.repartition(5), config)
    assert_rows_equal(
        resampled_df.select("doc_id"),
        [(row.doc_id,) for row in sampling_rows if row.sampled],
    )


def test_default_targets_smooth_shares_without_shuffling_text(spark, medium_dir):
    sampling_df = queries.mixture_draws(spark, medium_dir)
    assert "Exchange hashpartitioning" not in physical_plan(sampling_df)
    rows = sampling_df.selectExpr("*", "1 AS whole").collect()
    for dimension in ("source", "lang", "topic"):
        sqrt_shares = {
            value: share**0.5
            for value, share in _compute_shares(rows, dimension, "whole").items()
            if value
        }
        actual_shares = _compute_shares(rows, dimension, "probability")
        for value, sqrt_share in sqrt_shares.items():
            assert actual_shares[value] == pytest.approx(
                sqrt_share / sum(sqrt_shares.values()), abs=0.002
            )


def _make_skewed_corpus(spark):
    """Build a synthetic corpus where one source has 1/3 of the tokens and 200 others have 1/300 each."""
    sources = ["hot"] * 100 + [f"small{i}" for i in range(200)]
    return make_df(
        spark,
        [(doc_id, "a b c", "en", source) for doc_id, source in enumerate(sources)],
        LABELLED_SCHEMA,
    )


@pytest.mark.parametrize("in_numpy", [True, False])
def test_long_tail_sources_get_individual_targets(spark, monkeypatch, in_numpy):
    if not in_numpy:
        monkeypatch.setattr(mixing, "MAX_NUMPY_BYTES", 0)
    actual_shares = _compute_shares(
        with_sampling(_make_skewed_corpus(spark)).collect(), "source", "probability"
    )
    assert actual_shares.pop("hot") == pytest.approx(10 / 210)
    assert list(actual_shares.values()) == pytest.approx([1 / 210] * 200)


def test_rare_language_is_upweighted_to_its_target(spark):
    docs = make_df(
        spark,
        [(1, "a " * 996, "en", "web"), (2, "a " * 4, "cy", "web")],
        LABELLED_SCHEMA,
    )
    actual_shares = _compute_shares(
        with_sampling(docs, MixtureConfig(keep_share=0.05)).collect(),
        "lang",
        "probability",
    )
    assert actual_shares["cy"] == pytest.approx(2 / (2 + 996**0.5))


def test_spark_and_numpy_raking_produce_same_probabilities(cluster, monkeypatch):
    token_counts = {
        ("en", "web"): 800,
        ("de", "web"): 401,
        ("en", None): 400,
        ("de", None): 200,
        ("en", ""): 1,
        ("fr", "web"): 50,
        ("en", "blank"): 0,
    }
    docs = make_df(
        cluster,
        [
            (doc_id, "a " * n, *cell)
            for doc_id, (cell, n) in enumerate(token_counts.items())
        ],
        LABELLED_SCHEMA,
    )
    config = MixtureConfig({"lang": {"en": 1, "de": 1}}, keep_share=0.2)
    expected = with_sampling(docs, config).collect()
    assert [row.probability for row in sorted(expected)[4:6]] == [1, 0]
    monkeypatch.setattr(mixing, "MAX_NUMPY_BYTES", 0)
    monkeypatch.delattr(mixing, "rake")
    assert_rows_equal(with_sampling(docs, config), expected)


def test_samples_edge_case_documents_once_and_preserves_schema(spark):
    sampled_df = sample_mixture(
        make_edge_case_documents(spark), MixtureConfig(keep_share=1)
    )
    assert sampled_df.dtypes == make_edge_case_documents(spark).dtypes
    assert_rows_equal(sampled_df.select("doc_id", "text"), EDGE_CASE_TEXTS.items())


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_samples_nothing_when_corpus_has_no_tokens(spark, texts):
    sampling_df = with_sampling(documents(spark, texts))
    assert_rows_equal(
        sampling_df.select("doc_id", "n_tokens", "sampled"),
        [(doc_id, 0, False) for doc_id in texts],
    )
