"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from shelflife.llm.corpus import read_corpus_table
from shelflife.llm.token_files import read_token_files
from shelflife.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    load_sample_texts,
    tokenizer_file,
)
from tests.support import assert_rows_equal, simulate_executor_loss


def _run_stages(docs, data_dir):
    """Run the stages in order and return the texts after each filtering stage, plus the final stage's output."""
    spark, texts_by_stage = docs.sparkSession, []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs, data_dir)
        simulate_executor_loss(spark)
        assert result_df.dtypes == docs.dtypes
        docs = materialize(result_df)
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    return texts_by_stage, encode(spark, docs, data_dir)


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, small_dir, tmp_path):
    (cleaned, deduplicated, decontaminated, sampled), manifest_df = _run_stages(
        read_corpus_table(spark, small_dir, "documents"), small_dir
    )
    assert (
        len(load_sample_texts(small_dir))
        > len(cleaned)
        > len(deduplicated)
        > len(decontaminated)
        > len(sampled)
        > len(decontaminated) / 3
    )
    assert deduplicated == {
        row[0]: cleaned[row[0]]
        for row in brute_force.find_near_duplicate_groups(cleaned, 80)
        if row[3]
    }
    assert (
        decontaminated.keys()
        == deduplicated.keys()
        - dict(
            brute_force.find_contaminated_pairs(
                deduplicated, load_sample_texts(small_dir, "benchmark")
            )
        ).keys()
    )
    assert sampled.items() < decontaminated.items() < deduplicated.items()

    expected = brute_force.token_manifest(sampled, tokenizer_file())
    output_dir = str(tmp_path / "tokens")
    assert_rows_equal(manifest_df, expected)
    assert_rows_equal(corpus_pipeline.run(spark, small_dir, output_dir), expected)
    assert read_token_files(spark, output_dir).count() == len(sampled)


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows_and_empty_input(spark, small_dir, is_empty):
    (*_, decontaminated, sampled), manifest_df = _run_stages(
        documents(spark, {}) if is_empty else make_edge_case_documents(spark), small_dir
    )
    assert decontaminated.keys() == (set() if is_empty else {-3, 4, 5, 6})
    assert_rows_equal(
        manifest_df, brute_force.token_manifest(sampled, tokenizer_file())
    )
