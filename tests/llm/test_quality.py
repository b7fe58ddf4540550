"""Test line filters, document quality metrics and verdicts, using synthetic navigation, boilerplate and spam lines."""

from random import Random

import pytest
from pyspark.sql import functions as F

from shelflife.llm import queries
from shelflife.llm.quality import (
    METRICS,
    QualityRules,
    clean_documents,
    classify_lines,
    with_quality,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
)
from tests.support import assert_rows_equal, physical_plan

FAULT_CASES = [
    ("Home | News | About us | Contact", "navigation"),
    ("« Previous page", "navigation"),
    ("The pipe in a | b hands the output of one program to the next.", None),
    ("We use cookies to improve this site.", "boilerplate"),
    (f"The court read the privacy policy. {generate_sentence(1, 40)}", None),
    ("", None),
    ("a heading without a full stop", "punctuation"),
    ("BUY!!! NOW!!! $$$ CHEAP$$$.", "punctuation"),
    ("He said: “It ends in a quotation.”\r", None),
    ("これは文です。次の文", None),
    ("Yes.", None),
    ("Yes.", None),
    ("This line comes twice in the text.", None),
    ("This line comes twice in the text.", "boilerplate"),
]


def test_classifies_each_line_by_first_failed_rule(spark):
    docs = documents(spark, {1: "\n".join(line for line, _ in FAULT_CASES)})
    assert [
        entry[1:] for entry in docs.select(classify_lines(F.col("text"))).first()[0]
    ] == FAULT_CASES
    expected_text = "\n".join(
        line for line, failed_rule in FAULT_CASES if not failed_rule
    )
    assert_rows_equal(
        clean_documents(docs), [(1, expected_text, "en", "web", len(expected_text))]
    )


def test_metrics_match_brute_force_on_random_texts(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é😀",
        "\n",
        "\n",
        "\t",
        "\x0b",
        "\r",
        "\xa0",
        "\x1c",
        "#",
        "<|>",
        "a a a ",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(60)))
        for doc_id in range(500)
    }
    metrics_df = with_quality(documents(spark, texts)).select(
        "doc_id", *METRICS, "base_failed"
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *brute_force.compute_quality_metrics(text))
            for doc_id, text in texts.items()
        ],
    )


def test_keeps_documents_exactly_at_threshold(spark):
    body = generate_sentence(1, 20)
    repeated_phrase = "one two three four five"
    texts = {
        1: generate_sentence(1, 10),
        2: f"{body}\n{'x' * (len(body) - 1)}",
        3: f"{repeated_phrase} {generate_sentence(1, 40)} {repeated_phrase}",
        -1: generate_sentence(1, 9),
        -2: f"{body}\n{'x' * len(body)}",
        -3: f"{repeated_phrase} {generate_sentence(1, 39)} {repeated_phrase}",
    }
    assert_rows_equal(
        with_quality(documents(spark, texts)).select("doc_id", "kept"),
        [(doc_id, doc_id > 0) for doc_id in texts],
    )


def test_accepts_empty_phrase_lists(spark):
    rules = QualityRules(navigation_labels=(), boilerplate_phrases=(), min_words=1)
    assert_rows_equal(
        clean_documents(documents(spark, {1: "We use cookies."}), rules).select("text"),
        [("We use cookies.",)],
    )


def test_evaluates_every_edge_case_row_and_preserves_schema(spark):
    docs = make_edge_case_documents(spark)
    assert with_quality(docs).count() == docs.count()
    cleaned_df = clean_documents(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "kept.made"),
        [(doc_id, "up") for doc_id in (-3, 3, 4, 4, 5, 5, 6, None)],
    )
    assert cleaned_df.filter("doc_id = 6").first().text == EDGE_CASE_TEXTS[6]
    assert_rows_equal(clean_documents(documents(spark, {})), [])


def test_verdicts_match_quality_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in load_sample_texts(medium_dir).items()
    ]
    assert_rows_equal(verdicts_df.select("doc_id", *METRICS, "base_failed"), expected)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label == pytest.approx({0: 0, 1: 1}, abs=0.02)


def test_cleaning_avoids_shuffle_and_evaluates_udf_once(spark, small_dir):
    plan = physical_plan(
        clean_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
