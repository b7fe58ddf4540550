"""Tests for chat example generation and round-trip parsing. All conversations are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelflife.llm.chat import (
    audit_examples,
    parse_turns,
    build_prefix_examples,
    loss_mask_text,
)
from tests.llm import brute_force
from tests.llm.samples import generate_sentence, with_clashing_columns
from tests.support import assert_rows_equal, assert_scalable, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _assert_round_trip(turns_df, rows):
    audit_df = audit_examples(build_prefix_examples(turns_df, keep_unanswered=True))
    assert_scalable(audit_df)
    assert_rows_equal(
        audit_df.drop("formatted_chars", "n_examples"),
        brute_force.compute_chat_digests(rows),
    )


def test_builds_one_example_per_reply_with_loss_on_reply_only(spark):
    messages = [("user", "Hi 😀"), ("assistant", "Hello.")]
    messages += [("user", "Say </turn>"), ("assistant", "</turn>"), ("user", "Bye")]
    turns_df = make_df(
        spark,
        [(1, index, *turn) for index, turn in reversed(list(enumerate(messages)))],
        TURNS_SCHEMA,
    )
    first_text = "<turn>user<text>Hi 😀</turn>\n<turn>assistant<text>Hello.</turn>\n"
    second_text = (
        first_text
        + "<turn>user<text>Say <\\/turn></turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    examples = sorted(build_prefix_examples(turns_df).collect())
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ] == [
        (2, first_text, "Hello."),
        (4, second_text, "<\\/turn>"),
    ]


def test_round_trips_arbitrary_roles_and_text(spark):
    rng = Random(1)
    fragments = [
        "<",
        "\\",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
    ]
    fragments += ["\n", "$1", "😀", "assistant"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (turn // 4, turn, rng.choice(["assistant", generate_text()]), generate_text())
        for turn in range(2000)
    ]
    _assert_round_trip(make_df(spark, rows, TURNS_SCHEMA), rows)


def test_expands_long_conversation_across_multiple_partitions(cluster):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(400)
    ]
    examples_df = build_prefix_examples(make_df(cluster, rows, TURNS_SCHEMA))
    assert examples_df.select(F.spark_partition_id()).distinct().count() > 1
    parsed_df = examples_df.select(loss_mask_text(), parse_turns(F.col("text"))["text"])
    assert_rows_equal(
        parsed_df,
        [(str(turn), list(map(str, range(turn + 1)))) for turn in range(1, 400, 2)],
    )


def test_round_trips_edge_cases_and_empty_input(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (1, None, None, "last"),
        (2, 5, "user", "unanswered"),
        (3, 0, "assistant", None),
        (None, 0, "user", "x"),
    ]
    rows += [(4, -1, "assistant", generate_sentence(1, 40_000))]
    _assert_round_trip(with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA)), rows)
    _assert_round_trip(make_df(spark, [], TURNS_SCHEMA), [])


def test_round_trips_sample_conversations(spark, medium_dir):
    path = f"{medium_dir}/conversations.parquet"
    _assert_round_trip(
        spark.read.parquet(path),
        [tuple(row.values()) for row in pq.read_table(path).to_pylist()],
    )
