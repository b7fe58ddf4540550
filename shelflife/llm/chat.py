"""Convert conversations into training examples: one per assistant turn, with all preceding turns as context.

Each turn is serialized as `<turn>role<text>text</turn>` plus a newline. If a role or text contains one of these three
markers, it is escaped by inserting a backslash after the `<`, even if it already looks escaped. All other text is
unchanged, so every example parses back to its original turns. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import evaluate_once
from shelflife.llm.corpus import text_or_empty

TRAINED_ROLE = "assistant"
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# Examples from a long conversation are distributed across tasks in chunks of this many turns.
TURNS_PER_TASK = 32

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    """Escape all turn markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to recover the original text."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def loss_mask_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn, with a loss mask covering only that reply.

    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty. Rows with a null `conv_id` are dropped, and extra columns are ignored.
    The last example contains the entire conversation, so each conversation must fit in one row. Total output size
    is quadratic in conversation length, so examples are generated one at a time and across multiple tasks.

    Args:
        turns: Rows with `conv_id`, `turn`, `role` and `text`.
        keep_unanswered: Also emit a final example, with an empty mask, if a conversation does not end with a reply.

    Returns:
        `conv_id`, `n_turns` (turns in the example), `is_complete` (whether it covers the whole conversation),
        the formatted `text`, and the loss mask as the code point range [`loss_start`, `loss_end`).
    """
    role = text_or_empty("role")
    text = text_or_empty()
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    conversations = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.collect_list(turn).alias("turns"))
    )

    def format_turn(turn: Column) -> Column:
        body = escape(turn["text"])
        formatted = F.concat(
            F.lit(TURN_START),
            escape(turn["role"]),
            F.lit(TEXT_START),
            body,
            F.lit(TURN_END),
        )
        n_loss_chars = F.when(turn["role"] == TRAINED_ROLE, F.length(body))
        return F.struct(formatted.alias("written"), n_loss_chars.alias("n_trained"))

    chunk_start = F.col("first")
    chunks = (
        conversations.select(
            "conv_id",
            evaluate_once(F.transform(F.sort_array("turns"), format_turn)).alias(
                "turns"
            ),
        )
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("turns"), F.lit(TURNS_PER_TASK))),
        )
        .withColumns(
            {
                "n_all": F.size("turns"),
                "turns": F.slice("turns", 1, chunk_start + TURNS_PER_TASK - 1),
            }
        )
        .repartition("conv_id", "first")
    )
    n_turns = F.col("n_turns")
    n_loss_chars = F.element_at("turns", n_turns)["n_trained"]
    is_complete = n_turns == F.col("n_all")
    examples = (
        chunks.withColumn(
            "n_turns", F.explode(F.sequence(chunk_start, F.size("turns")))
        )
        .filter(n_loss_chars.isNotNull() | (is_complete & F.lit(keep_unanswered)))
        .withColumn(
            "text", F.array_join(F.slice(F.col("turns")["written"], 1, n_turns), "")
        )
    )
    loss_end = F.length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "n_turns",
        is_complete.alias("is_complete"),
        "text",
        (loss_end - F.zeroifnull(n_loss_chars)).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums for reconciling examples with their source conversations.

    Args:
        examples: Output of `build_prefix_examples` with `keep_unanswered=True`.

    Returns:
        One row per conversation: `conv_id`; `n_turns`; `turns_sha256`, over each turn's newline-terminated role and
        text; `loss_chars` and `loss_sha256`, over all masked text in order; `formatted_chars`, summed across
        examples; and `n_examples`.
    """
    parsed = examples.groupBy("conv_id").agg(
        F.any_value(
            F.when(F.col("is_complete"), parse_turns(F.col("text"))), True
        ).alias("turns"),
        F.sort_array(
            F.collect_list(F.struct("n_turns", loss_mask_text().alias("text")))
        ).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(F.col("replies")["text"], "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("replies").cast("long").alias("n_examples"),
    )
