"""Small synthetic corpora for the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    "count",
    "kept",
    "shard",
    "topic",
    "n_tokens",
    "sampled",
    "row",
    "entry",
    "data",
    "seed",
    "label",
    "turns",
    "first",
    "_place_0",
    "_draw_0",
    "_lines_0",
    "_slot_0",
    "_entry_0",
    "_salt_0",
    "a.b",
)


def generate_sentence(seed: int, n_words: int) -> str:
    """Generate a sentence of random words. Sentences from different seeds have almost no overlap."""
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdefghé", k=rng.randint(3, 8)))
            for _ in range(n_words)
        )
        + "."
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words, positions = text.split(" "), set(positions)
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("made"), F.lit("up")) for name in CLASHING_NAMES}
    )


# The expected texts after deduplicating `make_edge_case_documents` by document id.
EDGE_CASE_TEXTS = {
    -3: generate_sentence(1, 60),
    0: None,
    1: "",
    2: " \t\n",
    3: generate_sentence(1, 60),
    4: generate_sentence(2, 60),
    5: "A " + generate_sentence(3, 60),
    6: generate_sentence(4, 40_000),
    2**62: "😀 \0 <|endoftext|>",
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, duplicate rows and ids, and column name collisions."""
    extra_rows = [
        (4, EDGE_CASE_TEXTS[4]),
        (5, "Z " + generate_sentence(5, 60)),
        (5, None),
        (None, generate_sentence(6, 60)),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*extra_rows, *EDGE_CASE_TEXTS.items()]
    ]
    return with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def load_sample_texts(data_dir: str, table: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
