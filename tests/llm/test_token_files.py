"""Test that token IDs round-trip through ORC and that the files support split reads and predicate pushdown."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyarrow import orc

from shelflife.llm import encoding, queries
from shelflife.llm.token_files import (
    OrcLayout,
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
    tokenizer_file,
)
from tests.support import assert_rows_equal, records_read, settings


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_KNOWN_BYTES", 50_000)
    rng = Random(1)
    # Build synthetic strings from characters that trigger pre-tokenization edge cases.
    fragments = [
        *"  \n\n\t\ras1.!'é—字😀\0\x1c\x85\xa0\u2003\u3000",
        "ll",
        "<|endoftext|>",
    ]
    encoder = encoding.TextEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), end_id=0
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    actual = [
        ids
        for start in range(0, 6000, 1000)
        for ids in encoder.encode(pa.array(texts)[start : start + 1000])
    ]
    expected = brute_force.tokenize_texts(dict(enumerate(texts)), tokenizer_file(name))
    assert [ids.as_py() for ids in actual] == list(expected.values())


def test_files_are_sorted_by_doc_id_and_readable_by_pyarrow(cluster, tmp_path):
    texts = {
        doc_id: generate_sentence(doc_id, doc_id % 30)
        for doc_id in Random(2).sample(range(-300, 300), 200)
    }
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(cluster, texts),
        str(output_dir),
        layout=OrcLayout(text_bytes_per_file=5000),
    )
    files = sorted(output_dir.glob("*.orc"))
    rows = [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 2
    assert rows == list(brute_force.tokenize_texts(texts, tokenizer_file()).items())
    assert_rows_equal(
        build_token_manifest(cluster, str(output_dir)),
        brute_force.token_manifest(texts, tokenizer_file()),
    )


def test_stripes_are_read_in_parallel_and_point_lookups_skip_row_groups(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    layout = OrcLayout(stripe_bytes=1 << 16, rows_per_index_entry=1000)
    write_token_files(
        documents(spark, {2 * i: generate_sentence(i, 8) for i in range(20_000)}),
        output_dir,
        layout=layout,
    )
    [orc_file] = map(orc.ORCFile, Path(output_dir).glob("*.orc"))
    assert orc_file.nstripes > 3 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        partition_counts_df = (
            read_token_files(spark, output_dir)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        counts = [row["count"] for row in partition_counts_df.collect()]
    assert len(counts) > 3 and sum(counts) == 20_000

    def measure_lookup(doc_id):
        with records_read(spark) as get_records_read:
            n_found = len(
                read_token_files(spark, output_dir)
                .filter(f"doc_id = {doc_id}")
                .collect()
            )
        return n_found, get_records_read()

    n_found, n_read = measure_lookup(30_002)
    assert n_found == 1 and n_read <= 1000
    assert measure_lookup(30_003) == (
        0,
        0,
    ), "only the Bloom filter can rule out an id inside the stored range"


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, is_empty):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, {}) if is_empty else make_edge_case_documents(spark),
        output_dir,
        tokenizer_file(),
    )
    expected = brute_force.token_manifest(
        {} if is_empty else EDGE_CASE_TEXTS, tokenizer_file()
    )
    assert_rows_equal(build_token_manifest(spark, output_dir), expected)


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = brute_force.token_manifest(
        load_sample_texts(small_dir), tokenizer_file()
    )
    assert_rows_equal(queries.token_manifest(spark, small_dir), expected)
