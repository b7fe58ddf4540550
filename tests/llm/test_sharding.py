"""Test sharding by extendible hashing against a recursive reference implementation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from shelflife.llm import queries
from shelflife.llm.sharding import (
    address,
    build_shard_directory,
    with_shard,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    load_sample_texts,
)
from tests.support import assert_rows_equal, before_each_write, physical_plan

pytestmark = pytest.mark.usefixtures("native")

TEXTS = {
    doc_id: "é" * Random(doc_id).choice([0, 5, 25, 50, 250]) for doc_id in range(300)
} | {300: "x" * 5000}


def _expected_shards(sizes_by_hash, max_bytes, prefix=""):
    bucket = {
        hash_bits: size
        for hash_bits, size in sizes_by_hash.items()
        if hash_bits.startswith(prefix)
    }
    total_bytes = sum(bucket.values())
    if total_bytes > max_bytes and len(bucket) > 1:
        return _expected_shards(bucket, max_bytes, prefix + "0") + _expected_shards(
            bucket, max_bytes, prefix + "1"
        )
    return (
        [
            (
                f"s{prefix}",
                prefix,
                len(prefix),
                len(bucket),
                total_bytes,
                total_bytes > max_bytes,
            )
        ]
        if bucket
        else []
    )


@pytest.mark.parametrize("bits_per_pass", [3, 10])
def test_only_oversized_buckets_are_split(spark, bits_per_pass):
    docs = documents(spark, TEXTS)
    expected = _expected_shards(
        dict(docs.select(address(docs.doc_id), F.octet_length("text")).collect()), 1000
    )
    assert len({depth for _, _, depth, *_ in expected}) > 3 and any(
        row[4] == 1000 for row in expected
    )
    assert_rows_equal(build_shard_directory(docs, 1000, bits_per_pass), expected)


def test_writes_one_file_per_shard_matching_directory(cluster, tmp_path):
    stored_df, directory_df = write_shards(
        documents(cluster, TEXTS), str(tmp_path), max_bytes=4000
    )
    assert_rows_equal(stored_df.select("doc_id", "text"), TEXTS.items())
    shard_sizes_df = stored_df.groupBy("shard").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    assert_rows_equal(
        shard_sizes_df, directory_df.select("shard", "n_docs", "n_bytes").collect()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == directory_df.count()
    assert_rows_equal(
        with_shard(stored_df.select("doc_id"), directory_df),
        stored_df.select("doc_id", "shard").collect(),
    )


def test_shuffles_text_once_when_directory_cannot_be_broadcast(cluster, tmp_path):
    writes = []
    with before_each_write(lambda df: writes.append((df.columns, physical_plan(df)))):
        write_shards(documents(cluster, TEXTS), str(tmp_path), max_bytes=4000)
    [plan] = [plan for columns, plan in writes if "text" in columns]
    # Expect one shuffle for the documents and one for the shard directory.
    assert plan.count("Exchange") == 2, plan


def test_join_with_large_directory_preserves_other_columns(cluster):
    docs = make_edge_case_documents(cluster)
    sharded_df = with_shard(docs, build_shard_directory(docs))
    assert_rows_equal(sharded_df.drop("shard"), docs.drop("shard").collect())


def test_adding_document_changes_only_its_shard(spark):
    before_df, after_df = (
        build_shard_directory(documents(spark, TEXTS | new_texts), 4000)
        for new_texts in ({}, {999: "x" * 3999})
    )
    [changed_shard] = before_df.subtract(after_df).collect()
    assert all(
        row.prefix.startswith(changed_shard.prefix)
        for row in after_df.subtract(before_df).collect()
    )


def test_handles_edge_case_rows(spark, tmp_path):
    stored_df, directory_df = write_shards(
        make_edge_case_documents(spark), str(tmp_path), max_bytes=2000
    )
    assert sorted(stored_df.columns) == sorted(make_edge_case_documents(spark).columns)
    assert_rows_equal(stored_df.select("doc_id", "text"), EDGE_CASE_TEXTS.items())
    assert_rows_equal(
        stored_df.join(directory_df.filter("oversized"), "shard").select("doc_id"),
        [(6,)],
    )
    assert_rows_equal(
        with_shard(make_edge_case_documents(spark), directory_df)
        .filter("shard IS NULL")
        .select("doc_id"),
        [(None,)],
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert [df.count() for df in write_shards(documents(spark, {}), str(tmp_path))] == [
        0,
        0,
    ]


def test_every_sample_document_is_stored(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in load_sample_texts(small_dir).items()
    ]
    assert_rows_equal(
        queries.document_shards(spark, small_dir).select("doc_id", "n_bytes"), expected
    )
