"""Test suffix arrays, run merging and repeated-span removal against naive sorting and counting on synthetic texts."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries
from shelflife.llm.batches import get_byte_buffers
from shelflife.llm.repeats import remove_repeats
from shelflife.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_matches,
    encode_shard_symbols,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
)
from tests.support import assert_rows_equal, simulate_executor_loss

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 40]), max_size=12
).map(b"".join)


@settings(deadline=None, derandomize=True)
@given(st.lists(STRINGS, min_size=1, max_size=6))
def test_suffix_and_lcp_arrays_match_brute_force(strings):
    symbols = encode_shard_symbols(*get_byte_buffers(pa.array(strings, pa.binary())))
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted(suffixes)], sorted(suffixes))
    ]
    assert build_lcp_array(symbols, suffix_array).tolist() == expected


def test_sorts_suffixes_when_shard_is_too_large_for_packed_keys():
    data = np.random.default_rng(1).integers(0, 200, 2**21, np.uint8)
    data[-1000:] = data[:1000]
    content = data.tobytes()
    suffix_array = build_suffix_array(
        encode_shard_symbols(data, np.array([0, len(data)]))
    )
    prefixes = [
        content[start : start + 1001] for start in suffix_array[:100_000].tolist()
    ]
    assert prefixes == sorted(prefixes)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.sets(st.text("ab\0", min_size=3, max_size=3), min_size=1), max_size=9)
)
def test_merge_finds_all_windows_shared_across_runs(window_sets):
    record_dtype = np.dtype([("window", "S3"), ("place", "i8")])
    windows = [window for window_set in window_sets for window in sorted(window_set)]
    positions = iter(range(len(windows)))
    runs = [
        np.array(
            [(window, next(positions)) for window in sorted(window_set)], record_dtype
        )
        for window_set in window_sets
    ]
    matched_positions = {
        position
        for matches in find_cross_run_matches(runs)
        for position in matches["place"]
    }
    assert matched_positions == {
        position for position, window in enumerate(windows) if windows.count(window) > 1
    }


def _assert_matches_brute_force(result_df, texts, length):
    rows = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept_bytes)
        for row in result_df.collect()
    ]
    assert sorted(rows) == sorted(brute_force.remove_repeated_spans(texts, length))


@pytest.mark.parametrize(
    ("length", "shard_bytes", "slice_segments"),
    [(8, 200, 3), (21, 1, 1), (50, 3000, 4)],
)
def test_finds_repeats_regardless_of_shard_boundaries(
    cluster, length, shard_bytes, slice_segments
):
    rng = Random(length)
    fragments = [
        "a",
        "b",
        "é",
        "\0",
        "ab" * 9,
        generate_sentence(1, 3),
        generate_sentence(2, 9),
    ]
    texts = {
        doc_id: generate_sentence(doc_id, 2).join(
            rng.choices(fragments, k=rng.randrange(9))
        )
        for doc_id in range(80)
    }
    result_df = remove_repeats(
        documents(cluster, texts), length, shard_bytes, slice_segments
    )
    _assert_matches_brute_force(result_df, texts, length)


def test_repeat_removal_boundary_conditions(spark):
    base_text = generate_sentence(1, 400).replace("é", "z")
    texts = {
        **{
            1: f"<{base_text[:200]}>",
            2: f"({base_text[:200]})",
            3: f"<{base_text[300:499]}>",
            4: f"({base_text[300:499]})",
        },
        **{5: base_text[600:700], 6: base_text[700:800], 7: base_text[600:800]},
        **{8: "=" * 200, 9: "-" * 201, 10: "xyz" * 30_000, 11: base_text[900:1100] * 2},
        **{12: f"{base_text[1200:1399]}é", 13: f"{base_text[1200:1399]}è"},
    }
    result_df = remove_repeats(documents(spark, texts).coalesce(1))
    _assert_matches_brute_force(result_df, texts, 200)
    simulate_executor_loss(spark)
    modified_texts = {row.doc_id: row.text for row in result_df.collect() if row.spans}
    assert modified_texts == {
        1: "<>",
        2: "()",
        9: "",
        10: "",
        11: "",
        12: "\ufffd",
        13: "\ufffd",
    }


def test_removes_frequent_passage_across_shards(cluster):
    passage = generate_sentence(0, 25)
    texts = {
        doc_id: f"{generate_sentence(doc_id, 12)} {passage} {generate_sentence(1000 + doc_id % 290, 12)}"
        for doc_id in range(1, 301)
    }
    _assert_matches_brute_force(
        remove_repeats(documents(cluster, texts), shard_bytes=5000, slice_segments=16),
        texts,
        200,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    _assert_matches_brute_force(
        remove_repeats(make_edge_case_documents(spark)), EDGE_CASE_TEXTS, 200
    )
    assert_rows_equal(remove_repeats(documents(spark, {})), [])


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force.remove_repeated_spans(
            load_sample_texts(small_dir), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)
