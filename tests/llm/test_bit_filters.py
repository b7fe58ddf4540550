"""Test that Bloom filters have no false negatives at any load, and few false positives until saturated."""

import pytest
from pyspark.sql import functions as F

from shelflife.llm.bit_filters import apply_bloom_filter, build_bloom_predicate

N_NON_MEMBERS = 50_000


@pytest.mark.parametrize(
    ("n_members", "max_others"),
    [(0, 0), (2000, N_NON_MEMBERS // 500), (2_000_000, N_NON_MEMBERS)],
)
def test_bloom_filter_has_no_false_negatives(spark, n_members, max_others):
    input_df = spark.range(-N_NON_MEMBERS, n_members)
    members_df = spark.range(n_members)
    key_hash = F.xxhash64("id")
    for filtered_df in (
        apply_bloom_filter(input_df, members_df, key_hash),
        input_df.filter(build_bloom_predicate(members_df, key_hash)(key_hash)),
    ):
        n_true_positives, n_false_positives = filtered_df.agg(
            F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
        ).first()
        assert n_true_positives == n_members and n_false_positives <= max_others
