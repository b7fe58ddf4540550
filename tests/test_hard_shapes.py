"""Tests comparing heavily optimized queries with their brute-force definitions on adversarial input."""

from datetime import datetime, timedelta
from random import Random

import pytest

from shelflife.operators import titles
from shelflife.plans.directory import discover_queries
from tests.support import assert_matches_sql_definition, make_df, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory):
    """Write a lineage graph with cycles of varying length, attached subtrees, and deep rooted and orphaned chains."""
    rng = Random(5)
    uids = iter(f"u{number}" for number in rng.sample(range(10_000), 10_000))
    parent_by_uid = {}
    for length in (1, 1, 2, 3, 4, 5, 8, 12, 37):
        cycle = [next(uids) for _ in range(length)]
        parent_by_uid.update(zip(cycle, cycle[1:] + cycle[:1]))
    for chain_parent in (None, "gone", "", cycle[0]):
        chain = [next(uids) for _ in range(rng.randint(5, 20))]
        parent_by_uid.update(zip(chain, [chain_parent, *chain]))
    for _ in range(300):
        parent_by_uid[next(uids)] = rng.choice(list(parent_by_uid)[1:])
    long_chain = [next(uids) for _ in range(150)]
    parent_by_uid.update(zip(long_chain, [cycle[9], *long_chain]))

    assets = [
        {
            "uid": uid,
            "parent_uid": parent_uid,
            "datasetinformation_agency": rng.choice(
                [None, "", None, "", None, "A", uid]
            ),
            "type": "dataset",
            "derived_view": rng.random() < 0.2,
            "update_updatefrequency": "Daily",
            "last_data_updated_date": (
                "2020-01-01" if rng.random() < 0.08 else "2024-06-30"
            ),
        }
        for uid, parent_uid in parent_by_uid.items()
    ]
    rules = [{"frequency_label": "Daily", "prod_limit_hours": 25}]
    data_dir = tmp_path_factory.mktemp("tangle")
    return write_tables(
        data_dir, asset_inventory=assets, release_tracker=[], cadence_rules=rules
    )


@pytest.mark.parametrize("n_common", [0, 8])
def test_unrelated_long_titles_produce_few_candidate_pairs(spark, n_common):
    rng, n_titles = Random(11), 4000
    vocabulary = [f"w{number}" for number in range(300)]
    common_words = [f"c{number}" for number in range(n_common)]

    def make_df_for(id_column):
        rows = [
            ("A", str(n), sorted(common_words + rng.sample(vocabulary, 15 - n_common)))
            for n in range(n_titles)
        ]
        return make_df(
            spark, rows, f"agency string, {id_column} string, words array<string>"
        )

    assert (
        titles.find_candidate_pairs(
            titles.build_long_word_sets(make_df_for("dataset"), make_df_for("asset"))
        ).count()
        < n_titles
    )


def test_row_count_drops_on_hot_key_with_late_or_no_recovery(cluster, tmp_path):
    rng = Random(7)
    start = datetime(2024, 4, 1)
    exponent = 30.0
    updates = []
    for update_id in range(4000):
        exponent = min(max(exponent + rng.choice([-1.1, 0, 0.2, 0.4, 0.5]), 5), 62)
        updated_at = start + timedelta(
            seconds=update_id // 7 if update_id < 3000 else 500
        )
        uid = rng.choice(["feed"] * 9 + [f"u{update_id % 5}"])
        row = {
            "update_id": update_id,
            "uid": uid,
            "updated_at": updated_at,
            "received_at": start,
        }
        updates.append(row | {"row_count": int(2**exponent)})
    data_dir = write_tables(
        tmp_path, asset_updates=rng.sample(updates, len(updates)) + updates[:1] * 2000
    )
    assert (
        assert_matches_sql_definition(
            QUERIES["row_count_drops"](cluster, data_dir), "row_count_drops", data_dir
        )
        > 500
    )
