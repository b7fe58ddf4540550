"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest
from shelflife.plans.definitions import load_sql_definition
from shelflife.plans.history.queries import approx_column_profile
from shelflife.plans.quantity.queries import approx_size_age_quantiles
from shelflife.sources.schemas import INVENTORY_COLUMNS
from tests.support import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_column_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, data_dir
):
    exact_stats = {}
    with connect_duckdb(data_dir) as connection:
        for column in INVENTORY_COLUMNS:
            column_stats = connection.sql(f"""
                SELECT snapshot_id, count(*), count(*) - count({column}),
                    count(*) FILTER ({column}::VARCHAR = ''), count(DISTINCT {column})
                FROM inventory_snapshots GROUP BY snapshot_id
            """)
            exact_stats.update(
                {(row[0], column): row[1:] for row in column_stats.fetchall()}
            )

    rows = approx_column_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_stats)
    for row in rows:
        *expected_counts, n_distinct = exact_stats[row[:2]]
        assert [row.n_rows, row.n_null, row.n_empty] == expected_counts
        assert row.est_distinct == pytest.approx(n_distinct, rel=0.03)
