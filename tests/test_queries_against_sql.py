"""Test that each query with a reference SQL implementation returns the same result."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tremorline.queries import QUERIES
from tremorline.sql import has_sql

DATA_DIR_FIXTURES = ["sample_tables", "awkward_tables", "empty_tables"]
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def comparisons(request, spark) -> dict[str, Future]:
    """Compare one query with its SQL on each dataset, running these small jobs concurrently."""
    query_name = request.param

    def compare(data_dir: str) -> None:
        assert_matches_sql(QUERIES[query_name](spark, data_dir), data_dir, query_name)

    fixtures = (
        DATA_DIR_FIXTURES if "TEST_DATA_DIR" in os.environ else DATA_DIR_FIXTURES[1:]
    )
    with ThreadPoolExecutor(len(DATA_DIR_FIXTURES)) as pool:
        return {
            name: pool.submit(compare, request.getfixturevalue(name))
            for name in fixtures
        }


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimation_queries_handle_empty_tables(spark, empty_tables, name):
    expected_counts = {"robust_depth_magnitude_fit": 1, "approx_stage_quantiles": 20}
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_counts.get(
        name, 0
    )
