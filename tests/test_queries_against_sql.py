"""Check that catalog queries use parallel plans and match their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from linepulse.plans.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.explain import assert_parallel_plan, checking_written_plans

STATED_IN_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since a small query cannot saturate a core."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def check_query(name: str) -> None:
        result_df = QUERIES[name].run(spark, data_dir)
        assert_parallel_plan(result_df)
        assert_matches_sql(result_df, QUERIES[name].sql, data_dir)

    with checking_written_plans() if request.param == "awkward_dir" else nullcontext():
        pool = ThreadPoolExecutor(max_workers=5)
        yield {
            name: pool.submit(check_query, name)
            for name in STATED_IN_SQL
            if name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATED_IN_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name].run(spark, empty_dir).collect() == []
