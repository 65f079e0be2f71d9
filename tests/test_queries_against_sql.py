"""Check that every query with reference SQL returns the same results as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sanmetrics.queries.catalog import named_queries
from tests.comparison import assert_matches_sql, connect_duckdb, get_reference_sql

QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since a small query leaves most cores idle."""

    def run_comparison(name, dataset):
        query, data_dir = QUERIES[name], datasets[dataset]
        assert_matches_sql(
            query(spark, data_dir), connect_duckdb(data_dir), get_reference_sql(query)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
