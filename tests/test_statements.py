"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudloom.catalog import all_queries
from fraudloom.operators.skew import HOT_ROWS_CONF_KEY
from fraudloom.statements import load_sql_statement, statement_files
from fraudloom.streaming.replay import SPAN_SECONDS_SETTING
from tests.support import assert_same_table, run_sql_to_arrow

QUERIES_WITH_SQL = sorted(all_queries().keys() & statement_files().keys())

# Treat the edge-case dataset as large: split hot keys and replay the topic in several batches.
CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {HOT_ROWS_CONF_KEY: "25", SPAN_SECONDS_SETTING: "30000"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def results(request, spark):
    """Yield the data directory and a future for the result of each selected query.

    Queries run concurrently because Spark scheduling overhead dominates on small tables.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        session = spark.newSession()
        for key, value in CONF_BY_DATASET[request.param].items():
            session.conf.set(key, value)
        return all_queries()[name](session, data_dir).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    selected_queries = [
        case["name"] for case in cases if case["results"] == request.param
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, sample_dir):
    data_dir, futures = results
    expected = run_sql_to_arrow(data_dir, load_sql_statement(name))
    assert (
        expected.num_rows or data_dir != sample_dir
    ), "the comparison would prove nothing"
    assert_same_table(futures[name].result(), expected)
