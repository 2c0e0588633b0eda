"""Check that every query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.conftest import CLUSTER_PLAN_SETTINGS

AREAS = "loading preparation labels evaluation exploration signals inference streams".split()


def discover_queries_with_sql():
    for area in AREAS:
        statements = vars(import_module(f"slatecraft.queries.{area}_sql"))
        for name, query in vars(import_module(f"slatecraft.queries.{area}")).items():
            if name.islower() and name.upper() in statements and callable(query):
                yield name, (query, statements[name.upper()])


QUERIES_WITH_SQL = dict(discover_queries_with_sql())


@pytest.fixture(scope="module")
def results(spark, request, sample_dir, odd_dir, empty_dir):
    """Yield futures for the Spark and reference SQL results, keyed by selected test case.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    cluster_session = spark.newSession()
    for key, value in CLUSTER_PLAN_SETTINGS.items():
        cluster_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (cluster_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(name, data):
        (query, sql), (session, data_dir) = QUERIES_WITH_SQL[name], inputs[data]
        return query(session, data_dir).toArrow(), run_sql(sql, data_dir)

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, data):
    actual, expected = results.pop((name, data)).result()
    assert expected.num_rows or data == "empty"
    assert_same_rows(actual, expected)
