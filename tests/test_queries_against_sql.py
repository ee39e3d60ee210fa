"""Test that every query matches its reference SQL, if it has any, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from adtrail.catalog import find_queries
from adtrail.sql import get_query_sql
from tests.support import AT_SCALE_CONF, assert_same_result, run_sql

QUERIES = find_queries()
CASES = [
    (name, tables)
    for name, query in QUERIES.items()
    if get_query_sql(query)
    for tables in ("sample", "awkward")
]
CASES += [(name, "empty") for name in QUERIES]


@pytest.fixture(scope="module")
def folders(sample_tables, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": str(sample_tables / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Jobs run concurrently because they mostly wait when the data is small."""
    at_scale_spark = spark.newSession()
    for setting in AT_SCALE_CONF.items():
        at_scale_spark.conf.set(*setting)

    def run_query(name: str, tables: str):
        return QUERIES[name](
            at_scale_spark if tables == "awkward" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        # Run one stream first: PySpark initializes its callbacks on the first stream, and that is not thread-safe.
        wait([pool.submit(run_query, "stream_ingest_counts", "empty")])
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(results, folders, name, tables):
    result = results[name, tables].result()
    if sql := get_query_sql(QUERIES[name]):
        assert_same_result(result, run_sql(sql, folders[tables]))
    else:
        assert result.num_rows == 0
