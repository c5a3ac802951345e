"""Tests that each query matches its reference SQL, where it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kithscope.queries.catalogue import QUERIES, get_reference_sql
from tests.support import assert_rows_equal, run_sql

SAMPLE = "sample"
ODD = "odd rows through salted joins"
EMPTY = "empty tables"
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {SAMPLE: small_dir, ODD: odd_dir, EMPTY: empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield a (columns, rows) future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str, dataset: str) -> tuple[list[str], list]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "8")
        if dataset == ODD:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result = QUERIES[name](session, folders[dataset])
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", [SAMPLE, ODD, EMPTY])
def test_query_matches_reference_sql(outcomes, folders, name, dataset):
    columns, rows = outcomes[name, dataset].result()
    expected_columns, expected_rows = run_sql(
        get_reference_sql(QUERIES[name]), folders[dataset]
    )
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("dataset", [EMPTY])
def test_query_without_reference_sql_handles_empty_tables(outcomes, name, dataset):
    _, rows = outcomes[name, dataset].result()
    assert all(row.asDict().get("n_points") == 0 for row in rows)
