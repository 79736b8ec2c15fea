"""Tests that each Spark query matches its DuckDB reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from bedwave.queries.catalog import QUERIES
from bedwave.queries.scan_sql import SCAN_ERROR_CODES
from tests.support import (
    as_if_large,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    settings,
)

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_queries_concurrently(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since one small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_queries_concurrently(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def untidy_results(request, spark, untidy_dir):
    with as_if_large(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return run_queries_concurrently(request, spark, untidy_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(sample_results, data_root, name):
    expected = run_sql(STATEMENTS[name], f"{data_root}/sf0.001")
    assert_same_table(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dirty_data_across_many_partitions(
    untidy_results, untidy_dir, name
):
    expected = run_sql(STATEMENTS[name], untidy_dir)
    assert expected.num_rows > 0
    assert_same_table(untidy_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    result = empty_results[name].result()
    if name in STATEMENTS:
        assert_same_table(result, run_sql(STATEMENTS[name], empty_dir))
    else:
        assert collect_sorted_rows(result) == (
            [(None, 0)] if name == "approx_qualifying_encounters" else []
        )


def test_scan_error_codes_match_sql(spark, data_root, untidy_dir):
    for data_dir in (f"{data_root}/sf0.01", untidy_dir):
        errors_df = QUERIES["scan_errors"](spark, data_dir)
        assert_same_table(
            errors_df.drop("error_detail"), run_sql(SCAN_ERROR_CODES, data_dir)
        )
        assert errors_df.filter("error_detail IS NULL").isEmpty()
