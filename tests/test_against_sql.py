"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from crewledger.catalog import QUERIES, load_reference_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_tables_equal,
    run_selected,
    run_sql,
    settings,
)

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]

NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


def run_queries(request, spark, input_dir, session_settings):
    with settings(spark, session_settings):
        return run_selected(
            request, lambda name: QUERIES[name](spark, input_dir).toArrow()
        )


@pytest.fixture(scope="module")
def sample_results(request, spark, small_sample):
    return run_queries(request, spark, small_sample, NON_DEFAULT_SETTINGS)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    return run_queries(request, spark, awkward_tables, LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return run_queries(request, spark, empty_tables, {})


def assert_matches_sql(results, name, input_dir):
    expected = run_sql(input_dir, load_reference_sql(QUERIES[name]))
    assert_tables_equal(results[name].result(), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables_with_non_default_settings(sample_results, small_sample, name):
    assert assert_matches_sql(sample_results, name, small_sample) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_with_large_table_settings(
    awkward_results, awkward_tables, name
):
    assert assert_matches_sql(awkward_results, name, awkward_tables) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_results, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(empty_results, name, empty_tables)
    elif name == "describe_tables":
        assert set(empty_results[name].result()["row_count"].to_pylist()) == {0}
    elif name == "ingest_layoff_delivery":
        expected = run_sql(
            empty_tables, load_reference_sql(QUERIES["publish_layoff_reports"])
        )
        assert_tables_equal(empty_results[name].result(), expected)
    else:
        assert empty_results[name].result().num_rows == 0
