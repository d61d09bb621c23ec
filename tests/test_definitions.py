"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.support import assert_same_rows, run_reference_query, rows
from tillbook.plans.directory import named_queries

QUERIES = named_queries()
SQL_DEFINED_QUERIES = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files("tillbook.plans").joinpath("sql").iterdir()
    if file.is_file()
)


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Run the selected queries concurrently, since each is mostly idle on tables this small."""
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_reference_query(data_dir, name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(SQL_DEFINED_QUERIES) - {"approx_distinct_sales"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert rows(QUERIES[name](spark, empty_dir)) == []


def test_store_daily_revenue_matches_reference_row_order(spark, awkward_dir):
    actual_df = QUERIES["store_daily_revenue"](spark, awkward_dir)
    assert rows(actual_df) == rows(
        run_reference_query(awkward_dir, "store_daily_revenue")
    )
