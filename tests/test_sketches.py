"""Approximate results stay within their stated error bounds of the exact results."""

import bisect

import pytest

from tests.support import run_duckdb_query, create_df, rows, settings
from tillbook import schemas
from tillbook.operators.sketches import (
    AMOUNT_QUANTILES,
    amount_quantiles,
    frequent_products,
)
from tillbook.plans import estimates


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact):
    """Assert that the last two columns match approximately and the others exactly."""
    estimated, exact = (
        {row[:-2]: row[-2:] for row in rows(table)} for table in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.04)


def test_distinct_receipts_and_products(spark, data_dir):
    exact_sql = """SELECT if(grouping(store_id) = 1, 'chain', 'store'), store_id, count(*),
                      count(DISTINCT sale_id), count(DISTINCT product_id)
               FROM raw_sales GROUP BY ROLLUP (store_id)"""
    assert_counts_are_close(
        estimates.approx_distinct_sales(spark, data_dir),
        run_duckdb_query(data_dir, exact_sql),
    )


def test_rolling_assortment(spark, data_dir):
    exact_sql = """WITH sold AS (SELECT DISTINCT day, product_id FROM {{dated_sales}}
                             WHERE product_id IS NOT NULL)
               SELECT d.day, count(*) FILTER (s.day = d.day), count(DISTINCT s.product_id)
               FROM (SELECT DISTINCT day FROM sold) d
               JOIN sold s ON s.day BETWEEN d.day - 27 AND d.day
               GROUP BY d.day"""
    estimated = estimates.approx_rolling_assortment(spark, data_dir)
    assert_counts_are_close(estimated, run_duckdb_query(data_dir, exact_sql))


def test_amount_quantiles(spark, data_dir):
    amounts_sql = """SELECT (SELECT min(category) FROM products p
                        WHERE p.product_id IS NOT DISTINCT FROM s.product_id) AS category,
                       list(amount ORDER BY amount)
                FROM {{sales}} s WHERE amount IS NOT NULL GROUP BY category"""
    amounts = dict(rows(run_duckdb_query(data_dir, amounts_sql)))
    estimated = rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        c: len(a) for c, a in amounts.items()
    }
    for category, count, *values in estimated:
        assert values == sorted(values)
        for fraction, value in zip(AMOUNT_QUANTILES.values(), values):
            min_rank = bisect.bisect_left(amounts[category], value) + 1
            max_rank = bisect.bisect_right(amounts[category], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= fraction * count <= max_rank + tolerance


def test_frequent_products(spark, data_dir):
    counts_sql = "SELECT product_id, count(*) FROM raw_sales WHERE product_id IS NOT NULL GROUP BY 1"
    counts = dict(rows(run_duckdb_query(data_dir, counts_sql)))
    total = sum(counts.values())
    estimated = rows(estimates.approx_best_sellers(spark, data_dir))
    assert {row[0] for row in estimated} >= {
        p for p, n in counts.items() if n >= 0.005 * total
    }
    for product, estimate, total_rows in estimated:
        assert total_rows == total
        assert counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.0005 * total


def test_saturated_sketches_merge_across_partitions_within_error_bounds(spark):
    row_count = 1_000_000
    sales = spark.range(row_count, numPartitions=20).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 400 = 1 THEN 'too rare'
                WHEN id % 4 = 2 THEN 'hot' ELSE string(id) END AS product_id""",
        "double(id) AS amount",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimated = dict(rows(frequent_products(sales).drop("total_rows")))
        [(_, count, *values)] = rows(
            amount_quantiles(sales, create_df(spark, [], schemas.PRODUCTS))
        )
    assert estimated == pytest.approx(
        {"just enough": 5_000, "hot": 250_000}, abs=0.0005 * row_count
    )
    assert count == row_count
    assert values == pytest.approx(
        [p * row_count for p in AMOUNT_QUANTILES.values()], abs=0.001 * row_count
    )
