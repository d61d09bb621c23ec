"""Test analyses on synthetic data with hand-computed results, independent of the SQL definitions."""

import math

from pyspark.sql import functions as F

from tests import example
from tests.support import assert_same_rows, parse_date, create_df, parse_timestamp, rows
from tillbook import schemas
from tillbook.models.elasticity import fit_price_elasticity
from tillbook.operators import breakdowns, trends
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.drift import weekly_drift
from tillbook.operators.enrichment import enrich_sales
from tillbook.operators.pricing import revenue_at_sale_price
from tillbook.plans import chain


def create_input_dfs(spark, sales, products=example.PRODUCTS):
    return (
        create_df(spark, sales, schemas.SALES),
        create_df(spark, example.STORES, schemas.STORES),
        create_df(spark, products, schemas.PRODUCTS),
    )


def build_enriched_sales(spark, sales, products=example.PRODUCTS):
    raw_sales_df, *dimension_dfs = create_input_dfs(spark, sales, products)
    return enrich_sales(clean_sales(raw_sales_df), *dimension_dfs)


def test_store_reporting_cents_ranks_first_in_drift_without_false_positives(
    spark, medium_dir
):
    sales_df, feed_df = chain.read_tables(spark, medium_dir, "raw_sales", "sales_feed")
    store_counts = rows(
        feed_df.dropna()
        .groupBy("store_id")
        .count()
        .orderBy(F.desc("count"), "store_id")
    )
    faulty_store_id = store_counts[5][0]
    scaled_amount = F.col("amount") * F.when(
        F.col("store_id") == faulty_store_id, 100
    ).otherwise(1)
    drift_df = weekly_drift(sales_df, feed_df.withColumn("amount", scaled_amount))
    assert (drift_df.first().store_id, drift_df.first().column_name) == (
        faulty_store_id,
        "amount",
    )
    flagged_df = drift_df.filter("is_drifting").select("store_id", "column_name")
    assert set(rows(flagged_df)) == {(faulty_store_id, "amount")}


def test_drift_accounts_for_sample_size(spark):
    def make_sales(store_id, count, amount):
        return [(f"t{i}", store_id, "p1", 1, None, amount) for i in range(count)]

    baseline_df = create_df(
        spark, make_sales("busy", 200, 10) + make_sales("quiet", 200, 10), schemas.SALES
    )
    feed_sales = (
        make_sales("busy", 50, 10)
        + make_sales("busy", 150, 1000)
        + make_sales("quiet", 2, 1000)
    )
    uploads = [
        (0, parse_timestamp("2026-07-01"), *sale)
        for sale in feed_sales + make_sales("new", 9, 1)
    ]
    feed_df = create_df(spark, uploads, schemas.SALES_FEED)
    drift_df = weekly_drift(
        baseline_df, feed_df, ["amount"], false_alarms=2 * math.exp(-8)
    )
    assert_same_rows(
        drift_df.select("store_id", "distance", "excess", "is_drifting"),
        [
            ("busy", 0.75, 0.55, True),
            ("quiet", 1.0, 0.0, False),
            ("new", None, None, None),
        ],
    )


def test_revenue_bridge_decomposes_change_into_assortment_volume_and_price(spark):
    records = [("kept", 10, 2025, 100), ("kept", 12, 2026, 132)]
    records += [("old", 1, 2025, 7), ("new", 1, 2026, 9)]
    sales = [
        ("t", "s1", name, units, f"{year}-02-01", amount)
        for name, units, year, amount in records
    ]
    raw_sales_df, _, products_df = create_input_dfs(
        spark, sales, [(name, name, "Tools", 1) for name, *_ in records]
    )
    bridge_df = trends.revenue_bridge(
        clean_sales(raw_sales_df), products_df, parse_date("2026-06-28")
    )
    assert rows(bridge_df) == [("Tools", 107, 9, -7, 20, 12, 141)]


def test_sale_uses_price_effective_at_start_of_day(spark):
    sale_dates = [None, "2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
    raw_sales_df, _, products_df = create_input_dfs(
        spark, [("t", "s1", "p1", 1, date, 1) for date in sale_dates]
    )
    prices = [("2026-01-02 00:00", 100), ("2026-01-03 00:01", 1000)]
    changes = [
        (price, parse_timestamp(timestamp), "p1", None, None, price, False)
        for timestamp, price in prices
    ]
    updates_df = create_df(spark, changes, schemas.PRODUCT_UPDATES)
    revenue_df = revenue_at_sale_price(
        clean_sales(raw_sales_df), products_df, updates_df
    )
    assert rows(revenue_df) == [("p1", 5, 3, 10 + 10 + 100 + 100 + 1000)]


def test_elasticity_is_minus_two_when_halving_price_quadruples_units(spark):
    observations = [(3, 10), (12, 5), (0.75, 20), (1000, 0.01)]
    raw_sales_df, _, products_df = create_input_dfs(
        spark,
        [
            ("t", "s1", "p1", units, None, units * price)
            for units, price in observations
        ],
    )
    elasticity_df = fit_price_elasticity(raw_sales_df, products_df, min_pairs=3)
    assert_same_rows(elasticity_df, [("Hardware", 3, -2.0, math.log(3), 1.0)])


def test_same_store_growth_excludes_new_stores(spark):
    records = [
        ("s1", 10, "2025-03-05"),
        ("s1", 15, "2026-03-20"),
        ("s2", 99, "2026-03-01"),
    ]
    sales_df = build_enriched_sales(
        spark,
        [("t", store_id, "p1", units, date, 1) for store_id, units, date in records],
    )
    assert rows(trends.same_store_growth(sales_df)) == [
        ("North", parse_date("2026-03-01"), 1, 150, 100, 1.5)
    ]


def test_abc_class_uses_cumulative_revenue_share_of_higher_ranked_products(spark):
    prices = {"a": 70, "b": 10, "c": 10, "d": 6, "e": 4, "free": 0}
    sales = [("t", "s1", product_id, 1, None, 1) for product_id in prices]
    sales_df = build_enriched_sales(
        spark,
        sales,
        [(product_id, None, None, price) for product_id, price in prices.items()],
    )
    expected = zip(
        "abcde", prices.values(), range(1, 6), (0.7, 0.8, 0.9, 0.96, 1.0), "AABBC"
    )
    assert_same_rows(breakdowns.abc_classes(sales_df), expected)


def test_receipt_percentiles_are_interpolated(spark):
    line_items = [("t1", 1), ("t2", 1), ("t3", 1), ("t3", 2), ("t4", 13)]
    sales_df = build_enriched_sales(
        spark, [(sale_id, "s1", "p1", units, None, 1) for sale_id, units in line_items]
    )
    percentiles_df = breakdowns.receipt_percentiles(
        sales_df, {"median": 0.5, "high": 0.9}
    )
    assert_same_rows(percentiles_df, [("North", 4, 1.25, 45.0, 20.0, 100.0)])
