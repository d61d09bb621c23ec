"""Test models against reference implementations, holdout data and injected anomalies."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import example
from tests.support import (
    assert_same_rows,
    parse_date,
    run_duckdb_query,
    create_df,
    rows,
    settings,
)
from tillbook import schemas
from tillbook.models import recommendations, segments, unusual_sales
from tillbook.models.categories import classify_products
from tillbook.models.forecast import forecast_revenue
from tillbook.models.holdout import is_held_out
from tillbook.models.quantities import impute_quantities
from tillbook.plans import chain, estimates

ALTERNATE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_store_effects_match_reference_fit(spark, awkward_dir):
    counts_sql = """SELECT store_id, day::VARCHAR AS day, count(*) AS n FROM {{dated_sales}}
                 WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    counts = run_duckdb_query(awkward_dir, counts_sql).to_pandas()
    counts = counts.pivot(index="store_id", columns="day", values="n")
    day_effects = np.ones(counts.shape[1])
    for _ in range(10):
        store_effects = counts.sum(axis=1) / (counts.notna() @ day_effects)
        day_effects = counts.sum() / (counts.notna().T @ store_effects)
    expected = zip(
        counts.index, counts.count(axis=1), counts.mean(axis=1), store_effects
    )
    assert_same_rows(estimates.store_day_effects(spark, awkward_dir), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    revenue_sql = "SELECT region, sale_date, coalesce(sum(cents), 0) / 100 FROM {{lines}} GROUP BY ALL"
    revenue = Counter(
        {row[:2]: row[2] for row in rows(run_duckdb_query(medium_dir, revenue_sql))}
    )
    forecasts = rows(estimates.revenue_forecast(spark, medium_dir))
    assert len(forecasts) == 28 * len({region for region, _ in revenue} - {None})
    error = naive_error = 0
    for region, date, actual, forecast in forecasts:
        assert actual == revenue[region, date]
        error += abs(forecast - actual)
        naive_error += abs(
            revenue[region, parse_date(f"2026-05-{25 + date.weekday()}")] - actual
        )
    assert error < 0.9 * naive_error


def test_forecast_is_finite_and_ignores_sales_after_cutoff(spark, awkward_dir):
    lines = chain.sales_lines(spark, awkward_dir)
    cutoff_date = parse_date("2026-01-01")
    recent_lines = lines.where(F.col("sale_date") >= parse_date("2025-12-31"))
    forecasts = rows(forecast_revenue(recent_lines, cutoff_date).drop("actual"))
    assert all(math.isfinite(value) for _, _, value in forecasts)
    assert any(value for _, _, value in forecasts)
    training_lines = recent_lines.where(F.col("sale_date") <= cutoff_date)
    assert_same_rows(
        forecast_revenue(training_lines, cutoff_date).drop("actual"), forecasts
    )


IMPUTABLE_SALES_SQL = """FROM (SELECT DISTINCT * FROM {{sales}})
    WHERE amount > 0 AND product_id IN (SELECT product_id FROM {{catalog}} WHERE price > 0)"""


def test_quantity_imputation_beats_median_baseline(spark, medium_dir):
    training_filter = (
        " AND quantity > 0 AND right(coalesce(sale_id, ''), 1) NOT IN ('0', '5')"
    )
    [(median,)] = rows(
        run_duckdb_query(
            medium_dir,
            "SELECT median(quantity) " + IMPUTABLE_SALES_SQL + training_filter,
        )
    )
    result = estimates.impute_missing_quantity(spark, medium_dir).select(
        "quantity", "estimate"
    )
    held_out = rows(result.dropna())
    error = sum(min(abs(quantity - estimate), 10) for quantity, estimate in held_out)
    assert error < 0.25 * sum(
        min(abs(quantity - median), 10) for quantity, _ in held_out
    )


def test_imputation_covers_missing_and_held_out_rows_without_leakage(
    spark, awkward_dir
):
    sales, products = chain.read_tables(spark, awkward_dir, "raw_sales", "products")
    result = impute_quantities(sales, products)
    target_filter = (
        " AND (quantity IS NULL OR quantity > 0 AND right(sale_id, 1) IN ('0', '5'))"
    )
    assert_same_rows(
        result.drop("estimate"),
        run_duckdb_query(awkward_dir, IMPUTABLE_SALES_SQL + target_filter),
    )
    assert all(
        0 < estimate < math.inf for (estimate,) in rows(result.select("estimate"))
    )
    scale = F.when(is_held_out("sale_id"), 64).otherwise(1)
    perturbed = impute_quantities(
        sales.withColumn("quantity", F.col("quantity") * scale), products
    )
    assert_same_rows(perturbed.drop("quantity"), result.drop("quantity"))


def test_variable_price_product_is_imputed_with_typical_quantity(spark):
    variable_price = [(f"t{n}1", "s1", "p1", 2, None, 3**n) for n in range(8)]
    fixed_price = [(f"t{n}1", "s1", "p3", n, None, 3.5 * n) for n in range(1, 8)]
    missing_quantity = [
        ("t", "s1", product, None, None, 70) for product in ("p1", "p2", "p3")
    ]
    sales = create_df(
        spark, variable_price + fixed_price + missing_quantity, schemas.SALES
    )
    result = impute_quantities(
        sales, create_df(spark, example.PRODUCTS, schemas.PRODUCTS)
    )
    assert dict(rows(result.select("product_id", "estimate"))) == {
        "p1": 2,
        "p2": 560,
        "p3": 20,
    }


def test_category_classifier_is_accurate_on_held_out_rows(spark, medium_dir):
    result = estimates.classify_product_category(spark, medium_dir).select(
        "label", "predicted"
    )
    held_out = rows(result.where("label IS NOT NULL"))
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.9


def test_category_is_predicted_from_product_name_only(spark):
    catalog = [
        ("p1", "Green Tea", " DRINKS", 1),
        ("p2", "Claw Hammer", "Tools", 1),
        ("p3", "Green Saw", "Tools", 1),
        ("p10", "black TEA", "Secret", 1),
        ("p4", "BLACK tea", " ", 1),
        ("p4", "BLACK tea", None, 2),
        ("p6", "", None, 1),
        ("p7", None, None, 1),
        (None, "Tea", None, 1),
    ]
    products = create_df(spark, catalog, schemas.PRODUCTS)
    assert_same_rows(
        classify_products(products),
        [
            ("p10", "black TEA", "secret", "drinks"),
            ("p4", "BLACK tea", None, "drinks"),
            ("p6", "", None, "tools"),
        ],
    )
    untrained = classify_products(products.where("product_id = 'p10'"))
    assert rows(untrained.select("predicted")) == [(None,)]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_segments_are_compact_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = """SELECT store_id, category, count(*) AS n FROM raw_sales
        JOIN (SELECT product_id, min(lower(trim(category, ' '))) AS category FROM products
              GROUP BY 1) USING (product_id)
        WHERE store_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    counts = (
        run_duckdb_query(data_dir, counts_sql)
        .to_pandas()
        .pivot(index="store_id", columns="category")
    )
    counts = counts.fillna(0)[lambda pdf: pdf.sum(axis=1) >= 20]
    result = sorted(rows(estimates.store_segments(spark, data_dir)))
    assert [row[:2] for row in result] == list(counts.sum(axis=1).items())

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = np.array([segment - 1 for _, _, segment in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.75 * profiles.var(
        axis=0
    ).sum() * len(labels)
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert sorted(rows(estimates.store_segments(spark, data_dir))) == result


@pytest.mark.parametrize("different", [2, 5])
def test_distinct_profiles_get_separate_segments_despite_duplicates(spark, different):
    shares = [0.5] * 200 + [0.5 + 0.001 * 4**step for step in range(1, different)]
    stores = [
        (f"s{n}", 20, [("a", share), ("b", 1 - share)])
        for n, share in enumerate(shares)
    ]
    profiles = create_df(
        spark, stores, "store_id string, n_rows bigint, shares map<string, double>"
    )
    segment_ids = {segment for _, _, segment in rows(segments.segment_stores(profiles))}
    assert segment_ids == set(range(1, different + 1))


def get_products_by_store(data_dir, date_condition):
    products_sql = f"""SELECT store_id, list(DISTINCT product_id) FROM {{{{dated_sales}}}}
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND day {date_condition} GROUP BY 1"""
    return defaultdict(
        set,
        {
            store: set(ids)
            for store, ids in rows(run_duckdb_query(data_dir, products_sql))
        },
    )


def validate_recommendations(result, sold):
    """Check recommendation count, ranking and novelty, and return the recommended products per store."""
    known_products = set().union(*sold.values())
    ranked = defaultdict(list)
    for store, position, product, score in sorted(result):
        assert position == len(ranked[store]) + 1
        assert math.isfinite(score) and all(
            score <= previous_score for _, previous_score in ranked[store]
        )
        ranked[store].append((product, score))
    recommended = {store: {product for product, _ in ranked[store]} for store in sold}
    assert ranked.keys() == sold.keys()
    for store, products in recommended.items():
        assert products <= known_products - sold[store]
        assert (
            len(products)
            == len(ranked[store])
            == min(10, len(known_products - sold[store]))
        )
    return recommended


@pytest.mark.parametrize("copies", [0, 40_000])
def test_recommendations_beat_popularity_baseline(spark, medium_dir, copies):
    sold = get_products_by_store(medium_dir, "< '2026-01-01'")
    held_out = get_products_by_store(medium_dir, ">= '2026-01-01'")
    hot_store = max(sold, key=lambda store: len(sold[store]))
    duplicates = [("t", hot_store, min(sold[hot_store]), 1, "2025-01-01", 1)] * copies
    sales = chain.table(spark, medium_dir, "raw_sales").union(
        create_df(spark, duplicates, schemas.SALES)
    )

    result = rows(recommendations.recommend_products(sales, parse_date("2026-01-01")))
    recommended = validate_recommendations(result, sold)
    store_counts = Counter(
        product for products in sold.values() for product in products
    )
    popular = sorted(
        store_counts, key=lambda product: (-store_counts[product], product)
    )
    baseline = {
        store: set([p for p in popular if p not in sold[store]][:10]) for store in sold
    }
    hits = sum(len(recommended[store] & held_out[store]) for store in sold)
    assert hits > 1.1 * sum(len(baseline[store] & held_out[store]) for store in sold)


def test_recommendations_are_independent_of_partitioning(spark, medium_dir):
    result = sorted(rows(estimates.recommend_store_products(spark, medium_dir)))
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert (
            sorted(rows(estimates.recommend_store_products(spark, medium_dir)))
            == result
        )


def test_recommends_all_candidates_when_few_remain(spark):
    ids = {f"p{n}" for n in range(60)}
    sold = {
        "all": ids,
        "most": ids - {"p7", "p59"},
        "odd": set(sorted(ids)[::2]),
        "": {"p1"},
    }
    sales = [
        ("t", store, p, 1, "2025-01-01", 1)
        for store, products in sold.items()
        for p in products
    ]
    sales += [
        ("t", None, "x", 1, "2025-01-01", 1),
        ("t", "new", "y", 1, "2026-01-01", 1),
    ]
    sales_df = create_df(spark, sales, schemas.SALES)
    validate_recommendations(
        rows(recommendations.recommend_products(sales_df, parse_date("2026-01-01"))),
        sold,
    )


def test_detects_injected_anomalies_with_few_false_positives(spark, medium_dir):
    sales, products, stores = chain.read_tables(
        spark, medium_dir, "raw_sales", "products", "stores"
    )
    typical_sales = sales.where(
        "quantity BETWEEN 1 AND 3 AND amount BETWEEN 10 AND 1000"
    ).dropna()
    base_rows = rows(
        typical_sales.join(products, "product_id", "semi")
        .select(*sales.columns)
        .limit(100)
    )
    factors = {
        "price_high": (1, 10),
        "price_low": (1, 0.1),
        "quantity_high": (100, 100),
    }
    injected = [
        (
            f"{reason} {n}",
            store,
            product,
            quantity * quantity_factor,
            date,
            amount * amount_factor,
        )
        for reason, (quantity_factor, amount_factor) in factors.items()
        for n, (_, store, product, quantity, date, amount) in enumerate(base_rows)
    ]
    scored = unusual_sales.score_sales(
        sales.union(create_df(spark, injected, schemas.SALES)), products
    )
    review = unusual_sales.sales_to_review(scored, stores, example.LIMITS)
    flagged = rows(review.select("sale_id", "reason"))
    true_positives = sum(
        (sale_id or "").startswith(reason) for sale_id, reason in flagged
    )
    assert true_positives >= 0.9 * len(injected)
    assert len(flagged) - true_positives < 0.005 * sales.count()


def test_scores_every_sale_despite_invalid_quantity_or_amount(spark, medium_dir):
    sales, products, stores = chain.read_tables(
        spark, medium_dir, "raw_sales", "products", "stores"
    )
    top_product = (
        sales.groupBy("product_id").count().orderBy("count").tail(1)[0].product_id
    )
    anomalies = [
        (top_product, 900, 0, "not_charged"),
        (top_product, 1, -400_000, "negative_amount"),
        (top_product, 0, 400_000, "charged_without_quantity"),
        (top_product, None, 400_000, "charged_without_quantity"),
        (None, 9000, None, "not_charged"),
    ]
    injected = [
        ("odd", None, product, quantity, None, amount)
        for product, quantity, amount, _ in anomalies
    ]
    scored = unusual_sales.score_sales(
        sales.union(create_df(spark, injected, schemas.SALES)), products
    )
    distinct_count = len(
        run_duckdb_query(medium_dir, "SELECT DISTINCT * FROM {{sales}}")
    )
    assert scored.where(
        "score >= 0 AND NOT isnan(score)"
    ).count() == distinct_count + len(injected)
    review = unusual_sales.sales_to_review(scored, stores, example.LIMITS).where(
        "sale_id = 'odd'"
    )
    assert_same_rows(
        review.select("product_id", "quantity", "amount", "reason"), anomalies
    )


def test_anomaly_scores_use_per_store_baselines(spark):
    retail = [(f"r{n}", "s1", "p1", 1, None, 10) for n in range(100)]
    wholesale = [(f"w{n}", "s2", "p1", 100, None, 1000) for n in range(20)]
    sales = create_df(
        spark,
        [*retail, *wholesale, ("odd", "s1", "p1", 100, None, 1000)],
        schemas.SALES,
    )
    scored = unusual_sales.score_sales(
        sales, create_df(spark, example.PRODUCTS, schemas.PRODUCTS)
    )
    assert rows(scored.where("score > 4").select("sale_id", "reason")) == [
        ("odd", "quantity_high")
    ]
