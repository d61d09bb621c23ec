"""Test cleaning, joins and reports against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests import example
from tests.example import PIPE
from tests.support import assert_same_rows, parse_date, create_df, rows, settings
from tillbook import schemas
from tillbook.errors import UnreadableDateError
from tillbook.operators import cleaning, reports, validation
from tillbook.operators.enrichment import enrich_sales
from tillbook.operators.totals import totals_by


@pytest.fixture
def sales(spark):
    return create_df(spark, example.SALES, schemas.SALES)


@pytest.fixture
def stores(spark):
    return create_df(spark, example.STORES, schemas.STORES)


@pytest.fixture
def products(spark):
    return create_df(spark, example.PRODUCTS, schemas.PRODUCTS)


@pytest.fixture
def lines(sales, stores, products):
    return enrich_sales(cleaning.clean_sales(sales), stores, products)


def test_validation_report_counts_violations_for_every_rule(sales, products):
    report = validation.validation_report(sales, products, example.LIMITS)
    assert dict(rows(report.select("rule", "n_rows"))) == {
        "negative_quantity": 3,
        "amount_outlier": 1,
        "large_quantity": 1,
        "future_date": 1,
        "nonpositive_price": 1,
    }


def test_validation_limits_are_configurable(sales, products):
    limits = validation.Limits(10, 20_000, 1, parse_date("2026-03-02"))
    report = validation.validation_report(sales, products, limits).filter(
        "source = 'sales'"
    )
    expected = {"negative_quantity": 4, "amount_outlier": 5, "future_date": 4}
    assert dict(rows(report.select("rule", "n_rows"))) == expected


def test_quantities_below_custom_minimum_are_set_to_zero(sales):
    repaired = validation.repair_sales(sales.filter("sale_id = 't1'"), min_quantity=3)
    assert sorted(rows(repaired.select("quantity"))) == [(0,), (0,), (3,)]


def test_strict_date_parsing_reports_invalid_value(sales):
    with pytest.raises(UnreadableDateError, match="'junk'"):
        validation.parse_dates_strict(sales)
    parsed = validation.parse_dates_strict(sales.filter("sale_id = 't9'"))
    assert rows(parsed.select("sale_date")) == [(parse_date("2026-03-03"),)]


def test_removal_counts_reconcile_with_input(sales):
    deduplicated = cleaning.deduplicate_with_counts(validation.repair_sales(sales))
    assert rows(cleaning.removal_counts(deduplicated)) == [(14, 2, 1, 11, 0)]


def test_enriched_sales_match_sales_lines_schema(lines):
    assert lines.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.SALES_LINES
    ]


def test_headline_figures_and_stats(lines):
    headline = reports.headline_figures(lines, lines)
    assert rows(headline) == [(11, 72.12, "Alton", "Sample", "Hardware")]
    assert_same_rows(reports.revenue_stats(lines), [(7.212, 30.0, 0.0)])


def test_city_reports_handle_nulls_differently(lines):
    assert rows(reports.city_revenue(lines).select("city", "rev")) == [
        ("Alton", 50),
        (None, 10),
        ("Brook", 8.12),
        ("Dale", 4),
        ("Cliff", None),
    ]
    assert rows(reports.known_city_revenue(lines)) == [
        ("Alton", 50, 1),
        ("Brook", 8.12, 2),
        ("Dale", 4, 3),
        ("Cliff", 0, 4),
    ]


def test_daily_trend_sorts_null_dates_first(lines):
    assert rows(reports.daily_trend(lines).select("label", "rev")) == [
        (None, 0.12),
        ("03-01", 50),
        ("03-02", 8),
        ("03-03", 4),
        ("03-10", 0),
        ("03-11", 10),
    ]


def test_best_sellers_group_with_and_without_category(lines):
    assert rows(reports.best_selling_products(lines)) == [
        (1, "Sample", "Grocery", 10_001, 0),
        (2, None, None, 7, None),
        (3, PIPE, "Hardware", 6, 60),
    ]
    assert rows(reports.best_selling_names(lines)) == [
        (1, "Sample", 10_001, "Sample"),
        (2, PIPE, 9, "Pipe"),
        (3, None, 7, None),
        (4, "Tea, loose", 1, "Tea,"),
    ]


def test_reports_match_for_preaggregated_and_line_level_input(lines):
    totals = totals_by(lines, "region", "city", "sale_date", "product_name")
    assert_same_rows(
        reports.dashboard_series(totals, totals), reports.dashboard_series(lines, lines)
    )


def test_duplicate_store_key_fans_out_sales(sales, stores, products):
    stores_with_duplicate = stores.unionByName(stores.filter("store_id = 's1'"))
    lines = enrich_sales(cleaning.clean_sales(sales), stores_with_duplicate, products)
    assert rows(totals_by(lines).select("transactions", "cents")) == [(13, 12_212)]


def test_extra_columns_affect_deduplication_and_are_suffixed_on_collision(
    sales, stores, products
):
    sales_with_till = sales.withColumn("till.no", F.monotonically_increasing_id())
    lines = enrich_sales(
        cleaning.clean_sales(sales_with_till.filter("sale_id = 't1'")),
        stores.withColumn("note", F.lit("of store")),
        products.withColumn("note", F.lit("of product")),
    )
    assert "till.no" in lines.columns
    assert rows(lines.select("note_x", "note_y")) == [("of store", "of product")] * 3


def test_results_do_not_depend_on_ansi_mode(spark, sales, stores, products, lines):
    expected = rows(lines)
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            enrich_sales(cleaning.clean_sales(sales), stores, products), expected
        )
