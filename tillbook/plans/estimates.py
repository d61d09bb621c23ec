"""Queries that return estimates from sketches, forecasts and fitted models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import elasticity, segments, unusual_sales
from tillbook.models.categories import classify_products
from tillbook.models.forecast import forecast_revenue
from tillbook.models.quantities import impute_quantities
from tillbook.models.recommendations import recommend_products
from tillbook.models.traffic import fit_store_effects
from tillbook.operators import sketches
from tillbook.plans import chain
from tillbook.sources.tables import replace_table
from tillbook.sources.workspace import generate_temp_path


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and product counts per store and chain-wide."""
    return sketches.distinct_counts(chain.table(spark, data_dir, "raw_sales"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per category, for evaluating the outlier threshold."""
    return sketches.amount_quantiles(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear in at least 0.5% of sales rows."""
    return sketches.frequent_products(chain.table(spark, data_dir, "raw_sales"))


def approx_rolling_assortment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily product sketches and estimate rolling 28-day distinct counts from them alone."""
    path = f"{output_dir or generate_temp_path(spark, 'sketches')}/daily_assortment"
    daily_sketches = sketches.daily_assortment_sketches(
        chain.table(spark, data_dir, "raw_sales")
    )
    return sketches.rolling_assortment(replace_table(daily_sketches, path))


def store_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's daily traffic, controlling for the days on which it had sales."""
    return fit_store_effects(chain.table(spark, data_dir, "raw_sales"))


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known: datetime.date = chain.EXTRACT_DATE - datetime.timedelta(weeks=4),
) -> DataFrame:
    """Forecast four weeks of revenue per region; by default backtest on the extract's last four."""
    return forecast_revenue(chain.sales_lines(spark, data_dir), last_known)


def impute_missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities, and predict held-out ones for validation."""
    return impute_quantities(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )


def classify_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products, and for held-out ones for validation."""
    return classify_products(chain.table(spark, data_dir, "products"))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by their category sales mix."""
    sales, products = chain.read_tables(spark, data_dir, "raw_sales", "products")
    return segments.segment_stores(segments.category_profiles(sales, products))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from units sold and the price paid."""
    return elasticity.fit_price_elasticity(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )


def recommend_store_products(
    spark: SparkSession,
    data_dir: str,
    before: datetime.date = chain.EXTRACT_DATE.replace(month=1, day=1),
) -> DataFrame:
    """Recommend ten new products per store; by default the extract's last year is held out."""
    return recommend_products(chain.table(spark, data_dir, "raw_sales"), before)


def score_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are anomalous for their product and store but within validation limits."""
    scored = unusual_sales.score_sales(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )
    stores = chain.table(spark, data_dir, "stores")
    return unusual_sales.sales_to_review(scored, stores, chain.EXTRACT_LIMITS)
