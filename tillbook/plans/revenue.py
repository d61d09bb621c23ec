"""Revenue reports computed directly from the raw tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import breakdowns, cleaning, reports, trends
from tillbook.plans import chain


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum revenue per sales line."""
    return reports.revenue_stats(chain.product_totals(spark, data_dir))


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units and revenue by store and day, highest revenue first."""
    return reports.store_daily_revenue(chain.sales_lines(spark, data_dir))


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store and day, formatted as currency."""
    return reports.store_daily_labels(chain.sales_lines(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, including sales with no known city, with labels in thousands."""
    return reports.city_revenue(chain.sales_lines(spark, data_dir))


def known_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, excluding sales with no known city."""
    return reports.known_city_revenue(chain.sales_lines(spark, data_dir))


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue, with each region's percentage of the total."""
    return reports.region_revenue_share(chain.sales_lines(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue across all stores."""
    return reports.daily_trend(chain.sales_lines(spark, data_dir))


def top_three_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by units sold, with category and revenue."""
    totals_df = chain.product_totals(spark, data_dir, "product_name", "category")
    return reports.best_selling_products(totals_df, 3)


def top_seven_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven product names by units sold, with chart labels."""
    return reports.best_selling_names(
        chain.product_totals(spark, data_dir, "product_name"), 7
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by region, city and store, with each subtotal's share of its parent."""
    return breakdowns.revenue_rollup(chain.sales_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and receipts for every combination of region, category and month."""
    return breakdowns.revenue_cube(chain.sales_lines(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per store and month."""
    return breakdowns.top_products_per_store(chain.sales_lines(spark, data_dir))


def weekday_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by weekday for each city and category."""
    return breakdowns.weekday_revenue(chain.sales_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to revenue-generating products by cumulative revenue share."""
    return breakdowns.abc_classes(chain.product_totals(spark, data_dir, "product_id"))


def receipt_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt size and value by region, with exact percentiles."""
    return breakdowns.receipt_percentiles(chain.sales_lines(spark, data_dir))


def store_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with rolling and year-to-date totals."""
    return trends.store_moving_revenue(chain.sales_lines(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by category, with month-over-month and year-over-year growth."""
    return trends.category_growth(chain.sales_lines(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth by region, excluding store openings and closures."""
    return trends.same_store_growth(chain.sales_lines(spark, data_dir))


def revenue_bridge(
    spark: SparkSession, data_dir: str, year_end: datetime.date = chain.EXTRACT_DATE
) -> DataFrame:
    """Split each category's yearly change in sales amount into range, volume and price effects."""
    sales_df, products_df = chain.read_tables(spark, data_dir, "raw_sales", "products")
    return trends.revenue_bridge(cleaning.clean_sales(sales_df), products_df, year_end)
