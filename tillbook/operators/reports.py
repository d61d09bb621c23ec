"""Standard sales reports.

Each report accepts sales lines or any ``totals_by`` aggregate that retains its grouping columns;
``revenue_stats`` needs aggregates from ``totals_with_min_max_by``. Reports group by name rather
than id, because that is how users identify stores and products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import ranking_sort_keys, null_to_zero
from tillbook.functions.dates import month_day_label
from tillbook.functions.text import first_word
from tillbook.operators.joins import union_all
from tillbook.operators.ordering import rank_summary, top_rows
from tillbook.operators.totals import totals_with_min_max_by, revenue_as, totals_by

STORE_DAY = ("store_name", "city", "sale_date")


def revenue_stats(sales: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum line revenue, ignoring nulls."""
    totals = (
        totals_with_min_max_by(sales) if "total_revenue" in sales.columns else sales
    )
    return totals.agg(
        money.from_cents(F.sum("cents") / F.sum("priced")).alias("mean_revenue"),
        F.max("highest").alias("max_revenue"),
        F.min("lowest").alias("min_revenue"),
    )


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return transactions, units and revenue per store and day, highest revenue first."""
    return (
        totals_by(sales, *STORE_DAY)
        .select(
            *STORE_DAY,
            "transactions",
            F.col("units").alias("total_qty"),
            revenue_as("daily_revenue"),
        )
        .orderBy(*ranking_sort_keys("daily_revenue", *STORE_DAY))
    )


def store_daily_labels(sales: DataFrame) -> DataFrame:
    """Format revenue per store and day as currency strings, with and without cents."""
    return totals_by(sales, *STORE_DAY).select(
        *STORE_DAY,
        money.exact_label(F.col("cents")).alias("exact_label"),
        money.whole_label(F.col("cents")).alias("whole_label"),
    )


def city_revenue(sales: DataFrame) -> DataFrame:
    """Rank all cities by revenue, grouping sales with no known city under null."""
    ranked = rank_summary(totals_by(sales, "city"), ranking_sort_keys("cents", "city"))
    label = money.thousands_label(F.col("cents"))
    return ranked.select("city", revenue_as("rev"), "position", label.alias("label"))


def known_city_revenue(sales: DataFrame) -> DataFrame:
    """Rank non-null cities by revenue. A city with only unpriced sales has a revenue of 0."""
    cities = totals_by(sales.filter(F.col("city").isNotNull()), "city").fillna(
        {"cents": 0}
    )
    ranked = rank_summary(cities, ranking_sort_keys("cents", "city"))
    return ranked.select("city", revenue_as("city_revenue"), "position")


def region_revenue_share(sales: DataFrame) -> DataFrame:
    """Rank regions by revenue, with each region's percentage of the total."""
    ranked = rank_summary(
        totals_by(sales, "region"), ranking_sort_keys("cents", "region")
    )
    share = money.percent(F.col("cents"), F.sum("cents").over(Window.partitionBy()))
    return ranked.select(
        "region", revenue_as("rev"), share.alias("share_percent"), "position"
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return revenue for each day with sales, in ascending date order with nulls first."""
    day = F.col("sale_date")
    ranked = rank_summary(totals_by(sales, "sale_date"), [day.asc_nulls_first()])
    return ranked.select(
        day, revenue_as("rev"), month_day_label(day).alias("label"), "position"
    )


def best_selling_products(sales: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` (product name, category) pairs by units sold."""
    keys = ("product_name", "category")
    return top_rows(
        totals_by(sales, *keys), ranking_sort_keys("units", *keys), count
    ).select(
        "position",
        *keys,
        F.col("units").alias("total_qty_sold"),
        revenue_as("total_revenue"),
    )


def best_selling_names(sales: DataFrame, count: int = 7) -> DataFrame:
    """Return the top product names by units sold across categories, with one-word labels."""
    name = F.col("product_name")
    top_products = top_rows(
        totals_by(sales, name), ranking_sort_keys("units", "product_name"), count
    )
    return top_products.select(
        "position",
        name,
        F.col("units").alias("qty"),
        first_word(name).alias("short_label"),
    )


def headline_figures(by_place: DataFrame, by_product: DataFrame) -> DataFrame:
    """Return one row of KPIs: transactions, revenue, and the top city, product name and category.

    ``by_place`` must contain ``city``; ``by_product`` must contain ``product_name`` and
    ``category``.
    """
    return totals_by(by_place).select(
        null_to_zero("transactions").alias("total_transactions"),
        revenue_as("total_revenue"),
        _get_top_key(by_place, "city", "cents").alias("top_city"),
        _get_top_key(by_product, "product_name", "units").alias("top_product"),
        _get_top_key(by_product, "category", "cents").alias("top_category"),
    )


def _get_top_key(sales: DataFrame, key: str, measure: str) -> Column:
    return (
        totals_by(sales, key)
        .orderBy(*ranking_sort_keys(measure, key))
        .limit(1)
        .select(key)
        .scalar()
    )


def dashboard_series(by_place: DataFrame, by_product: DataFrame) -> DataFrame:
    """Return the dashboard's four ordered series as (panel, position, label, value) rows.

    ``by_place`` must contain ``city``, ``region`` and ``sale_date``; ``by_product`` must contain
    ``product_name``.
    """
    panels = [
        _to_panel("city", city_revenue(by_place), "city", "rev"),
        _to_panel("product", best_selling_names(by_product), "product_name", "qty"),
        _to_panel("day", daily_trend(by_place), "sale_date", "rev"),
        _to_panel("region", region_revenue_share(by_place), "region", "rev"),
    ]
    return union_all(panels)


def _to_panel(
    panel_name: str, report: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    return report.select(
        F.lit(panel_name).alias("panel"),
        F.col("position").cast("bigint"),
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )
