"""Revenue trends over time.

Windows run over daily or monthly totals rather than sales lines, so partition size is bounded by
the number of periods. Range frames over days or months ensure periods without sales still count.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.money import from_cents, growth_ratio, to_cents
from tillbook.operators.catalog import product_categories
from tillbook.operators.joins import join_null_safe
from tillbook.operators.totals import revenue_as, sale_month, totals_by

# Use whole weeks so that both years in a comparison have the same number of each weekday.
_YEAR_DAYS = 52 * 7


def _dated_totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    return totals_by(lines.filter(F.col("sale_date").isNotNull()), *keys).fillna(
        {"cents": 0}
    )


def _lag_monthly_cents(months: int, *keys: str) -> Column:
    """Return the group's total from ``months`` calendar months earlier; null if it had no sales."""
    month_window = Window.partitionBy(*keys).orderBy(
        F.year("month") * 12 + F.month("month")
    )
    return F.sum("cents").over(month_window.rangeBetween(-months, -months))


def store_moving_revenue(lines: DataFrame) -> DataFrame:
    """Compute each store's daily revenue with trailing 7-day, 28-day and year-to-date totals."""
    daily = _dated_totals(
        lines.filter(F.col("store_id").isNotNull()), "store_id", "sale_date"
    )
    day_window = Window.partitionBy("store_id").orderBy("day_no")
    ytd_window = Window.partitionBy("store_id", F.year("sale_date")).orderBy("day_no")
    cents = F.sum("cents")
    return daily.withColumn("day_no", F.unix_date("sale_date")).select(
        "store_id",
        "sale_date",
        revenue_as("revenue"),
        from_cents(cents.over(day_window.rangeBetween(-6, 0))).alias("revenue_7d"),
        from_cents(cents.over(day_window.rangeBetween(-27, 0))).alias("revenue_28d"),
        from_cents(cents.over(ytd_window)).alias("revenue_ytd"),
    )


def category_growth(lines: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue with month-over-month and year-over-year ratios."""
    cents = F.col("cents")
    return _dated_totals(lines, "category", sale_month()).select(
        "category",
        "month",
        revenue_as("revenue"),
        growth_ratio(cents, _lag_monthly_cents(1, "category")).alias("month_ratio"),
        growth_ratio(cents, _lag_monthly_cents(12, "category")).alias("year_ratio"),
    )


def same_store_growth(lines: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region, using only stores with sales in both months."""
    with_store_id = lines.filter(F.col("store_id").isNotNull())
    current_cents = F.sum("cents")
    prior_cents = F.sum("prior_cents")
    return (
        _dated_totals(with_store_id, "region", "store_id", sale_month())
        .withColumn("prior_cents", _lag_monthly_cents(12, "region", "store_id"))
        .filter(F.col("prior_cents").isNotNull())
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("n_stores"),
            from_cents(current_cents).alias("revenue"),
            from_cents(prior_cents).alias("prior_revenue"),
            growth_ratio(current_cents, prior_cents).alias("ratio"),
        )
    )


def revenue_bridge(
    cleaned: DataFrame, products: DataFrame, year_end: datetime.date
) -> DataFrame:
    """Decompose each category's revenue change: the 52 weeks to ``year_end`` versus the prior 52.

    Revenue (``takings``) is the amount charged on sales with a positive quantity. The change is
    split into ``launched`` and ``dropped`` products and, for products sold in both years, the
    change in units at the prior average price (``volume``) and the remainder (``price``). The four
    components sum to the total change, to the cent.
    """
    age_days = F.datediff(F.lit(year_end), "sale_date")
    year_filters = {"new": age_days < _YEAR_DAYS, "old": age_days >= _YEAR_DAYS}
    measures = {"units": F.col("quantity"), "cents": to_cents(F.col("amount"))}
    sums = (
        F.sum(F.when(in_year, measure)).alias(f"{year}_{name}")
        for year, in_year in year_filters.items()
        for name, measure in measures.items()
    )
    sales = cleaned.filter(
        (F.col("quantity") > 0) & age_days.between(0, 2 * _YEAR_DAYS - 1)
    )
    per_product = sales.groupBy("product_id").agg(*sums)

    old_cents = F.col("old_cents")
    new_cents = F.col("new_cents")
    old_units = F.col("old_units")
    volume_effect = F.rint((F.col("new_units") - old_units) * old_cents / old_units)
    components = {
        "prior_takings": old_cents,
        "launched": F.when(old_cents.isNull(), new_cents),
        "dropped": F.when(new_cents.isNull(), -old_cents),
        "volume": volume_effect,
        "price": new_cents - old_cents - volume_effect,
        "takings": new_cents,
    }
    return (
        join_null_safe(per_product, product_categories(products), ["product_id"])
        .groupBy("category")
        .agg(
            *(
                from_cents(null_to_zero(F.sum(expr))).alias(name)
                for name, expr in components.items()
            )
        )
    )
