"""Daily revenue forecasts per region: a recent level times a weekday seasonal factor."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.money import from_cents
from tillbook.operators.totals import revenue_as, totals_by


def forecast_revenue(
    lines: DataFrame,
    cutoff_date: datetime.date,
    horizon_days: int = 28,
    level_weeks: int = 8,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` revenue for the days after ``cutoff_date``.

    Lines after the cutoff are used only for actuals. The level and seasonal factors use medians
    for robustness to outliers: a single mistyped quantity can outweigh a month of valid sales.
    """
    day = F.col("sale_date")
    cents = F.col("cents")
    factor = F.col("factor")
    history_start = cutoff_date - datetime.timedelta(weeks=seasonality_weeks, days=-1)
    horizon_end = cutoff_date + datetime.timedelta(days=horizon_days)
    calendar = _daily_calendar(lines, history_start, cutoff_date, horizon_end)

    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", F.weekday(day))
    median_cents = F.median(F.when(day <= cutoff_date, cents))
    is_recent = F.datediff(F.lit(cutoff_date), day).between(0, 7 * level_weeks - 1)
    level = F.median(F.when(is_recent, F.try_divide(cents, factor))).over(region_window)
    weekday_factor = F.coalesce(
        F.try_divide(
            median_cents.over(weekday_window), median_cents.over(region_window)
        ),
        F.lit(1),
    )
    return (
        calendar.withColumn("factor", weekday_factor)
        .withColumn("forecast", from_cents(null_to_zero(level) * factor))
        .filter(day > cutoff_date)
        .select("region", day, revenue_as("actual"), "forecast")
    )


def _daily_calendar(
    lines: DataFrame,
    start: datetime.date,
    cutoff_date: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Zero-fill each region's daily cents from ``start`` (or its first sale if later) to ``end``."""
    day = F.col("sale_date")
    daily_totals = totals_by(
        lines.filter(F.col("region").isNotNull() & (day <= end)), "region", day
    )
    cents_by_day = F.map_from_entries(
        F.collect_list(F.when(day >= start, F.struct(day, "cents")))
    )
    return (
        daily_totals.groupBy("region")
        .agg(F.min(day).alias("opened"), cents_by_day.alias("by_day"))
        .filter(F.col("opened") <= cutoff_date)
        .withColumn("sale_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .filter(day >= F.col("opened"))
        .select(
            "region", day, null_to_zero(F.try_element_at("by_day", day)).alias("cents")
        )
    )
