"""Additive measures shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import from_cents, to_cents

MEASURES = ("transactions", "units", "cents")


def summed_measures() -> list[Column]:
    """Return aggregate expressions that roll up finer-grained totals."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def totals_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate line count (``transactions``), ``units`` and revenue in ``cents`` per group.

    ``sales`` holds sales lines or a finer-grained result of this function, so a job can scan the
    lines once and derive many reports from the totals. Null keys form their own group, and a group
    with no priced lines has null cents.
    """
    if "total_revenue" not in sales.columns:
        return sales.groupBy(*keys).agg(*summed_measures())
    return sales.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(to_cents(F.col("total_revenue"))).alias("cents"),
    )


def select_measures(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and the row-level measures that ``totals_by`` would sum."""
    if "total_revenue" not in sales.columns:
        return sales.select(*keys, *MEASURES)
    values = (F.lit(1), F.col("quantity"), to_cents(F.col("total_revenue")))
    return sales.select(
        *keys, *(value.alias(name) for value, name in zip(values, MEASURES))
    )


def totals_with_min_max_by(
    lines: DataFrame, *keys: str, copies: Column | int = 1
) -> DataFrame:
    """Compute ``totals_by`` plus the ``priced`` line count and ``lowest`` and ``highest`` revenue.

    Each row represents ``copies`` identical lines.
    """
    revenue = F.col("total_revenue")
    copies = F.lit(copies)
    return lines.groupBy(*keys).agg(
        F.sum(copies).alias("transactions"),
        F.sum(F.col("quantity") * copies).alias("units"),
        F.sum(to_cents(revenue) * copies).alias("cents"),
        F.sum(F.when(revenue.isNotNull(), copies)).alias("priced"),
        F.min(revenue).alias("lowest"),
        F.max(revenue).alias("highest"),
    )


def revenue_as(name: str) -> Column:
    """Convert the ``cents`` measure to a currency column with the given name."""
    return from_cents(F.col("cents")).alias(name)


def sale_month() -> Column:
    """Return the ``month`` grouping key: the sale date truncated to the first of the month."""
    return month_start("sale_date").alias("month")


def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two ``totals_by`` results that have the same grouping keys."""
    keys = (name for name in left.columns if name not in MEASURES)
    return totals_by(left.unionByName(right), *keys)
