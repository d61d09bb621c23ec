"""Detect data drift that passes validation, such as a store sending cents instead of rupees."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.operators.cleaning import deduplicate_rows
from tillbook.operators.joins import join_null_safe
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.workspace import materialize

_SERIES_KEYS = ["store_id", "column_name"]

# Sentinel bins that sort below the log2 bin of any positive double.
_MISSING, _NEGATIVE, _ZERO = -2002, -2001, -2000


def weekly_drift(
    baseline: DataFrame,
    feed: DataFrame,
    value_cols: Sequence[str] = ("quantity", "amount"),
    false_alarms: float = 1e-4,
    threshold: float = 0.1,
) -> DataFrame:
    """Measure each store's drift from its baseline per upload week, largest excess first.

    Deduplicated sales are counted in ordered bins: missing, negative, zero, and one per power of
    two. ``distance`` is the Kolmogorov-Smirnov statistic, the largest gap between the two CDFs.
    ``excess`` is how far it exceeds the critical value for these sample sizes at significance
    level ``false_alarms``, and ``is_drifting`` is true if ``excess`` is above ``threshold``. All
    three are null for a store with no baseline rows.
    """
    upload_date = utc_day("received_at")
    week_keys = [*_SERIES_KEYS, "week"]
    sales = feed.select(
        *SALE_COLUMNS, F.date_sub(upload_date, F.weekday(upload_date)).alias("week")
    )
    weekly_bins = materialize(_bin_counts(sales, value_cols, "week"), "weekly-classes")
    baseline_bins = _bin_counts(baseline, value_cols).withColumnRenamed(
        "count", "usual"
    )
    baseline_by_week = join_null_safe(
        weekly_bins.select(*week_keys).distinct(), baseline_bins, _SERIES_KEYS, "inner"
    )

    window = Window.partitionBy(*week_keys)
    weekly_cdf, baseline_cdf = (
        F.try_divide(
            F.sum(name).over(window.orderBy("size_class")), F.sum(name).over(window)
        )
        for name in ("count", "usual")
    )
    inverse_size_sum = F.try_divide(F.lit(1), "n_rows") + F.try_divide(
        F.lit(1), "baseline_rows"
    )
    critical_value = F.sqrt(math.log(2 / false_alarms) / 2 * inverse_size_sum)
    return (
        weekly_bins.unionByName(baseline_by_week, allowMissingColumns=True)
        .fillna(0, ["count", "usual"])
        .withColumn("gap", F.abs(weekly_cdf - baseline_cdf))
        .groupBy("store_id", "week", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum("usual").alias("baseline_rows"),
            F.max("gap").alias("distance"),
        )
        .withColumn("excess", F.col("distance") - F.least("distance", critical_value))
        .withColumn("is_drifting", F.col("excess") > threshold)
        .orderBy(F.desc("excess"), *week_keys)
    )


def _bin_counts(sales: DataFrame, value_cols: Sequence[str], *keys: str) -> DataFrame:
    value = F.col("value")
    bin_id = (
        F.when(value.isNull(), _MISSING)
        .when(value < 0, _NEGATIVE)
        .when(value == 0, _ZERO)
        .otherwise(F.rint(F.log2(value)))
    )
    return (
        deduplicate_rows(sales, buffers=2)
        .unpivot(["store_id", *keys], list(value_cols), "column_name", "value")
        .groupBy(*_SERIES_KEYS, *keys, bin_id.alias("size_class"))
        .count()
    )
