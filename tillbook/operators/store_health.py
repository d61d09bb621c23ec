"""Data quality metrics for each store's sales reporting.

Window functions here run over one row per store and day, so partition size is bounded by the
number of days regardless of sales volume.
"""

import datetime
import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_day
from tillbook.operators.cleaning import deduplicate_with_counts, deduplicate_rows
from tillbook.operators.joins import join_null_safe


def rows_per_store_day(sales: DataFrame) -> DataFrame:
    """Count raw rows per store and day as ``n_rows``, skipping null store ids and invalid dates."""
    return (
        sales.withColumn("sale_date", parse_day(F.col("sale_date")))
        .filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.count("*").alias("n_rows"))
    )


def quality_scorecard(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count each store's raw rows by defect type and compute the share with any defect."""
    catalog = products.select("product_id", F.lit(True).alias("listed")).distinct()
    defects = {
        "null_quantity": F.col("quantity").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "null_amount": F.col("amount").isNull(),
        "bad_date": parse_day(F.col("sale_date")).isNull(),
        "unknown_product": F.col("listed").isNull(),
    }
    flagged = join_null_safe(
        deduplicate_with_counts(sales), catalog, ["product_id"]
    ).withColumns(defects)
    copies, n_rows = F.col("copies"), F.sum("copies")
    has_defect = reduce(operator.or_, map(F.col, defects))
    return flagged.groupBy("store_id").agg(
        n_rows.alias("n_rows"),
        (n_rows - F.count("*")).alias("repeats"),
        *(
            F.sum(F.when(F.col(name), copies).otherwise(0)).alias(name)
            for name in defects
        ),
        (F.sum(F.when(has_defect, copies).otherwise(0)) / n_rows).alias("defect_share"),
    )


def reporting_gaps(sales: DataFrame, run_date: datetime.date) -> DataFrame:
    """Find the date ranges with no rows between two days on which a store reported."""
    sale_date = F.col("sale_date")
    previous_date = F.lag(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    return (
        rows_per_store_day(sales)
        .filter(sale_date <= run_date)
        .select(
            "store_id",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub(sale_date, 1).alias("gap_end"),
            (F.datediff(sale_date, previous_date) - 1).alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def unusual_days(sales: DataFrame, threshold: float = 5) -> DataFrame:
    """Find outliers in each store's daily distinct row count using median absolute deviation."""
    store_window = Window.partitionBy("store_id")
    deviation = F.col("n_rows") - F.col("median_rows")
    return (
        rows_per_store_day(deduplicate_rows(sales, buffers=2))
        .withColumn("median_rows", F.median("n_rows").over(store_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(store_window))
        .withColumn("score", deviation / F.greatest("mad", F.lit(1)))
        .filter(F.abs("score") > threshold)
    )
