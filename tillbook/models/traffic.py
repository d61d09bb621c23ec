"""Decomposition of store traffic into store effects and day effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.store_health import rows_per_store_day
from tillbook.session import get_parallelism


def fit_store_effects(sales: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit row count = store ``level`` * day factor by iterative proportional fitting.

    Days on which a store has no rows are treated as missing, not zero. The store-day counts are
    partitioned by store once and never reshuffled. Each iteration broadcasts the day factors;
    the date range bounds both the broadcast size and the number of rows per store.
    """
    daily_counts = rows_per_store_day(sales).repartition(
        get_parallelism(sales.sparkSession), "store_id"
    )
    store_window = Window.partitionBy("store_id")
    total_rows = F.sum("n_rows")
    factor_sum = F.sum("factor")
    counts_with_factors = daily_counts.withColumn("factor", F.lit(1.0))
    for _ in range(iterations - 1):
        day_factors = (
            counts_with_factors.withColumn(
                "level", total_rows.over(store_window) / factor_sum.over(store_window)
            )
            .groupBy("sale_date")
            .agg((total_rows / F.sum("level")).alias("factor"))
        )
        counts_with_factors = daily_counts.join(
            F.broadcast(day_factors), "sale_date", "left"
        )
    return counts_with_factors.groupBy("store_id").agg(
        F.count("*").alias("n_days"),
        F.avg("n_rows").alias("mean_rows"),
        (total_rows / factor_sum).alias("level"),
    )
