"""Per-product sales histograms on the ``functions.robust`` grid, used to estimate baselines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.robust import quantize_log, dequantize_log
from tillbook.operators.grouping import estimate_grouping_partitions, sums_by


def product_histograms(
    materialized_sales: DataFrame,
    log_columns: Mapping[str, Column],
    *extra_counts: Column
) -> DataFrame:
    """Count rows (``copies``) and sum ``extra_counts`` per product and ``log_columns`` bin.

    Binning bounds the rows per product, so the result is repartitioned by product. Percentiles
    then need no further shuffle, whose partial aggregates would be larger than the input sales.
    """
    bin_columns = (
        quantize_log(value).alias(name) for name, value in log_columns.items()
    )
    binned = materialized_sales.select(
        "product_id", *bin_columns, F.lit(1).alias("copies"), *extra_counts
    )
    return (
        sums_by(binned, ["product_id", *log_columns], ["product_id"], buffers=2)
        .repartition(estimate_grouping_partitions(binned, buffers=2), "product_id")
        .withColumns({name: dequantize_log(F.col(name)) for name in log_columns})
    )
