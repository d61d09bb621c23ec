"""Raw sales cleaning: repair, deduplicate, then handle missing values.

The order determines what counts as a duplicate. Rows that differ only in their negative quantities
merge, because repair runs first. Null and 0 quantities stay distinct, as nulls are filled last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null, null_to_zero
from tillbook.operators.grouping import sums_by
from tillbook.operators.validation import Limits, repair_sales


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``, treating NaN as null."""
    row_counts = sums_by(nan_to_null(df).withColumn("_copies", F.lit(1)), df.columns)
    return row_counts.withColumnRenamed("_copies", "copies")


def deduplicate_rows(df: DataFrame, buffers: int = 1) -> DataFrame:
    """Remove duplicate rows, treating NaN as null.

    ``buffers`` counts this step and each aggregation or sort that follows it in the same task.
    """
    return sums_by(nan_to_null(df), df.columns, buffers=buffers)


def whole_units(quantity: Column) -> Column:
    """Truncate a repaired quantity to a long: 0 if it is missing, null if ``overflows_long``."""
    return F.when(
        ~overflows_long(null_to_zero(quantity)),
        null_to_zero(quantity).try_cast("bigint"),
    )


def overflows_long(quantity: Column) -> Column:
    """Return whether a quantity overflows a long. The sale is kept, with null units and revenue."""
    return quantity >= float(2**63)


def handle_missing_values(distinct_sales: DataFrame) -> DataFrame:
    """Drop sales with a null amount and convert quantities to whole units."""
    sales_with_amount = distinct_sales.filter(F.col("amount").isNotNull())
    return sales_with_amount.withColumn("quantity", whole_units(F.col("quantity")))


def clean_sales(
    sales: DataFrame, min_quantity: float = Limits.min_quantity
) -> DataFrame:
    """Return cleaned, typed sales. Extra columns are preserved and included in deduplication.

    The only shuffle is keyed on the whole row and frequent duplicates are combined map-side, so
    neither a popular product nor a heavily duplicated row causes skew.
    """
    return handle_missing_values(
        sums_by(repair_sales(sales, min_quantity), sales.columns)
    )


def removal_counts(sales_with_counts: DataFrame, *keys: str) -> DataFrame:
    """Reconcile raw and cleaned row counts, given ``deduplicate_with_counts`` of repaired sales."""
    rows_in = null_to_zero(F.sum("copies"))
    return sales_with_counts.groupBy(*keys).agg(
        rows_in.alias("rows_in"),
        (rows_in - F.count("*")).alias("duplicates_removed"),
        (F.count("*") - F.count("amount")).alias("nulls_dropped"),
        F.count("amount").alias("rows_cleaned"),
        F.count_if(overflows_long(F.col("quantity"))).alias("oversized_quantities"),
    )
