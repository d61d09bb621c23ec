"""Enrich cleaned sales into sales lines, the input to every revenue report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null, quote_identifier
from tillbook.functions.money import line_revenue
from tillbook.operators.joins import join_null_safe
from tillbook.operators.totals import totals_with_min_max_by

# The (left, right) suffixes for column names that appear on both sides of a join.
COLLISION_SUFFIXES = ("_x", "_y")


def join_dimensions(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join cleaned sales to the dimensions, appending store columns, then product columns.

    Unmatched ids produce nulls, null ids match each other, and duplicate dimension ids fan out
    their sales. The catalogue may be too large to broadcast, so it is joined first, while the
    rows to be shuffled are still narrow.
    """
    store_cols = [name for name in stores.columns if name != "store_id"]
    product_cols = [name for name in products.columns if name != "product_id"]
    return (
        sales.alias("sale")
        .join(
            nan_to_null(products).alias("p"),
            F.expr("sale.product_id <=> p.product_id"),
            "left",
        )
        .join(stores.alias("s"), F.expr("sale.store_id <=> s.store_id"), "left")
        .selectExpr(
            "sale.*",
            *(f"s.{quote_identifier(name)}" for name in store_cols),
            *(f"p.{quote_identifier(name)}" for name in product_cols),
        )
        .toDF(
            *_joined_column_names(
                _joined_column_names(sales.columns, store_cols), product_cols
            )
        )
    )


def enrich_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add store columns, product columns and ``total_revenue`` to cleaned sales.

    Revenue is quantity times catalogue price; the amount charged at the till is ignored.
    """
    revenue = line_revenue(F.col("quantity"), F.col("price"))
    return join_dimensions(sales, stores, products).withColumn("total_revenue", revenue)


def product_totals(
    sales: DataFrame, stores: DataFrame, products: DataFrame, *keys: str
) -> DataFrame:
    """Compute ``totals_with_min_max_by`` for product columns without enriching every sale.

    Line revenue depends only on product and quantity, so cleaned sales are pre-aggregated on
    those columns before the catalogue join. This keeps the join small and free of hot keys.
    """
    store_sales = join_null_safe(sales, stores.select("store_id"), ["store_id"])
    counts = store_sales.groupBy("product_id", "quantity").agg(
        F.count("*").alias("_lines")
    )
    priced = join_null_safe(counts, nan_to_null(products), ["product_id"])
    lines = priced.withColumn(
        "total_revenue", line_revenue(F.col("quantity"), F.col("price"))
    )
    return totals_with_min_max_by(lines, *keys, copies=F.col("_lines"))


def _joined_column_names(left: list[str], right: list[str]) -> list[str]:
    return [
        name + suffix if name in left and name in right else name
        for names, suffix in zip((left, right), COLLISION_SUFFIXES)
        for name in names
    ]
