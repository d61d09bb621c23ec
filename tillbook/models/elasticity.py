"""Price elasticity of demand by product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import deduplicate_rows

# Unit-price-to-list-price ratios outside this range are data entry errors, not discounts.
PLAUSIBLE_PRICE_RATIOS = (0.25, 4)


def fit_price_elasticity(
    sales: DataFrame, products: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Regress ln(quantity) on ln(price paid / list price) per category using least squares.

    The slope is the ``elasticity``: -1 means that a 1% price cut sells 1% more units. Each sale is
    joined to every distinct category and price that the catalogue has for its product.
    """
    quantity = F.col("quantity")
    ratio = F.col("ratio")
    catalog_prices = deduplicate_rows(
        products.select("product_id", "category", "price")
    )
    observations = (
        deduplicate_rows(sales)
        .filter((quantity > 0) & (F.col("amount") > 0))
        .join(catalog_prices.filter(F.col("price") > 0), "product_id")
        .withColumn("ratio", F.try_divide("amount", quantity * F.col("price")))
        .filter(ratio.between(*PLAUSIBLE_PRICE_RATIOS))
        .withColumns({"x": F.log(ratio), "y": F.log(quantity)})
    )
    return (
        observations.groupBy("category")
        .agg(
            F.count("*").alias("n_pairs"),
            F.regr_slope("y", "x").alias("elasticity"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.when(F.min(quantity) < F.max(quantity), F.regr_r2("y", "x")).alias(
                "r_squared"
            ),
            (F.min(ratio) < F.max(ratio)).alias("prices_vary"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & F.col("prices_vary"))
        .drop("prices_vary")
    )
