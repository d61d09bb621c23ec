"""Imputation of missing sale quantities from the amount charged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.robust import quantized_median, quantized_robust_stddev
from tillbook.models.histograms import product_histograms
from tillbook.models.holdout import is_held_out
from tillbook.operators.catalog import list_prices
from tillbook.operators.cleaning import deduplicate_rows
from tillbook.operators.joins import with_hash_join_hint, join_null_safe
from tillbook.sources.workspace import materialize

_ESTIMATE_RANGE = (1e-6, 1e12)

# Above this robust stddev of log unit price, a product is an open item (priced manually per sale).
_OPEN_PRICE_SPREAD = 0.5


def impute_quantities(
    sales: DataFrame, products: DataFrame, whole_share_threshold: float = 0.9
) -> DataFrame:
    """Return deduplicated sales with a missing or held-out quantity, each with an ``estimate``.

    The estimate is the amount divided by the product's median unit price paid, which reflects
    typical discounts; products without training rows fall back to the list price. It is rounded
    when the product's share of rows with integer quantities exceeds ``whole_share_threshold``.
    The amount is a poor predictor for open items, so they use their median quantity instead.
    """
    quantity = F.col("quantity")
    amount = F.col("amount")
    eligible_sales = deduplicate_rows(sales).filter(
        (amount > 0) & F.col("product_id").isNotNull()
    )
    distinct_sales = materialize(eligible_sales, "distinct-sales")
    histograms = product_histograms(
        distinct_sales.filter((quantity > 0) & ~is_held_out("sale_id")),
        {"log_price": F.log(amount / quantity), "log_quantity": F.log(quantity)},
        (quantity == F.rint(quantity)).cast("int").alias("whole"),
    )
    log_price, log_quantity, frequency = map(
        F.col, ("log_price", "log_quantity", "copies")
    )
    product_stats = histograms.groupBy("product_id").agg(
        F.exp(quantized_median(log_price, frequency)).alias("unit_price"),
        (quantized_robust_stddev(log_price, frequency) > _OPEN_PRICE_SPREAD).alias(
            "is_open_item"
        ),
        F.exp(quantized_median(log_quantity, frequency)).alias("usual_quantity"),
        (F.sum("whole") / F.sum(frequency)).alias("whole_share"),
    )
    catalog_prices = list_prices(products).filter(F.col("list_price") > 0)
    implied_units = F.try_divide(amount, F.coalesce("unit_price", "list_price"))
    units = F.when(F.col("is_open_item"), F.col("usual_quantity")).otherwise(
        implied_units
    )
    rounded_units = F.greatest(F.rint(units), F.lit(1))
    estimate = F.when(
        F.col("whole_share") > whole_share_threshold, rounded_units
    ).otherwise(units)
    lower_bound, upper_bound = map(F.lit, _ESTIMATE_RANGE)
    sales_to_impute = distinct_sales.filter(
        quantity.isNull() | ((quantity > 0) & is_held_out("sale_id"))
    )
    model = with_hash_join_hint(
        materialize(
            catalog_prices.join(product_stats, "product_id", "left"), "quantity-model"
        )
    )
    return join_null_safe(sales_to_impute, model, ["product_id"], "inner").select(
        *sales.columns,
        F.least(F.greatest(estimate, lower_bound), upper_bound).alias("estimate")
    )
