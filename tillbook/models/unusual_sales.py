"""Anomaly scoring of sales against product and store baselines.

Fixed limits catch extreme values but miss contextual outliers, such as a carry bag charged at the
price of a kettle, or two hundred televisions on one receipt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.robust import quantized_median, quantized_robust_stddev
from tillbook.models.histograms import product_histograms
from tillbook.operators.catalog import list_prices
from tillbook.operators.cleaning import deduplicate_rows
from tillbook.operators.joins import with_hash_join_hint, join_null_safe
from tillbook.operators.validation import Limits
from tillbook.sources.workspace import materialize

# Weight of a product's or store's prior, as an equivalent number of observed rows.
PRIOR_ROWS = 4

# Log-scale stddev floors, so that ordinary discounts on low-variance products are not flagged.
MIN_PRICE_SPREAD = 0.2
MIN_QUANTITY_SPREAD = 0.75


def score_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the deduplicated sales, each with an anomaly ``score`` and its ``reason``.

    The score is the larger of the robust z-scores for unit price (two-sided) and quantity (upper
    tail) against the product baseline, adjusted for the store's price level and order size.
    Baselines are fitted on sales with a positive quantity and amount. Other sales are scored on
    their absolute values, and a missing quantity is inferred from the amount.
    """
    quantity = F.col("quantity")
    amount = F.col("amount")
    log_quantity = F.log(F.abs(quantity))
    log_amount = F.log(F.abs(amount))
    derived_columns = {
        "log_price": log_amount - log_quantity,
        "log_quantity": log_quantity,
        "is_sound": (quantity > 0) & (amount > 0),
    }
    distinct_sales = materialize(deduplicate_rows(sales), "distinct-sales")
    baselines = materialize(
        _product_baselines(distinct_sales.withColumns(derived_columns), products),
        "norms",
    )
    # Log values compress poorly, so compute them after the shuffle.
    sales_with_baselines = join_null_safe(
        distinct_sales, with_hash_join_hint(baselines), ["product_id"]
    ).withColumns(derived_columns)
    store_biases = sales_with_baselines.groupBy("store_id").agg(
        _store_bias("price"), _store_bias("quantity")
    )
    expected_log_price = F.col("price_norm") + F.col("price_habit")
    expected_log_quantity = F.col("quantity_norm") + F.col("quantity_habit")
    price_score = null_to_zero(
        (F.col("log_price") - expected_log_price) / F.col("price_spread")
    )
    log_units = F.coalesce(log_quantity, log_amount - expected_log_price)
    quantity_score = null_to_zero(
        (log_units - expected_log_quantity) / F.col("quantity_spread")
    )
    reason = (
        F.when(amount < 0, "negative_amount")
        .when(null_to_zero(amount) == 0, "not_charged")
        .when(null_to_zero(quantity) <= 0, "charged_without_quantity")
        .when(quantity_score > F.abs(price_score), "quantity_high")
        .when(price_score > 0, "price_high")
        .otherwise("price_low")
    )
    return join_null_safe(
        sales_with_baselines, materialize(store_biases, "habits"), ["store_id"]
    ).select(
        *sales.columns,
        F.exp(expected_log_price).alias("usual_price"),
        F.exp(expected_log_quantity).alias("usual_quantity"),
        F.greatest(F.abs(price_score), quantity_score).alias("score"),
        reason.alias("reason"),
    )


def sales_to_review(
    scored_sales: DataFrame, stores: DataFrame, limits: Limits, threshold: float = 4
) -> DataFrame:
    """Return high-scoring sales within the fixed limits, with the ``store_name`` for follow-up."""
    within_limits = (null_to_zero("amount") <= limits.max_amount) & (
        null_to_zero("quantity") <= limits.max_quantity
    )
    store_names = stores.groupBy("store_id").agg(
        F.min("store_name").alias("store_name")
    )
    return join_null_safe(
        scored_sales.filter(within_limits & (F.col("score") > threshold)),
        store_names,
        ["store_id"],
    )


def _null_if_invalid(value: Column) -> Column:
    return F.when(F.col("is_sound"), value)


def _shrink_to_prior(estimate: Column, sample_size: Column, prior: Column) -> Column:
    """Average ``estimate`` and ``prior``, weighted by ``sample_size`` and ``PRIOR_ROWS``."""
    return (null_to_zero(estimate) * sample_size + prior * PRIOR_ROWS) / (
        sample_size + PRIOR_ROWS
    )


def _store_bias(metric: str) -> Column:
    """Aggregate a store's median residual from the product baselines, shrunk towards zero."""
    residual = _null_if_invalid(F.col(f"log_{metric}") - F.col(f"{metric}_norm"))
    return _shrink_to_prior(
        quantized_median(residual), F.count(residual), F.lit(0)
    ).alias(f"{metric}_habit")


def _product_baselines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and robust stddev of each product's log price and log quantity.

    The prior is one unit at the list price, or at chain-wide prices if there is no list price.
    """
    valid_log_price = _null_if_invalid(F.col("log_price"))
    valid_log_quantity = _null_if_invalid(F.col("log_quantity"))
    global_median, global_stddev = (
        sales.agg(
            quantized_median(valid_log_price), quantized_robust_stddev(valid_log_price)
        )
        .fillna(0)
        .first()
    )
    histograms = product_histograms(
        sales, {"log_price": valid_log_price, "log_quantity": valid_log_quantity}
    )
    log_price, log_quantity, frequency = map(
        F.col, ("log_price", "log_quantity", "copies")
    )
    product_stats = histograms.groupBy("product_id").agg(
        null_to_zero(F.sum(F.when(log_price.isNotNull(), frequency))).alias("history"),
        quantized_median(log_price, frequency).alias("price_norm"),
        quantized_robust_stddev(log_price, frequency).alias("price_spread"),
        quantized_median(log_quantity, frequency).alias("quantity_norm"),
        quantized_robust_stddev(log_quantity, frequency).alias("quantity_spread"),
    )
    has_list_price = F.col("list_price") > 0
    priors = {
        "price_norm": F.when(has_list_price, F.log("list_price")).otherwise(
            global_median
        ),
        "price_spread": F.when(has_list_price, MIN_PRICE_SPREAD).otherwise(
            global_stddev
        ),
        "quantity_norm": F.lit(0),
        "quantity_spread": F.lit(MIN_QUANTITY_SPREAD),
    }
    shrunk_estimates = {
        name: _shrink_to_prior(F.col(name), F.col("history"), priors[name])
        for name in priors
    }
    return (
        join_null_safe(product_stats, list_prices(products), ["product_id"])
        .withColumns(shrunk_estimates)
        .withColumn("price_spread", F.greatest("price_spread", F.lit(MIN_PRICE_SPREAD)))
        .withColumn(
            "quantity_spread", F.greatest("quantity_spread", F.lit(MIN_QUANTITY_SPREAD))
        )
        .select("product_id", *priors)
    )
