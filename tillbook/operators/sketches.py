"""Approximate aggregations using sketches, which are built per task and then merged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null, null_to_zero
from tillbook.functions.dates import parse_day
from tillbook.operators.catalog import product_categories
from tillbook.operators.joins import with_hash_join_hint, join_null_safe

# 2**14 HyperLogLog buckets: at most 16 kB per sketch and a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# About 200 kB per sketch; rank error is within 0.04% at 99% confidence.
KLL_SIZE = 8_192

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

_MERGE_SHARDS = 512


def _distinct_sketch(column_name: str) -> Column:
    # Hash first because the sketch skips empty strings, which are valid ids.
    hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
    return F.hll_sketch_agg(hashed, HLL_BUCKET_BITS)


def _estimate_distinct(sketches: Column | str) -> Column:
    """Return an aggregate that merges a group's HLL sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct receipts and products per store, and chain-wide by merging the sketches."""
    store_sketches = sales.groupBy("store_id").agg(
        F.count("*").alias("n_rows"),
        _distinct_sketch("sale_id").alias("receipts"),
        _distinct_sketch("product_id").alias("n_products"),
    )
    sketch_columns = ("receipts", "n_products")
    per_store = store_sketches.select(
        F.lit("store").alias("level"),
        "store_id",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_columns),
    )
    chain_wide = store_sketches.agg(
        F.lit("chain").alias("level"),
        null_to_zero(F.sum("n_rows")).alias("n_rows"),
        *(_estimate_distinct(name).alias(name) for name in sketch_columns),
    )
    return per_store.unionByName(chain_wide, allowMissingColumns=True)


def _merge_salt() -> Column:
    """Return a salt for merging sketches in two stages when there are few groups.

    Without it, one task per group would have to merge a sketch from every scan task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_SHARDS))


def amount_quantiles(
    sales: DataFrame,
    products: DataFrame,
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
) -> DataFrame:
    """Estimate quantiles of the sale amount per category using KLL sketches.

    Each estimate is an observed amount within 0.1% of the target rank. The sketches are
    randomized, so results for large categories may vary between runs within that bound.
    """
    with_amount = nan_to_null(sales).filter(F.col("amount").isNotNull())
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
        for name, fraction in quantiles.items()
    )
    return (
        join_null_safe(
            with_amount,
            with_hash_join_hint(product_categories(products)),
            ["product_id"],
        )
        .withColumn("shard", _merge_salt())
        .groupBy("category", "shard")
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_double("amount", KLL_SIZE).alias("sketch"),
        )
        .groupBy("category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select("category", "n_rows", *estimates)
    )


def frequent_products(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of rows, in one pass and bounded memory.

    Counts are off by at most ``max_error`` times the total row count. No product at ``min_share``
    is missed, and none more than twice ``max_error`` below it is returned.
    """
    share_threshold = min_share - max_error
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = int(3.5 / max_error)
    max_items = int(1 / share_threshold) + 1
    top_items = F.expr(f"approx_top_k_estimate(sketch, {max_items})")
    return (
        sales.filter(F.col("product_id").isNotNull())
        .withColumn("shard", _merge_salt())
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
        )
        # Without a grouping key Spark also combines empty partitions, which this sketch cannot do.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n_rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(F.inline(top_items).alias("product_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * share_threshold)
    )


def daily_assortment_sketches(sales: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of the products sold on each day."""
    return (
        sales.withColumn("sale_date", parse_day(F.col("sale_date")))
        .filter(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("sale_date")
        .agg(_distinct_sketch("product_id").alias("sketch"))
    )


def rolling_assortment(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct products for each day with sales and for its trailing ``days`` window."""
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("sale_date", "age").alias("sale_date"))
        .agg(
            F.bool_or(is_current_day).alias("traded"),
            _estimate_distinct(F.when(is_current_day, F.col("sketch"))).alias(
                "products_1d"
            ),
            _estimate_distinct("sketch").alias(f"products_{days}d"),
        )
        .filter("traded")
        .drop("traded")
    )
