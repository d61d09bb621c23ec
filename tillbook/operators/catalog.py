"""Product catalogue analysis and lookup tables with one row per product id."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null, null_to_zero
from tillbook.functions.dates import parse_day
from tillbook.functions.text import comparable_name
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import join_null_safe
from tillbook.sources.workspace import materialize


def list_prices(products: DataFrame) -> DataFrame:
    """Return one ``list_price`` per product id, taking the maximum for duplicate ids."""
    return (
        nan_to_null(products)
        .groupBy("product_id")
        .agg(F.max("price").alias("list_price"))
    )


def product_categories(products: DataFrame) -> DataFrame:
    """Return one ``category`` per product id, taking the minimum for duplicate ids."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def slow_movers(
    products: DataFrame,
    sales: DataFrame,
    run_date: datetime.date,
    lookback_days: int = 90,
) -> DataFrame:
    """Return catalogue products with no sales in the ``lookback_days`` ending on the run date."""
    sales_summary = (
        nan_to_null(sales)
        .withColumn("sale_date", parse_day(F.col("sale_date")))
        .filter((F.col("quantity") > 0) & (F.col("sale_date") <= run_date))
        .groupBy("product_id")
        .agg(
            F.max("sale_date").alias("last_sold"),
            F.count_distinct("store_id").alias("n_stores"),
        )
    )
    product_ids = (
        products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    )
    idle_days = F.datediff(F.lit(run_date), "last_sold")
    return (
        product_ids.join(sales_summary, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days >= lookback_days))
        .select(
            "product_id",
            "last_sold",
            idle_days.alias("idle_days"),
            null_to_zero("n_stores").alias("n_stores"),
        )
    )


def duplicate_groups(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Group product ids into connected components by shared current or historical names.

    Each id has an edge only to the minimum id for each of its names, so the edge count is linear
    rather than quadratic in the number of ids sharing a name.
    """
    all_names = products.unionByName(updates, allowMissingColumns=True).select(
        "product_id", comparable_name(F.col("product_name")).alias("name")
    )
    product_names = materialize(
        all_names.filter(F.col("product_id").isNotNull()).distinct(), "product-names"
    )
    named_products = product_names.filter(F.col("name").isNotNull())
    min_id_per_name = named_products.groupBy("name").agg(
        F.min("product_id").alias("first_bearer")
    )
    edges = join_null_safe(named_products, min_id_per_name, ["name"]).select(
        "product_id", "first_bearer"
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    product_groups = (
        product_names.select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    member_counts = components.groupBy("group_id").agg(
        F.count("*").alias("other_members")
    )
    return join_null_safe(product_groups, member_counts, ["group_id"]).select(
        "product_id",
        "group_id",
        (null_to_zero("other_members") + 1).alias("group_size"),
    )
