"""Publish sales as a fact table with store and product dimensions.

The full load joins stores and products without deduplicating them, so a duplicate id fans out its
sales. Here each id maps to exactly one dimension member. A run overwrites these tables in its
output folder::

    sales_facts  store_dimension  product_dimension  store_conflicts  product_conflicts

``store_keys`` and ``product_keys`` are append-only, so surrogate keys are stable across loads.
"""

import itertools
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import ConsistencyError
from tillbook.functions.columns import ascending_sort_keys, column, nan_to_null
from tillbook.functions.money import line_revenue
from tillbook.operators.joins import with_hash_join_hint, join_null_safe
from tillbook.operators.ordering import top_rows_per_group
from tillbook.operators.sampling import random_key
from tillbook.session import run_concurrently
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import read_table, replace_tables
from tillbook.sources.workspace import materialize, scratch_folder

FACT_TABLE = "sales_facts"

_KEY_REGISTRY_SCHEMA = "id string, key bigint"


@dataclass(frozen=True)
class Dimension:
    """One row per id in ``members``, with the source rows that differ from them in ``conflicts``."""

    members: DataFrame
    conflicts: DataFrame


def publish_star_schema(
    cleaned: DataFrame, stores: DataFrame, products: DataFrame, output_dir: str
) -> None:
    """Validate that each sale matches exactly one member per dimension, then write all tables."""
    spark = cleaned.sparkSession
    with scratch_folder(spark, "facts") as scratch_dir:
        sales = materialize(cleaned, "cleaned-sales", scratch_dir)
        build_dimension = partial(_dimension, sales, output_dir)
        store_dim, product_dim = run_concurrently(
            spark,
            [
                partial(build_dimension, "store", stores),
                partial(build_dimension, "product", products),
            ],
        )
        priced_sales = join_null_safe(
            sales, with_hash_join_hint(product_dim.members), ["product_id"]
        )
        facts = join_null_safe(priced_sales, store_dim.members, ["store_id"]).select(
            *("sale_id", "store_key", "product_key", "quantity", "sale_date", "amount"),
            line_revenue(F.col("quantity"), F.col("price")).alias("total_revenue"),
        )
        tables = {
            FACT_TABLE: facts,
            "store_dimension": store_dim.members,
            "product_dimension": product_dim.members,
            "store_conflicts": store_dim.conflicts,
            "product_conflicts": product_dim.conflicts,
        }
        replace_tables(tables, output_dir)


def read_star_schema(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the fact table joined to its product and store dimensions."""
    joined = read_table(spark, f"{output_dir}/{FACT_TABLE}")
    for name in ("product", "store"):
        members = read_table(spark, f"{output_dir}/{name}_dimension")
        joined = joined.join(with_hash_join_hint(members), f"{name}_key", "left")
    return joined.select(
        *schemas.SALE_COLUMNS,
        *("store_key", "store_name", "city", "region"),
        *("product_key", "product_name", "category", "price"),
        "total_revenue",
    )


def _dimension(
    sales: DataFrame, output_dir: str, name: str, listed: DataFrame
) -> Dimension:
    """Build a dimension, keeping the row with the fewest nulls for each id.

    Ties are broken by ascending column values. Ids found only in ``sales`` get null attributes.
    """
    id_col, key_col, listed = f"{name}_id", f"{name}_key", nan_to_null(listed)
    null_count = sum(
        column(attribute).isNull().cast("int") for attribute in listed.columns
    )
    deduplicated = top_rows_per_group(
        listed, [id_col], [null_count, *ascending_sort_keys(*listed.columns)], 1
    )
    ids = materialize(
        sales.select(id_col).union(listed.select(id_col)).distinct(), "ids"
    )

    registry = MonthlyTable(
        sales.sparkSession, f"{output_dir}/{name}_keys", _KEY_REGISTRY_SCHEMA
    )
    keys = _assign_surrogate_keys(ids.toDF("id"), registry).toDF(id_col, key_col)
    members = materialize(
        join_null_safe(keys, deduplicated.drop("position"), [id_col]), "members"
    )
    distinct_counts = (F.count_distinct(F.struct(id_col)), F.count_distinct(key_col))
    if set(members.agg(F.count("*"), *distinct_counts).first()) != {ids.count()}:
        raise ConsistencyError(
            f"the {name} dimension does not hold each id once under its own key"
        )
    return Dimension(
        members, listed.subtract(members.select(*map(column, listed.columns)))
    )


def _assign_surrogate_keys(ids: DataFrame, registry: MonthlyTable) -> DataFrame:
    """Return each ``id`` with its surrogate ``key``, hashing new ids and rehashing on collision."""
    for attempt in itertools.count():
        registered = registry.read()
        new_ids = join_null_safe(ids, registered, ["id"], "left_anti")
        if new_ids.isEmpty():
            return join_null_safe(registered, ids, ["id"], "left_semi")
        candidates = new_ids.withColumn("key", random_key(attempt, ["id"])).join(
            registered, "key", "left_anti"
        )
        registry.append(
            top_rows_per_group(candidates, ["key"], ascending_sort_keys("id"), 1)
        )
