"""Readers for the chain's tables, each stored as a ``<name>.parquet`` file or directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs.sales_load import InputPaths
from tillbook.operators import enrichment
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.joins import with_hash_join_hint
from tillbook.operators.validation import Limits
from tillbook.streaming.base import read_stream

TABLES = {
    "raw_sales": schemas.SALES,
    "products": schemas.PRODUCTS,
    "stores": schemas.STORES,
    "sales_feed": schemas.SALES_FEED,
    "product_updates": schemas.PRODUCT_UPDATES,
    "csv_files": schemas.DELIVERIES,
}

# The last day of the raw_sales extract, used as the default run date for queries.
EXTRACT_DATE = datetime.date(2026, 6, 28)
EXTRACT_LIMITS = Limits(run_date=EXTRACT_DATE)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``TABLES``."""
    return f"{data_dir}/{name}.parquet"


def input_paths(data_dir: str) -> InputPaths:
    """Return the three input paths for the sales load."""
    return InputPaths(
        *(table_path(data_dir, name) for name in ("raw_sales", "products", "stores"))
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a table in ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in ``TABLES``, in the given order."""
    return [table(spark, data_dir, name) for name in names]


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``TABLES`` as a streaming file source."""
    return read_stream(spark, table_path(data_dir, name), TABLES[name])


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales enriched with store, product and revenue, without persisting them."""
    sales, stores, products = read_tables(
        spark, data_dir, "raw_sales", "stores", "products"
    )
    return enrichment.enrich_sales(
        clean_sales(sales), with_hash_join_hint(stores), with_hash_join_hint(products)
    )


def product_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return the totals of ``sales_lines`` grouped by the given product columns."""
    sales, stores, products = read_tables(
        spark, data_dir, "raw_sales", "stores", "products"
    )
    return enrichment.product_totals(clean_sales(sales), stores, products, *keys)
