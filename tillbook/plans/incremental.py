"""Incremental loads that apply sales uploads and catalog changes to stored tables.

Each query processes the entire backlog. Given the ``output_dir`` of a previous or interrupted run,
it resumes from the stored state and produces the same result.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.backfill import BackfilledSales
from tillbook.jobs.daily_load import DailyLoad
from tillbook.jobs.reporting import SALES_TABLE
from tillbook.jobs.restatement import DailyStoreTotals
from tillbook.jobs.upserts import CorrectedSales, ProductCatalog
from tillbook.operators.changes import split_into_day_batches
from tillbook.operators.cleaning import clean_sales
from tillbook.plans import chain
from tillbook.sources.workspace import generate_temp_path


def incremental_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the cleaned extract, add the uploads incrementally and return the daily audit."""
    sales, feed = chain.read_tables(spark, data_dir, "raw_sales", "sales_feed")
    load = DailyLoad(spark, output_dir or generate_temp_path(spark, "daily-load"))
    load.ledger.load_extract(sales)
    for batch in split_into_day_batches(feed, "received_at", batches):
        load.load_days(batch)
    return load.audit()


def sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the raw extract, upsert the uploads by receipt and product, and return the table."""
    sales, feed = chain.read_tables(spark, data_dir, "raw_sales", "sales_feed")
    target = CorrectedSales(
        spark, output_dir or generate_temp_path(spark, "corrected-sales")
    )
    target.load_extract(sales)
    for batch in split_into_day_batches(feed, "received_at", batches):
        target.merge(batch)
    return target.current()


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the catalog, merge the product updates and return the active products."""
    products, updates = chain.read_tables(
        spark, data_dir, "products", "product_updates"
    )
    target = ProductCatalog(spark, output_dir or generate_temp_path(spark, "catalog"))
    target.load_extract(products)
    for batch in split_into_day_batches(updates, "changed_at", batches):
        target.merge(batch)
    return target.current()


def catalog_change_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales, backfill them with catalog changes and return the resulting restatement."""
    sales, stores, products = chain.read_tables(
        spark, data_dir, "raw_sales", "stores", "products"
    )
    target = BackfilledSales(
        spark, f"{output_dir or generate_temp_path(spark, 'backfill')}/{SALES_TABLE}"
    )
    target.load(clean_sales(sales), stores, products, sized_by=sales)
    target.apply(chain.table(spark, data_dir, "product_updates"))
    return target.restatement()


def late_day_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_through: datetime.date = chain.EXTRACT_DATE,
) -> DataFrame:
    """Load the extract's daily totals, apply the uploads and return closed days that increased."""
    target_dir = output_dir or generate_temp_path(spark, "store-days")
    daily_totals = DailyStoreTotals(
        spark, target_dir, *chain.read_tables(spark, data_dir, "stores", "products")
    )
    daily_totals.load_extract(chain.table(spark, data_dir, "raw_sales"))
    daily_totals.apply(chain.table(spark, data_dir, "sales_feed"))
    return daily_totals.restated(closed_through)
