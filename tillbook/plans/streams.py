"""Plans that run each streaming job over the available data and then stop.

When given the ``output_dir`` of a previous run, a query resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import chain
from tillbook.sources.workspace import generate_temp_path
from tillbook.streaming import monitoring, sales
from tillbook.streaming.dedup import BoundedDedupStream
from tillbook.streaming.deliveries import DeliveryStream
from tillbook.streaming.price_checks import PriceCheckStream


def stream_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned, enriched and deduplicated sales table from the uploads."""
    job = sales.SalesTableStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    stores_df, products_df = chain.read_tables(spark, data_dir, "stores", "products")
    job.start(
        chain.stream(spark, data_dir, "sales_feed"), stores_df, products_df
    ).awaitTermination()
    return job.result()


def stream_store_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue from the uploads by store and day, including late-arriving rows."""
    job = sales.StoreRevenueStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    stores_df, products_df = chain.read_tables(spark, data_dir, "stores", "products")
    job.start(
        chain.stream(spark, data_dir, "sales_feed"), stores_df, products_df
    ).awaitTermination()
    return job.result()


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the seven best-selling products per day from the uploads."""
    job = sales.TopProductsStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    job.start(chain.stream(spark, data_dir, "sales_feed")).awaitTermination()
    return job.result()


def stream_validation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation rule violations in the uploads by hour."""
    job = monitoring.RuleCountStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    job.start(
        chain.stream(spark, data_dir, "sales_feed"), chain.EXTRACT_LIMITS
    ).awaitTermination()
    return job.result()


def stream_sliding_region_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count uploaded rows and units by region over 24-hour windows that slide every 6 hours."""
    job = monitoring.RegionVolumeStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    stores_df = chain.table(spark, data_dir, "stores")
    job.start(chain.stream(spark, data_dir, "sales_feed"), stores_df).awaitTermination()
    return job.result()


def stream_late_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route late uploads to a separate table and return timeliness metrics per store."""
    job = monitoring.LateSalesStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    job.start(chain.stream(spark, data_dir, "sales_feed")).awaitTermination()
    return job.result()


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each store's uploads, ending a session after over 30 minutes of inactivity."""
    job = monitoring.UploadSessionStream(
        spark, output_dir or generate_temp_path(spark, "stream")
    )
    job.start(chain.stream(spark, data_dir, "sales_feed")).awaitTermination()
    return job.result()


def stream_price_change_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return uploads received within 72 hours of a price change, with overcharges flagged."""
    job = PriceCheckStream(spark, output_dir or generate_temp_path(spark, "stream"))
    updates_df = chain.stream(spark, data_dir, "product_updates")
    job.start(
        chain.stream(spark, data_dir, "sales_feed"), updates_df
    ).awaitTermination()
    return job.result()


def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each version of each sales file once and return the counts per file name."""
    job = DeliveryStream(spark, output_dir or generate_temp_path(spark, "stream"))
    job.start(chain.stream(spark, data_dir, "csv_files")).awaitTermination()
    return job.result()


def stream_bounded_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and deduplicate the uploads, dropping rows that are more than 30 days late."""
    job = BoundedDedupStream(spark, output_dir or generate_temp_path(spark, "stream"))
    job.start(chain.stream(spark, data_dir, "sales_feed")).awaitTermination()
    return job.result()
