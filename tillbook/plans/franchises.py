"""Validation and ingestion of the CSV files delivered by franchises."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs.delivery_load import QUARANTINE_TABLE, run_delivery_load
from tillbook.jobs.delivery_runs import DeliveryRuns
from tillbook.operators import deliveries
from tillbook.operators.validation import Limits
from tillbook.plans import chain
from tillbook.sources.tables import replace_table
from tillbook.sources.workspace import generate_temp_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.split_records(chain.table(spark, data_dir, "csv_files"))


def csv_sales_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = chain.EXTRACT_LIMITS,
    strict: bool = False,
) -> DataFrame:
    """Run the full ETL on the delivered files and return the stored sales lines."""
    output_dir = output_dir or generate_temp_path(spark, "franchise-load")
    records = _read_records(spark, data_dir)
    result = run_delivery_load(records, output_dir, limits, strict, allow_absent=True)
    return result.lines.select(*schemas.SALES_LINES.names)


def delivery_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = chain.EXTRACT_LIMITS,
) -> DataFrame:
    """Load each sales file with its folder's dimension files; return each run's audit or error."""
    runs = DeliveryRuns(spark, output_dir or generate_temp_path(spark, "delivery-runs"))
    runs.run_waiting(chain.table(spark, data_dir, "csv_files"), limits)
    return runs.read()


def csv_scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the sales files, with columns typed and mapped by header name."""
    return deliveries.scan_sales(chain.table(spark, data_dir, "csv_files"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema drift between deliveries."""
    return deliveries.infer_schemas(_read_records(spark, data_dir))


def csv_file_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each file's status. With ``strict``, raise the first invalid file's specific error."""
    statuses = deliveries.file_statuses(_read_records(spark, data_dir))
    if strict:
        deliveries.require_valid_files(statuses)
    return statuses.drop("file_name")


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that cannot be loaded and return them with rejection reasons."""
    path = f"{output_dir or generate_temp_path(spark, 'franchise-load')}/{QUARANTINE_TABLE}"
    rejected = deliveries.rejected_records(_read_records(spark, data_dir))
    return replace_table(rejected, path).drop("file_name")
