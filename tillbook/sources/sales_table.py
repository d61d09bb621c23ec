"""Sales table storage: plain Parquet for full loads, a ``MonthlyTable`` for incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.sources.monthly_table import NO_VERSION, MonthlyTable
from tillbook.sources.tables import read_table


def monthly_sales_table(
    spark: SparkSession, path: str, *extra_columns: str
) -> MonthlyTable:
    """Return the sales table partitioned by sale month, with extra columns as ``"name type"``."""
    schema = ", ".join([schemas.SALES_LINES.toDDL(), *extra_columns])
    return MonthlyTable(spark, path, schema, F.col("sale_date"))


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales table stored as either plain Parquet or a ``MonthlyTable``."""
    monthly_table = monthly_sales_table(spark, path)
    return (
        read_table(spark, path)
        if monthly_table.version() == NO_VERSION
        else monthly_table.read()
    )
