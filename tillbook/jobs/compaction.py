"""Compact the small files that appends create in a monthly table.

Run only when the table has no concurrent writers. The old files stay current until the new ones
have been verified, and are then listed in the table's ``superseded_folders``.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError, ConsistencyError
from tillbook.operators.sampling import random_key
from tillbook.operators.totals import revenue_as, sale_month, summed_measures, totals_by
from tillbook.session import get_parallelism
from tillbook.sources.monthly_table import MonthlyTable

MAX_FILE_ROWS = 1_000_000


def compact(table: MonthlyTable, max_file_rows: int = MAX_FILE_ROWS) -> set[int]:
    """Rewrite the month partitions that need compaction and return their keys.

    A partition is skipped if no file exceeds ``max_file_rows`` and it has fewer than twice the
    minimum number of files.
    """
    target_file_counts = _get_target_file_counts(table, max_file_rows)
    if not target_file_counts:
        return set()
    [sample_file] = _read_with_file_path(table).select("file").first()
    if table.spark.read.parquet(unquote(sample_file)).columns != table.schema.names:
        raise ConfigurationError(
            f"{table.path} has columns that compacting it this way would lose"
        )
    source_df = table.read(target_file_counts)
    version = table.version() + 1
    # Each bucket leaves at most one partially filled file, keeping a month under twice its target.
    num_buckets = F.map_from_arrays(
        F.lit(list(target_file_counts)), F.lit(list(target_file_counts.values()))
    )[F.col("month")]
    bucket = F.pmod(random_key(0, source_df.columns), num_buckets)
    repartitioned_df = source_df.withColumn("month", table.month).repartition(
        get_parallelism(table.spark), "month", bucket
    )
    table.stage(
        repartitioned_df.write.option("maxRecordsPerFile", max_file_rows), version
    )
    if _fingerprint(table.written_in(version)) != _fingerprint(source_df):
        raise ConsistencyError(
            f"the compacted files of {table.path} do not hold the same rows"
        )
    table.commit(target_file_counts, version)
    return set(target_file_counts)


def summarize_months(sales_table: MonthlyTable) -> DataFrame:
    """Return each month's sales totals, file count and maximum rows per file."""
    file_totals = totals_by(_read_with_file_path(sales_table), sale_month(), "file")
    month_stats = file_totals.groupBy("month").agg(
        *summed_measures(),
        F.count("*").alias("n_files"),
        F.max("transactions").alias("max_file_lines"),
    )
    return month_stats.select(
        "month",
        "transactions",
        "units",
        revenue_as("revenue"),
        "n_files",
        "max_file_lines",
    )


def _read_with_file_path(table: MonthlyTable) -> DataFrame:
    return table.read().withColumn("file", F.col("_metadata.file_path"))


def _get_target_file_counts(
    table: MonthlyTable, max_file_rows: int
) -> Mapping[int, int]:
    """Return the minimum file count for each month that needs compaction."""
    file_row_counts = (
        _read_with_file_path(table).groupBy(table.month.alias("month"), "file").count()
    )
    min_files = F.ceil(F.sum("count") / max_file_rows)
    is_compact = (F.count("*") < 2 * min_files) & (F.max("count") <= max_file_rows)
    month_stats = file_row_counts.groupBy("month").agg(min_files, is_compact).collect()
    return {
        month: file_count
        for month, file_count, already_compact in month_stats
        if not already_compact
    }


def _fingerprint(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return df.agg(
        F.count("*"), F.sum(random_key(0, df.columns).cast("decimal(38)"))
    ).first()
