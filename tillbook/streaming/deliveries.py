"""Streaming ingestion of delivered sales CSV files."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import null_to_zero
from tillbook.operators.deliveries import scan_sales
from tillbook.operators.joins import anti_join_history
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import append_batch, read_table
from tillbook.streaming.base import StreamJob

_DELIVERY_LOG_SCHEMA = "file_id bigint, file_name string, digest string, logged_at timestamp, records bigint"


class DeliveryStream(StreamJob):
    """Loads each version of a sales file once, however often or late it is redelivered.

    A version is identified by file name and content hash. The delivery log holds only metadata,
    so detecting a duplicate file never shuffles or stores its content.
    """

    @cached_property
    def log(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.folder}/delivery_log", _DELIVERY_LOG_SCHEMA
        )

    def start(self, deliveries: DataFrame) -> StreamingQuery:
        """Start loading sales files from a stream of deliveries."""
        sales_files = deliveries.filter(F.col("source") == "sales")
        return self._run(
            sales_files.withColumn("digest", F.sha2("content", 256)), self._store
        )

    def records(self) -> DataFrame:
        """Return the typed records loaded so far."""
        return read_table(self.spark, f"{self.folder}/sales_records")

    def result(self) -> DataFrame:
        """Return counts of deliveries, distinct versions and loaded records per file name."""
        return (
            self.log.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_distinct("digest").alias("versions"),
                null_to_zero(F.sum("records")).alias("records"),
                F.min("logged_at").alias("first_logged"),
            )
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        version_keys = ["file_name", "digest"]
        versions = batch.groupBy(*version_keys).agg(F.min("file_id").alias("file_id"))
        new_versions = anti_join_history(
            versions, self.log.read(as_of=batch_id - 1), version_keys
        )
        records = scan_sales(batch.join(new_versions, "file_id", "left_semi"))
        written_records = append_batch(
            records, f"{self.folder}/sales_records", batch_id
        )
        record_counts = written_records.groupBy("file_id").agg(
            F.count("*").alias("records")
        )
        self.log.append(batch.join(record_counts, "file_id", "left"), batch_id)
