"""Streaming jobs that incrementally update the sales table and its reports from the upload feed.

Late rows are never dropped, and duplicates are removed no matter how late they arrive. The
stored results therefore match those of the batch operators on the same input.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.errors import ConfigurationError
from tillbook.functions.columns import ranking_sort_keys
from tillbook.jobs.reporting import SALES_TABLE
from tillbook.operators import reports
from tillbook.operators.cleaning import handle_missing_values
from tillbook.operators.enrichment import enrich_sales
from tillbook.operators.ordering import top_rows_per_group
from tillbook.operators.totals import merge_totals, totals_by
from tillbook.operators.validation import repair_sales
from tillbook.sources import files
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.sales_table import monthly_sales_table
from tillbook.streaming.base import StreamJob, deduplicate_stream

# Reserves version numbers between micro-batches for compactions while the stream is stopped.
_VERSIONS_PER_BATCH = 1_000_000


def clean_stream(feed: DataFrame) -> DataFrame:
    """Clean a sales stream. Streaming equivalent of ``operators.cleaning.clean_sales``."""
    return handle_missing_values(
        deduplicate_stream(repair_sales(feed.select(*schemas.SALE_COLUMNS)))
    )


class SalesTableStream(StreamJob):
    """Appends cleaned, enriched uploads to a stored sales table that the reporting job can read."""

    @property
    def table_path(self) -> str:
        """Path to the sales table."""
        return f"{self.folder}/{SALES_TABLE}"

    @cached_property
    def table(self) -> MonthlyTable:
        return monthly_sales_table(self.spark, self.table_path)

    def start(
        self, feed: DataFrame, stores: DataFrame, products: DataFrame
    ) -> StreamingQuery:
        """Start loading the streaming ``feed``; stores and products are static DataFrames.

        Deduplication relies only on the stream's own state, so this raises ``ConfigurationError``
        if the table was written by a full load or is out of sync with the checkpoint.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self._require_own_table(batch_id - 1)
            enriched = enrich_sales(batch, stores, products)
            self.table.append(enriched, batch_id * _VERSIONS_PER_BATCH)

        self._require_own_table(self._last_finished_batch())
        return self._run(clean_stream(feed), write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _require_own_table(self, committed_batch_id: int) -> None:
        if files.count_glob_matches(
            self.spark, f"{self.table_path}/{{_SUCCESS,part-*}}"
        ):
            raise ConfigurationError(f"{self.table_path} was written by a full load")
        table_batch_id = self.table.version() // _VERSIONS_PER_BATCH
        if table_batch_id not in (committed_batch_id, committed_batch_id + 1):
            raise ConfigurationError(
                f"{self.table_path} ends with batch {table_batch_id}, but the checkpoint with {committed_batch_id}"
            )


class StoreRevenueStream(StreamJob):
    """Maintains daily revenue per store. Late rows are attributed to their sale date."""

    @cached_property
    def totals(self) -> MonthlyTable:
        schema = """store_name string, city string, sale_date date,
            transactions bigint, units bigint, cents double"""
        return MonthlyTable(
            self.spark, f"{self.folder}/totals", schema, F.col("sale_date")
        )

    def start(
        self, feed: DataFrame, stores: DataFrame, products: DataFrame
    ) -> StreamingQuery:
        """Start aggregating the streaming ``feed``; stores and products are static DataFrames."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            deltas = totals_by(
                enrich_sales(batch, stores, products), *reports.STORE_DAY
            )
            months = self.totals.months_of(batch)
            self.totals.replace(
                months, merge_totals(self.totals.read(months), deltas), batch_id
            )

        return self._run(clean_stream(feed), write_batch)

    def result(self) -> DataFrame:
        return reports.store_daily_revenue(self.totals.read())


class TopProductsStream(StreamJob):
    """Maintains each day's top N products by units sold.

    Unit totals never decrease, so a day's new top N can only come from its previous top N and the
    products in the current batch. Only those products' totals are recomputed, from an append-only
    table of increments.
    """

    KEYS = ("sale_date", "product_id")

    @cached_property
    def increments(self) -> MonthlyTable:
        schema = "sale_date date, product_id string, units bigint"
        return MonthlyTable(
            self.spark, f"{self.folder}/units", schema, F.col("sale_date")
        )

    @cached_property
    def lists(self) -> MonthlyTable:
        schema = "sale_date date, position int, product_id string, units bigint"
        return MonthlyTable(
            self.spark, f"{self.folder}/lists", schema, F.col("sale_date")
        )

    def start(self, feed: DataFrame, top_n: int = 7) -> StreamingQuery:
        """Start ranking the daily ``top_n`` products, ignoring rows without a product or date."""
        keys = list(self.KEYS)
        total_units = F.sum("units").alias("units")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch_totals = (
                batch.withColumnRenamed("quantity", "units")
                .groupBy(*keys)
                .agg(total_units)
            )
            deltas = self.increments.written_in(
                self.increments.append(batch_totals, batch_id)
            )
            months = self.increments.months_of(deltas)
            matching_increments = self.increments.read(months).join(
                deltas, keys, "left_semi"
            )
            unchanged = (
                self.lists.read(months).join(deltas, keys, "left_anti").drop("position")
            )
            candidates = (
                matching_increments.groupBy(*keys)
                .agg(total_units)
                .unionByName(unchanged)
            )
            sort_keys = ranking_sort_keys("units", "product_id")
            top_products = top_rows_per_group(
                candidates, ["sale_date"], sort_keys, top_n
            )
            self.lists.replace(months, top_products, batch_id)

        has_keys = F.col("sale_date").isNotNull() & F.col("product_id").isNotNull()
        return self._run(clean_stream(feed).filter(has_keys), write_batch)

    def result(self) -> DataFrame:
        return self.lists.read()
