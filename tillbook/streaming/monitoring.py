"""Monitoring of store upload quality and timing. Late and duplicate rows are all counted.

The windowed aggregations use no watermark, since one would drop late rows. Their state grows by
a few rows per hour of event time, regardless of volume.
"""

import datetime
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import nan_to_null
from tillbook.functions.dates import parse_day, utc_day
from tillbook.operators.cleaning import whole_units
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.validation import Limits, repair_sales, sales_rules
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import append_batch, read_table
from tillbook.streaming.base import StreamJob


def _upsert(
    table: MonthlyTable, keys: Sequence[str], updated: DataFrame, batch_id: int
) -> None:
    """Upsert a streaming aggregation's updated rows into ``table``, matching on ``keys``."""
    months = table.months_of(updated)
    unchanged = join_null_safe(table.read(months), updated, keys, "left_anti")
    table.replace(months, unchanged.unionByName(updated), batch_id)


class RuleCountStream(StreamJob):
    """Counts rule violations per UTC hour. Dates after the upload date count as future dates."""

    @cached_property
    def hours(self) -> MonthlyTable:
        schema = """hour_start timestamp, n_rows bigint, negative_quantity bigint,
            amount_outlier bigint, large_quantity bigint, future_date bigint, null_amount bigint"""
        return MonthlyTable(
            self.spark, f"{self.folder}/hours", schema, utc_day("hour_start")
        )

    def start(self, feed: DataFrame, limits: Limits) -> StreamingQuery:
        """Start counting rule violations. The run date in ``limits`` is ignored."""
        rules = sales_rules(limits, today=utc_day("received_at"))
        counts = (
            nan_to_null(feed)
            .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count_if(rule.broken).alias(rule.name) for rule in rules),
                F.count_if(F.col("amount").isNull()).alias("null_amount"),
            )
        )
        return self._run(counts, partial(_upsert, self.hours, ["hour_start"]))

    def result(self) -> DataFrame:
        return self.hours.read()


class RegionVolumeStream(StreamJob):
    """Counts each region's uploaded rows and units over sliding windows."""

    @cached_property
    def windows(self) -> MonthlyTable:
        schema = "window_start timestamp, region string, n_rows bigint, units bigint"
        return MonthlyTable(
            self.spark, f"{self.folder}/windows", schema, utc_day("window_start")
        )

    def start(
        self,
        feed: DataFrame,
        stores: DataFrame,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> StreamingQuery:
        """Start counting in windows of ``length`` that begin every ``slide`` from 00:00 UTC."""
        # Keep one region per store_id so duplicate store rows do not fan out the join.
        regions = stores.groupBy("store_id").agg(F.min("region").alias("region"))
        volumes = (
            join_null_safe(repair_sales(feed), regions, ["store_id"])
            .groupBy(
                F.window("received_at", length, slide).start.alias("window_start"),
                "region",
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(whole_units(F.col("quantity"))).alias("units"),
            )
        )
        return self._run(
            volumes, partial(_upsert, self.windows, ["window_start", "region"])
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class LateSalesStream(StreamJob):
    """Routes late uploads to ``late_sales`` and all others to ``other_sales``."""

    TABLES = ("late_sales", "other_sales")

    def start(self, feed: DataFrame, allowed_days: int = 1) -> StreamingQuery:
        """Start routing. A row is late if it arrives over ``allowed_days`` after its sale date."""
        delay = F.col("delay_days")
        timing = (
            F.when(delay.isNull(), "undated")
            .when(delay < 0, "future")
            .when(delay <= allowed_days, "on_time")
            .otherwise("late")
        )
        days_since_sale = F.datediff(
            utc_day("received_at"), parse_day(F.col("sale_date"))
        )
        classified = feed.withColumn("delay_days", days_since_sale).withColumn(
            "timing", timing
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            is_late = F.col("timing") == "late"
            for table_name, condition in zip(self.TABLES, (is_late, ~is_late)):
                append_batch(
                    batch.filter(condition), f"{self.folder}/{table_name}", batch_id
                )

        return self._run(classified, write_batch)

    def result(self) -> DataFrame:
        """Return the row count and maximum delay per store and timing category."""
        routed = union_all(
            read_table(self.spark, f"{self.folder}/{name}") for name in self.TABLES
        )
        return routed.groupBy("store_id", "timing").agg(
            F.count("*").alias("n_rows"), F.max("delay_days").alias("max_delay_days")
        )


class UploadSessionStream(StreamJob):
    """Groups each store's rows into sessions that end after more than ``gap`` of inactivity.

    ``session_window`` needs a watermark and sorts all of a store's rows in one task. Instead, rows
    are pre-aggregated into tumbling windows of length ``gap``, whose rows always share a session.
    These intervals are merged with the stored sessions, so a late row can still merge two sessions.
    """

    @cached_property
    def sessions(self) -> MonthlyTable:
        schema = "store_id string, session_start timestamp, session_end timestamp, n_rows bigint"
        return MonthlyTable(
            self.spark, f"{self.folder}/sessions", schema, utc_day("session_end")
        )

    def start(
        self, feed: DataFrame, gap: datetime.timedelta = datetime.timedelta(minutes=30)
    ) -> StreamingQuery:
        """Start sessionization. ``gap`` must not change between runs that use the same folder."""
        received_at = F.col("received_at")
        gap_micros = gap // datetime.timedelta(microseconds=1)
        tumbling_window = F.window(received_at, f"{gap_micros} microseconds")
        lookback_start = F.timestamp_micros(F.unix_micros(received_at) - gap_micros)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            intervals = batch.groupBy("store_id", tumbling_window).agg(
                F.min(received_at).alias("session_start"),
                F.max(received_at).alias("session_end"),
                F.count("*").alias("n_rows"),
            )
            # A session that ended more than a gap before the batch's first row cannot change.
            lookback_months = self.sessions.months_of(
                batch.select(lookback_start.alias("session_end"))
            )
            months = {
                month
                for month in self.sessions.months()
                if lookback_months and month >= min(lookback_months)
            }
            candidates = self.sessions.read(months).unionByName(
                intervals.drop("window")
            )
            self.sessions.replace(
                months, merge_intervals(candidates, gap_micros), batch_id
            )

        return self._run(feed.select("store_id", received_at), write_batch)

    def result(self) -> DataFrame:
        return self.sessions.read()


def merge_intervals(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each store's time intervals that overlap or are at most ``gap_micros`` apart."""
    store_window = Window.partitionBy("store_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_prev_end)
    return (
        intervals.withColumn("opens", idle_micros > gap_micros)
        .withColumn("session", F.count_if("opens").over(store_window))
        .groupBy("store_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session")
    )
