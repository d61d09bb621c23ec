"""Overcharge detection by joining incoming sales with recent catalogue price changes."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import nan_to_null
from tillbook.functions.dates import month_partition_key, utc_day
from tillbook.operators.joins import anti_join_history
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import append_batch, read_table
from tillbook.streaming.base import StreamJob

_MICROS_PER_HOUR = 3_600_000_000

_SALES_SCHEMA = (
    "message_id bigint, at timestamp, product_id string, quantity double, amount double"
)
_PRICE_CHANGES_SCHEMA = (
    "update_id bigint, at timestamp, product_id string, price double"
)


def match_price_changes(
    sales: DataFrame, changes: DataFrame, hours: int, tolerance: float
) -> DataFrame:
    """Join each sale to its product's price changes in the preceding ``hours``, based on ``at``.

    Timestamps are bucketed into periods of that length and added to the join key. Each sale is
    compared with only two buckets of changes, and a hot product's sales spread over many keys.
    """
    lookback_micros = hours * _MICROS_PER_HOUR
    event_micros = F.unix_micros("at")
    bucket_start = event_micros - F.pmod(event_micros, lookback_micros)
    bucketed_sales = sales.withColumns({"sold": event_micros, "period": bucket_start})
    bucketed_changes = changes.withColumn("changed", event_micros).withColumn(
        "period", F.explode(F.array(bucket_start, bucket_start + lookback_micros))
    )
    quantity = F.col("quantity")
    is_overcharged = (quantity > 0) & (
        F.col("amount") > quantity * F.col("price") * tolerance
    )
    return (
        bucketed_sales.join(bucketed_changes, ["product_id", "period"])
        .filter((F.col("sold") - F.col("changed")).between(0, lookback_micros - 1))
        .withColumn("overcharged", F.coalesce(is_overcharged, F.lit(False)))
        .select("message_id", "update_id", "product_id", "price", "overcharged")
    )


class PriceCheckStream(StreamJob):
    """Joins the sales stream with the catalogue change stream, regardless of arrival order.

    A change may be back-dated without limit, so a stream-stream join would have to keep every
    sale in executor state forever. Both sides are stored as tables instead, and each micro-batch
    reads only the time range that its new rows can match.
    """

    @cached_property
    def sales(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.folder}/sales", _SALES_SCHEMA, utc_day("at")
        )

    @cached_property
    def changes(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.folder}/changes", _PRICE_CHANGES_SCHEMA, utc_day("at")
        )

    def start(
        self,
        feed: DataFrame,
        updates: DataFrame,
        hours: int = 72,
        tolerance: float = 1.01,
    ) -> StreamingQuery:
        """Start the join, flagging unit prices above ``tolerance`` times the updated price."""
        sales = nan_to_null(feed).withColumnRenamed("received_at", "at")
        changes = nan_to_null(updates).withColumnRenamed("changed_at", "at")
        valid_changes = changes.filter(~F.col("is_deleted") & (F.col("price") > 0))
        events = sales.select(*self.sales.schema.names).unionByName(
            valid_changes.select(*self.changes.schema.names), allowMissingColumns=True
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            new_sales, new_changes = self._record(batch, batch_id)
            all_changes = _read_time_range(self.changes, batch_id, new_sales, hours)
            old_sales = _read_time_range(self.sales, batch_id - 1, new_changes, hours)
            matches = match_price_changes(
                new_sales, all_changes, hours, tolerance
            ).unionByName(match_price_changes(old_sales, new_changes, hours, tolerance))
            append_batch(matches, f"{self.folder}/matches", batch_id)

        return self._run(events, write_batch)

    def result(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/matches")

    def _record(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch's sales and previously unseen changes to their tables and return both."""
        is_sale = F.col("message_id").isNotNull()
        batch_changes = batch.filter(~is_sale).distinct()
        history = self.changes.read(self.changes.months_of(batch_changes))
        self.changes.append(
            anti_join_history(batch_changes, history, ["update_id"]), batch_id
        )
        self.sales.append(batch.filter(is_sale), batch_id)
        return self.sales.written_in(batch_id), self.changes.written_in(batch_id)


def _read_time_range(
    table: MonthlyTable, as_of: int, events: DataFrame, hours: int
) -> DataFrame:
    """Read the table's rows in the time range of ``events``, extended by ``hours`` at each end."""

    def shift_bound(timestamp: Column, direction: int) -> Column:
        micros = F.unix_micros(timestamp) + direction * hours * _MICROS_PER_HOUR
        month = month_partition_key(utc_day(F.timestamp_micros(micros)))
        return F.struct(micros.alias("micros"), month.alias("month"))

    start, end = events.agg(
        shift_bound(F.min("at"), -1), shift_bound(F.max("at"), 1)
    ).first()
    if start.micros is None:
        return table.read(months=())
    bounds = (F.timestamp_micros(F.lit(bound.micros)) for bound in (start, end))
    return table.read(range(start.month, end.month + 1), as_of).filter(
        F.col("at").between(*bounds)
    )
