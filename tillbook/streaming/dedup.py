"""Streaming deduplication of sales with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import utc_day
from tillbook.operators.validation import repair_sales
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.tables import append_batch, read_table
from tillbook.streaming.base import StreamJob

LATENESS_METRICS = "lateness"

# A salted first pass spreads a hot key across tasks, so at most this many duplicates of a row
# reach the second pass.
_NUM_SALT_BUCKETS = 1_024


class BoundedDedupStream(StreamJob):
    """Deduplicates and stores repaired sales, retaining state for a limited number of days.

    Rows arriving more than ``lateness_days`` after their sale date are dropped and counted under
    ``LATENESS_METRICS`` in the query progress. By the time a sale's state expires, any duplicate
    would be dropped as late. Only rows without a valid date, or dated after their first arrival,
    can be emitted again once their state expires.

    The watermark uses ``received_at``: a single sale dated 2099 would advance a watermark on the
    sale date past all valid rows.
    """

    def start(self, feed: DataFrame, lateness_days: int = 30) -> StreamingQuery:
        """Start the deduplication query. State grows with ``lateness_days``, not with uptime."""
        delay_days = F.datediff(utc_day("received_at"), "sale_date")
        is_late = F.coalesce(delay_days > lateness_days, F.lit(False))
        deduplicated = (
            repair_sales(feed)
            .observe(LATENESS_METRICS, F.count_if(is_late).alias("dropped"))
            .filter(~is_late)
            .withWatermark("received_at", f"{lateness_days + 1} days")
            .withColumn("salt", F.pmod(F.hash("message_id"), F.lit(_NUM_SALT_BUCKETS)))
            .dropDuplicatesWithinWatermark([*SALE_COLUMNS, "salt"])
            .dropDuplicatesWithinWatermark(list(SALE_COLUMNS))
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            append_batch(
                batch.select(*SALE_COLUMNS), f"{self.folder}/unique_sales", batch_id
            )

        return self._run(deduplicated, write_batch)

    def result(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/unique_sales")
