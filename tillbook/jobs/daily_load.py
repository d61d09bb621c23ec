"""Incrementally load sales uploads without rebuilding the stored table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.dates import utc_day
from tillbook.operators.cleaning import handle_missing_values, whole_units
from tillbook.operators.grouping import sums_by
from tillbook.operators.joins import anti_join_history, join_null_safe, union_all
from tillbook.operators.validation import repair_sales
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import append_batch, read_table
from tillbook.sources.workspace import materialize

EXTRACT_VERSION = 0

_LEDGER_SCHEMA = """sale_id string, store_id string, product_id string, quantity double, sale_date date,
    amount double, load_day date, moved_from date"""


class SalesLedger:
    """Append-only table of repaired, deduplicated sales with the day each was first received.

    Rows are stored in the form used for deduplication, including fractional quantities and null
    amounts. The sale date is part of the deduplication key, so an upload is checked only against
    the monthly partitions it covers.

    When days are loaded out of order, a stored row may reappear with an earlier load day. A
    correction entry is then appended with the previous load day in ``moved_from``. It does not
    count as an additional sale.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rows = MonthlyTable(spark, path, _LEDGER_SCHEMA, F.col("sale_date"))

    def load_extract(self, sales: DataFrame) -> None:
        """Initialize the ledger from the full extract. No-op if already initialized."""
        deduplicated = sums_by(repair_sales(sales.select(*SALE_COLUMNS)), SALE_COLUMNS)
        initial_rows = deduplicated.withColumns(
            dict.fromkeys(("load_day", "moved_from"), F.lit(None))
        )
        self.rows.append(initial_rows, EXTRACT_VERSION)

    def add(self, uploads: DataFrame) -> None:
        """Append uploaded rows that are new or have an earlier load day than the stored one."""
        first_seen = F.min(utc_day("received_at")).alias("load_day")
        deduplicated = repair_sales(uploads).groupBy(*SALE_COLUMNS).agg(first_seen)
        incoming = materialize(deduplicated, "uploads")
        stored = self.rows.read(self.rows.months_of(incoming))
        matched = (
            join_null_safe(
                stored, incoming.select(*SALE_COLUMNS), SALE_COLUMNS, "left_semi"
            )
            .groupBy(*SALE_COLUMNS)
            .agg(F.min("load_day").alias("moved_from"), F.count("*").alias("entries"))
        )
        is_new_or_earlier = F.col("entries").isNull() | (
            F.col("load_day") < F.col("moved_from")
        )
        self.rows.append(
            join_null_safe(incoming, matched, SALE_COLUMNS).filter(is_new_or_earlier)
        )

    def cleaned_sales(self, version: int | None = None) -> DataFrame:
        """Return all cleaned sales, or only those added in the given ledger version."""
        rows = self.rows.read() if version is None else self.rows.written_in(version)
        return handle_missing_values(
            rows.filter(F.col("moved_from").isNull()).select(*SALE_COLUMNS)
        )


class DailyLoad:
    """Incremental load into a ``SalesLedger``, with an audit row for each upload day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.ledger = SalesLedger(spark, f"{folder}/ledger")
        self._messages = MonthlyTable(
            spark,
            f"{folder}/messages",
            "message_id bigint, load_day date",
            F.col("load_day"),
        )
        self._audit_path = f"{folder}/audit"

    def load_days(self, uploads: DataFrame) -> None:
        """Idempotently load full or partial days of uploads, in any order.

        Audit counts for every affected day are recomputed from the stored messages and rows, so
        a run interrupted between two writes can be recovered by rerunning it.
        """
        messages = uploads.select(
            "message_id", utc_day("received_at").alias("load_day")
        )
        affected_days = [
            day for (day,) in messages.select("load_day").distinct().collect()
        ]
        seen_messages = self._messages.read(self._messages.months_of(messages))
        self._messages.append(
            anti_join_history(messages, seen_messages, ["message_id"])
        )
        self.ledger.add(uploads)
        entries = self.ledger.rows.read()
        corrections = entries.filter(
            F.col("load_day").isin(affected_days) & F.col("moved_from").isNotNull()
        )
        affected_days += [
            day for (day,) in corrections.select("moved_from").distinct().collect()
        ]
        audit = self._count_days(affected_days)
        run_id = self.ledger.rows.version()
        append_batch(audit.withColumn("run", F.lit(run_id)), self._audit_path, run_id)

    def audit(self) -> DataFrame:
        """Return each load day's audit counts from the latest run that affected it."""
        runs = read_table(self.spark, self._audit_path)
        count_cols = (name for name in runs.columns if name not in ("load_day", "run"))
        return runs.groupBy("load_day").agg(
            *(F.max_by(name, "run").alias(name) for name in count_cols)
        )

    def _count_days(self, days: list[datetime.date]) -> DataFrame:
        entries = self.ledger.rows.read()
        day_filter = F.col("load_day").isin(days)
        additions = entries.selectExpr("load_day", "quantity", "amount", "1 AS sign")
        reversals = entries.selectExpr(
            "moved_from AS load_day", "quantity", "amount", "-1 AS sign"
        )
        sign = F.col("sign")
        has_amount = F.col("amount").isNotNull()
        metrics = {
            "nulls_dropped": F.when(~has_amount, sign),
            "rows_added": F.when(has_amount, sign),
            "units_added": F.when(has_amount, sign * whole_units(F.col("quantity"))),
        }
        agg_exprs = (F.sum(expr).alias(name) for name, expr in metrics.items())
        added = (
            union_all([additions, reversals])
            .filter(day_filter)
            .groupBy("load_day")
            .agg(*agg_exprs)
        )
        received = self._messages.read().filter(day_filter).groupBy("load_day").count()
        new_row_count = null_to_zero("nulls_dropped") + null_to_zero("rows_added")
        return received.join(added, "load_day", "left").select(
            "load_day",
            F.col("count").alias("rows_in"),
            (F.col("count") - new_row_count).alias("duplicates_removed"),
            *(null_to_zero(name).alias(name) for name in metrics),
        )
