"""Restate the totals of closed days to include late-arriving sales."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.money import from_cents
from tillbook.jobs.daily_load import EXTRACT_VERSION, SalesLedger
from tillbook.operators.enrichment import enrich_sales
from tillbook.operators.joins import with_hash_join_hint, join_null_safe
from tillbook.operators.totals import MEASURES, merge_totals, totals_by
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.workspace import materialize

_KEYS = ("store_id", "sale_date")
_TOTALS_SCHEMA = """store_id string, sale_date date, transactions bigint, units bigint, cents double,
    version int"""


class DailyStoreTotals:
    """Totals per store and day, maintained incrementally from a sales ledger.

    New sales append totals for only the affected store days, tagged with the ledger version that
    added them. The latest total supersedes earlier ones, which are retained as a history of what
    was reported. After an interrupted run the totals catch up with the ledger, and rows already
    in the ledger are never counted twice.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stores: DataFrame, products: DataFrame
    ) -> None:
        self.ledger = SalesLedger(spark, f"{folder}/ledger")
        self.totals = MonthlyTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, F.col("sale_date")
        )
        self._dimensions = (stores, with_hash_join_hint(products))

    def load_extract(self, sales: DataFrame) -> None:
        """Initialize the ledger and totals from the full extract. No-op if already initialized."""
        self.ledger.load_extract(sales)
        self._record(self._added_in(EXTRACT_VERSION), EXTRACT_VERSION)

    def apply(self, uploads: DataFrame) -> None:
        """Restate the totals of store days that have new rows in ``uploads``."""
        self.ledger.add(uploads)
        for version in range(self.totals.version() + 1, self.ledger.rows.version() + 1):
            deltas = materialize(self._added_in(version), "day-totals")
            previous_totals = self.current(self.totals.months_of(deltas))
            affected_totals = join_null_safe(
                previous_totals, deltas, _KEYS, "left_semi"
            )
            self._record(merge_totals(affected_totals, deltas), version)

    def current(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the latest totals per store and day, optionally limited to ``months``."""
        latest_measures = (
            F.max_by(measure, "version").alias(measure) for measure in MEASURES
        )
        return self.totals.read(months).groupBy(*_KEYS).agg(*latest_measures)

    def restated(
        self, closed_through: datetime.date, since_version: int = EXTRACT_VERSION
    ) -> DataFrame:
        """Return old and new totals for closed store days with lines added after ``since_version``."""
        version = F.col("version")
        baseline_version = F.when(version <= since_version, version)
        return (
            self.totals.read()
            .filter(F.col("sale_date") <= closed_through)
            .groupBy(*_KEYS)
            .agg(
                null_to_zero(F.max_by("transactions", baseline_version)).alias(
                    "old_lines"
                ),
                F.max_by("transactions", version).alias("new_lines"),
                from_cents(null_to_zero(F.max_by("cents", baseline_version))).alias(
                    "old_revenue"
                ),
                from_cents(null_to_zero(F.max_by("cents", version))).alias(
                    "new_revenue"
                ),
            )
            .filter(F.col("new_lines") > F.col("old_lines"))
        )

    def _added_in(self, version: int) -> DataFrame:
        lines = enrich_sales(self.ledger.cleaned_sales(version), *self._dimensions)
        return totals_by(lines, *_KEYS)

    def _record(self, totals: DataFrame, version: int) -> None:
        self.totals.append(totals.withColumn("version", F.lit(version)), version)
