"""Sales and product tables with idempotent, order-independent upserts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.columns import nan_to_null
from tillbook.functions.dates import parse_day, utc_day
from tillbook.operators.changes import get_latest_changes, upsert_latest
from tillbook.operators.joins import anti_join_history
from tillbook.session import run_concurrently
from tillbook.sources.monthly_table import MonthlyTable

COMPACTION_INTERVAL = 30

_FIRST_VERSION = 0


class MergeOnReadTable:
    """A table in which the latest change for a key replaces all rows with that key.

    Each batch is only appended to the ``pending`` changes, which avoids write amplification.
    Changes are merged at read time and compacted into the base rows every ``fold_every`` batches.
    """

    KEYS: Sequence[str]
    RECENCY: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None,
        fold_every: int,
    ) -> None:
        self.rows = MonthlyTable(spark, path, schema.toDDL(), day)
        self.pending = MonthlyTable(spark, f"{path}_pending", schema.toDDL())
        self._fold_every = fold_every

    def fold(self) -> None:
        """Compact pending changes into the base rows, then clear them.

        Only monthly partitions that gain a row or contain a changed key are rewritten. A change
        may move a row to another month, so its old partition is looked up from the stored keys.
        If interrupted between the rewrite and the clear, the changes are safely reapplied.
        """
        changes = self.pending.read()
        keys = list(self.KEYS)
        key_months = (
            self.rows.read().select(*keys, self.rows.month.alias("month")).distinct()
        )
        old_months = (
            key_months.join(changes, keys, "left_semi")
            .select("month")
            .distinct()
            .collect()
        )
        months = {row.month for row in old_months} | self.rows.months_of(changes)
        self.rows.replace(
            months, upsert_latest(self.rows.read(months), changes, keys, self.RECENCY)
        )
        self.pending.replace(self.pending.months(), changes.limit(0))

    def _start(self, df: DataFrame) -> None:
        initial_rows = nan_to_null(df).withColumns(
            {name: F.lit(None) for name in self.RECENCY}
        )
        self.rows.append(initial_rows, _FIRST_VERSION)

    def _add(self, changes: DataFrame) -> None:
        self.pending.append(
            get_latest_changes(nan_to_null(changes), self.KEYS, self.RECENCY)
        )
        if self.pending.folder_count() >= self._fold_every:
            self.fold()

    def _merged(self) -> DataFrame:
        return upsert_latest(
            self.rows.read(), self.pending.read(), self.KEYS, self.RECENCY
        )


class CorrectedSales(MergeOnReadTable):
    """Raw sales in which an upload replaces all rows with the same sale and product ids."""

    KEYS = ("sale_id", "product_id")
    RECENCY = ("received_at", "message_id")

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ) -> None:
        feed_schema = schemas.SALES_FEED
        sale_day = parse_day(F.col("sale_date"))
        super().__init__(spark, f"{folder}/sales", feed_schema, sale_day, fold_every)
        upload_day = utc_day("received_at")
        self.quarantine = MonthlyTable(
            spark, f"{folder}/keyless", feed_schema.toDDL(), upload_day
        )

    def load_extract(self, sales: DataFrame) -> None:
        """Initialize the table from the raw extract. No-op if already initialized."""
        self._start(sales)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert a batch of uploads, routing rows with a null key column to ``quarantine``."""
        has_key = F.col("sale_id").isNotNull() & F.col("product_id").isNotNull()
        upsert_valid = partial(self._add, uploads.filter(has_key))
        quarantine_invalid = partial(
            self._set_aside, nan_to_null(uploads).filter(~has_key)
        )
        run_concurrently(uploads.sparkSession, [upsert_valid, quarantine_invalid])

    def current(self) -> DataFrame:
        """Return current sales, each with the ``message_id`` of its last update, or null."""
        return self._merged().select(*schemas.SALE_COLUMNS, "message_id")

    def _set_aside(self, null_key_rows: DataFrame) -> None:
        quarantined = self.quarantine.read(self.quarantine.months_of(null_key_rows))
        self.quarantine.append(
            anti_join_history(null_key_rows, quarantined, ["message_id"])
        )


class ProductCatalog(MergeOnReadTable):
    """Product catalog that supports inserts, updates and deletes.

    A deleted product is retained as a tombstone so that an older change cannot restore it.
    """

    KEYS = ("product_id",)
    RECENCY = ("changed_at", "update_id")

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ) -> None:
        super().__init__(
            spark, f"{folder}/products", schemas.PRODUCT_UPDATES, None, fold_every
        )

    def load_extract(self, products: DataFrame) -> None:
        """Initialize the table from the given catalog. No-op if already initialized."""
        self._start(products.withColumn("is_deleted", F.lit(False)))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of catalog changes."""
        self._add(updates)

    def current(self) -> DataFrame:
        """Return active products, each with the ``update_id`` of its last update, or null."""
        active_products = self._merged().filter(~F.col("is_deleted"))
        return active_products.select(*schemas.PRODUCTS.names, "update_id")
