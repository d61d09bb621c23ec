"""Backfill product catalog changes into a stored sales table without reloading the sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null, null_to_zero
from tillbook.functions.dates import month_start
from tillbook.functions.money import from_cents, line_revenue
from tillbook.operators.changes import get_latest_changes
from tillbook.operators.enrichment import enrich_sales
from tillbook.operators.joins import with_hash_join_hint, join_null_safe, union_all
from tillbook.operators.task_size import bounded_tasks
from tillbook.operators.totals import totals_by
from tillbook.sources.monthly_table import NO_VERSION
from tillbook.sources.sales_table import monthly_sales_table
from tillbook.sources.workspace import materialize

FIRST_VERSION = 0

_RECENCY_COLUMNS = ("changed_at", "update_id")
_GROUP_COLUMNS = ("product_id", "product_name", "category")
_STORE_COLUMNS = ("store_id", "store_name", "city", "region")


class BackfilledSales:
    """A sales table whose rows reflect the latest change to their product.

    Each row records the last change applied to it, so batches are idempotent and can arrive out
    of order. Extra rows caused by join fan-out on duplicate catalog product ids are flagged. The
    product's first change deletes them, since it leaves at most one catalog row for that id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = monthly_sales_table(
            spark,
            path,
            "is_multiple boolean",
            "changed_at timestamp",
            "update_id bigint",
        )

    def load(
        self,
        cleaned_sales: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        sized_by: DataFrame | None = None,
    ) -> None:
        """Run the initial full load, or do nothing if the table is already initialized.

        ``sized_by`` is a stored table with about as many rows as ``cleaned_sales``, such as the
        raw sales. Its row count sizes the tasks, which avoids computing ``cleaned_sales`` twice.
        """
        if self.table.version() != NO_VERSION:
            return
        indexed_products = materialize(
            products.withColumn("_row", F.monotonically_increasing_id()), "listed"
        )
        first_row_ids = indexed_products.groupBy("product_id").agg(
            F.min("_row").alias("_first")
        )
        catalog = materialize(
            join_null_safe(indexed_products, first_row_ids, ["product_id"]), "catalog"
        )
        enriched_sales = enrich_sales(
            cleaned_sales, stores, with_hash_join_hint(catalog)
        )
        flags = {"is_multiple": ~F.col("_row").eqNullSafe(F.col("_first"))}
        flagged_sales = enriched_sales.withColumns(
            flags | dict.fromkeys(_RECENCY_COLUMNS, F.lit(None))
        )
        with bounded_tasks(
            self.table.spark, (cleaned_sales if sized_by is None else sized_by).count()
        ):
            # Clustering by product improves compression, and later updates preserve the clustering.
            self.table.replace_sorted((), flagged_sales, "product_id")

    def apply(self, updates: DataFrame) -> None:
        """Atomically rewrite the month partitions containing rows with a newer product change."""
        latest_changes = get_latest_changes(
            nan_to_null(updates), ["product_id"], _RECENCY_COLUMNS
        )
        nested_changes = latest_changes.select("product_id", F.struct("*").alias("new"))
        changes = with_hash_join_hint(materialize(nested_changes, "changes"))
        is_newer = F.struct(*(f"new.{name}" for name in _RECENCY_COLUMNS)) > F.struct(
            *_RECENCY_COLUMNS
        )
        sales = self.table.read().withColumn("sale_date", month_start("sale_date"))
        affected_months = self.table.months_of(
            sales.join(changes, "product_id").filter(is_newer)
        )
        if not affected_months:
            return
        new_values = {name: F.col("new")[name] for name in _RECENCY_COLUMNS} | {
            name: F.when(~F.col("new.is_deleted"), F.col("new")[name])
            for name in ("product_name", "category", "price")
        }
        update_exprs = {
            name: F.when(is_newer, new_values[name]).otherwise(F.col(name))
            for name in new_values
        }
        encoded_sales, store_lookup, row_count = _dictionary_encode_stores(
            self.table.read(affected_months)
        )
        updated_sales = (
            encoded_sales.join(changes, "product_id", "left")
            .join(store_lookup, "_store", "left")
            .filter(~(is_newer & F.col("is_multiple")))
            .withColumns(update_exprs)
            .withColumn(
                "total_revenue", line_revenue(F.col("quantity"), F.col("price"))
            )
        )
        with bounded_tasks(self.table.spark, row_count):
            self.table.replace_sorted(affected_months, updated_sales)

    def restatement(self, base_version: int = FIRST_VERSION) -> DataFrame:
        """Compare base and current row counts and revenue by product id, name and category."""
        snapshots = {
            "old": self.table.read(as_of=base_version),
            "new": self.table.read(),
        }
        totals = union_all(
            totals_by(snapshot, *_GROUP_COLUMNS).withColumn("state", F.lit(state))
            for state, snapshot in snapshots.items()
        )

        def sum_measure(state: str, measure: str) -> Column:
            return null_to_zero(F.sum(F.when(F.col("state") == state, F.col(measure))))

        return totals.groupBy(*_GROUP_COLUMNS).agg(
            *(
                sum_measure(state, "transactions").alias(f"{state}_lines")
                for state in snapshots
            ),
            *(
                from_cents(sum_measure(state, "cents")).alias(f"{state}_revenue")
                for state in snapshots
            ),
        )


def _dictionary_encode_stores(sales: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Dictionary-encode the store columns as a single integer key, ``_store``.

    Return the encoded sales, the lookup table and the sales row count. The count comes from the
    same scan that builds the lookup table.
    """
    store_counts = sales.groupBy(*_STORE_COLUMNS).count()
    indexed_stores = materialize(
        store_counts.withColumn("_store", F.monotonically_increasing_id()), "stores"
    )
    store_lookup = indexed_stores.drop("count")
    row_count = indexed_stores.agg(null_to_zero(F.sum("count"))).first()[0]
    return (
        join_null_safe(sales, store_lookup, _STORE_COLUMNS).drop(*_STORE_COLUMNS),
        store_lookup,
        row_count,
    )
