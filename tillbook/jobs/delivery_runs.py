"""Load each delivered sales file as a separate run and log its outcome.

A run joins its file to the product and store files that were in its folder at the time. It fails if
a source is missing or one of its files is invalid. All pending runs are processed in one batch,
keyed by ``run_id`` (the id of the sales file), and appended to these tables, the log last::

    retail_sales  rejected_records  validation_warnings  amount_outliers  previews  run_log
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.columns import null_to_zero
from tillbook.functions.money import line_revenue
from tillbook.jobs.delivery_load import QUARANTINE_TABLE
from tillbook.jobs.reporting import SALES_TABLE
from tillbook.operators import cleaning, deliveries, validation
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.ordering import top_rows_per_group
from tillbook.operators.profiling import row_as_json
from tillbook.operators.totals import revenue_as, totals_by
from tillbook.operators.validation import Limits
from tillbook.session import run_concurrently
from tillbook.sources.tables import append_batch, count_committed_batches, read_table
from tillbook.sources.workspace import materialize

RUN_LOG = "run_log"


class DeliveryRuns:
    """Processes delivery runs and stores their output tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, table_name: str = RUN_LOG) -> DataFrame:
        """Read an output table by name."""
        return read_table(self.spark, f"{self.folder}/{table_name}")

    def run_waiting(self, delivered: DataFrame, limits: Limits) -> None:
        """Process sales files not yet in the run log. A retry overwrites the interrupted batch."""
        batch_id = count_committed_batches(self.spark, f"{self.folder}/{RUN_LOG}")
        pending = _select_file_metadata(delivered).filter(F.col("source") == "sales")
        if batch_id:
            pending = pending.join(self.read(), "file_id", "left_anti")
        inputs = materialize(
            _resolve_run_inputs(pending, _select_file_metadata(delivered)), "run-inputs"
        )
        required_files = delivered.join(
            inputs.select("file_id").distinct(), "file_id", "left_semi"
        )
        records = materialize(deliveries.split_records(required_files), "records")
        outcomes = materialize(
            _find_run_failures(inputs, deliveries.file_statuses(records)), "verdicts"
        )
        inputs = inputs.join(
            outcomes.filter(F.col("cause").isNull()), "run_id", "left_semi"
        )

        def write_table(table_name: str, df: DataFrame) -> DataFrame:
            return append_batch(df, f"{self.folder}/{table_name}", batch_id)

        source_dfs = {
            source: deliveries.to_typed_rows(records, source)
            for source in schemas.SOURCES
        }
        runs = inputs.select("file_id", "run_id", "folder", "run_at")
        sales = source_dfs["sales"].join(runs, "file_id")
        repaired = validation.repair_sales(
            sales.drop("file_id", "record_no"), limits.min_quantity
        )
        deduplicated = materialize(
            cleaning.deduplicate_with_counts(repaired), "distinct-sales"
        )
        lines = write_table(
            SALES_TABLE,
            _enrich_run_sales(
                cleaning.handle_missing_values(deduplicated), source_dfs, inputs
            ),
        )

        run_files = inputs.select("run_id", "file_id")
        outliers = sales.filter(F.col("amount") > limits.max_amount)
        audit_tables = {
            QUARANTINE_TABLE: run_files.join(
                deliveries.rejected_records(records), "file_id"
            ),
            "validation_warnings": _aggregate_warnings(source_dfs, run_files, limits),
            "amount_outliers": outliers.select(
                "run_id", "record_no", *schemas.SALE_COLUMNS
            ),
            "previews": _build_previews(source_dfs, run_files, lines),
        }
        run_concurrently(
            self.spark, [partial(write_table, *item) for item in audit_tables.items()]
        )
        write_table(RUN_LOG, _build_run_log(outcomes, sales, deduplicated, lines))


def _select_file_metadata(delivered: DataFrame) -> DataFrame:
    folder = F.regexp_extract("file_name", "(?s)^(.*)/", 1).alias("folder")
    return delivered.select("file_id", "source", "file_name", "logged_at", folder)


def _is_effective_at_run() -> Column:
    run_at = F.col("run_at")
    return (F.col("logged_at") <= run_at) & F.coalesce(
        run_at < F.col("replaced_at"), F.lit(True)
    )


def _resolve_run_inputs(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Map each run to its sales file and its folder's dimension files as of the run time."""
    sales_files = pending.withColumns(
        {"run_id": F.col("file_id"), "run_at": F.col("logged_at")}
    )
    version_window = Window.partitionBy("source", "file_name").orderBy(
        "logged_at", "file_id"
    )
    dim_files = files.filter(F.col("source") != "sales")
    dim_files = dim_files.withColumn(
        "replaced_at", F.lead("logged_at").over(version_window)
    )
    dim_inputs = (
        sales_files.select("run_id", "run_at", "folder")
        .join(dim_files, "folder")
        .filter(_is_effective_at_run())
    )
    return dim_inputs.unionByName(sales_files, allowMissingColumns=True).drop(
        "file_name"
    )


def _find_run_failures(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each run's first ``failed_source`` and its ``cause``, both null on success."""

    def failure_cause(source: str) -> Column:
        is_source = F.col("source") == source
        first_error = F.min_by(
            "status", F.when(is_source & (F.col("status") != "ok"), F.col("file_id"))
        )
        return (
            F.when(F.bool_or(is_source), first_error).otherwise("absent").alias(source)
        )

    failed_sources = (
        F.when(F.col(source).isNotNull(), source) for source in schemas.SOURCES
    )
    return (
        join_null_safe(inputs, statuses.select("file_id", "status"), ["file_id"])
        .groupBy("run_id")
        .agg(*map(failure_cause, schemas.SOURCES))
        .withColumns(
            {
                "failed_source": F.coalesce(*failed_sources),
                "cause": F.coalesce(*schemas.SOURCES),
            }
        )
    )


def _enrich_run_sales(
    sales: DataFrame, source_dfs: Mapping[str, DataFrame], inputs: DataFrame
) -> DataFrame:
    """Join dimensions on id, folder and validity period to avoid copying them for each run."""
    periods = inputs.select("file_id", "folder", "logged_at", "replaced_at").distinct()
    for source, join_key in (("products", "product_id"), ("stores", "store_id")):
        dimension = source_dfs[source].select("file_id", *schemas.SOURCES[source].names)
        dimension = dimension.join(periods, "file_id").withColumnsRenamed(
            {join_key: "id", "folder": "home"}
        )
        join_condition = (F.col("folder") == F.col("home")) & F.col(
            join_key
        ).eqNullSafe(F.col("id"))
        sales = sales.join(dimension, join_condition & _is_effective_at_run(), "left")
        sales = sales.drop("file_id", "id", "home", "logged_at", "replaced_at")
    lines = sales.withColumn(
        "total_revenue", line_revenue(F.col("quantity"), F.col("price"))
    )
    return lines.select("run_id", *schemas.SALES_LINES.names, "extras")


def _aggregate_warnings(
    source_dfs: Mapping[str, DataFrame], run_files: DataFrame, limits: Limits
) -> DataFrame:
    counts_by_file = union_all(
        source_dfs[source]
        .groupBy("file_id")
        .agg(validation.rule_counts(rules).alias("counts"))
        .select("file_id", F.lit(source).alias("source"), F.inline("counts"))
        for source, rules in validation.rules_by_source(limits).items()
    )
    return (
        run_files.join(counts_by_file.filter(F.col("n_rows") > 0), "file_id")
        .groupBy("run_id", "source", "rule", "action")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _build_previews(
    source_dfs: Mapping[str, DataFrame], run_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each run's first five records per source and first three sales lines in sort order."""
    sort_keys = [F.col("file_id"), F.col("record_no")]
    records = union_all(
        source_dfs[source].select(
            *sort_keys, F.lit(source).alias("table_name"), row_as_json(schema.names)
        )
        for source, schema in schemas.SOURCES.items()
    )
    first_records = top_rows_per_group(records, ["file_id"], sort_keys, 5).join(
        run_files, "file_id"
    )
    output_rows = lines.select(
        "run_id",
        F.lit(SALES_TABLE).alias("table_name"),
        row_as_json(schemas.SALES_LINES.names),
    )
    previews = (
        top_rows_per_group(first_records, ["run_id", "table_name"], sort_keys, 5),
        top_rows_per_group(output_rows, ["run_id"], [F.col("row")], 3),
    )
    return union_all(
        df.select("run_id", "table_name", "position", "row") for df in previews
    )


def _build_run_log(
    outcomes: DataFrame, sales: DataFrame, deduplicated: DataFrame, lines: DataFrame
) -> DataFrame:
    invalid_date_counts = (
        sales.filter(validation.has_unparseable_date()).groupBy("run_id").count()
    )
    for metrics in (
        cleaning.removal_counts(deduplicated, "run_id"),
        invalid_date_counts,
        totals_by(lines, "run_id"),
    ):
        outcomes = outcomes.join(metrics, "run_id", "left")
    succeeded = F.col("cause").isNull()
    count_cols = (
        "rows_in",
        "dates_lost",
        "duplicates_removed",
        "nulls_dropped",
        "rows_out",
    )
    return outcomes.withColumnsRenamed(
        {"count": "dates_lost", "transactions": "rows_out"}
    ).select(
        F.col("run_id").alias("file_id"),
        F.when(succeeded, "SUCCESS").otherwise("FAILED").alias("status"),
        "failed_source",
        "cause",
        *(F.when(succeeded, null_to_zero(name)).alias(name) for name in count_cols),
        revenue_as("total_revenue"),
    )
