"""Data profiling, validation and audit plans for the raw tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import (
    cleaning,
    integrity,
    profiling,
    sampling,
    store_health,
    validation,
)
from tillbook.operators.drift import weekly_drift
from tillbook.operators.enrichment import join_dimensions
from tillbook.operators.joins import union_all
from tillbook.operators.validation import Limits
from tillbook.plans import chain

_INPUTS = ("raw_sales", "products", "stores")

# Dimension name -> (table name, join key).
_DIMENSIONS = {"store": ("stores", "store_id"), "product": ("products", "product_id")}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the inputs, the cleaned sales and the joined sales."""
    inputs = dict(zip(_INPUTS, chain.read_tables(spark, data_dir, *_INPUTS)))
    cleaned_df = cleaning.clean_sales(inputs["raw_sales"])
    joined_df = join_dimensions(cleaned_df, inputs["stores"], inputs["products"])
    return profiling.table_shapes(
        profiling.profile_tables({**inputs, "cleaned": cleaned_df, "joined": joined_df})
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the three input tables."""
    inputs = dict(zip(_INPUTS, chain.read_tables(spark, data_dir, *_INPUTS)))
    return profiling.missing_values(profiling.profile_tables(inputs))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales rows in a deterministic order."""
    return profiling.preview(chain.table(spark, data_dir, "raw_sales"))


def validation_report(
    spark: SparkSession, data_dir: str, limits: Limits = chain.EXTRACT_LIMITS
) -> DataFrame:
    """Return the failing row count for each rule violated by the sales or products."""
    sales_df, products_df = chain.read_tables(spark, data_dir, "raw_sales", "products")
    return validation.validation_report(sales_df, products_df, limits)


def validate_sales(
    spark: SparkSession, data_dir: str, limits: Limits = chain.EXTRACT_LIMITS
) -> DataFrame:
    """Return all sales rows, repaired and flagged with their rule violations."""
    return validation.validate_sales(chain.table(spark, data_dir, "raw_sales"), limits)


def flag_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount exceeds the upper limit, with their list price."""
    return validation.amount_outliers(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )


def flag_nonpositive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a non-positive price and the count of affected sales rows."""
    return validation.nonpositive_prices(
        *chain.read_tables(spark, data_dir, "products", "raw_sales")
    )


def parse_dates_strict(
    spark: SparkSession, data_dir: str, refuse: bool = False
) -> DataFrame:
    """Return date strings that fail strict parsing, or raise on any if ``refuse`` is set."""
    sales_df = chain.table(spark, data_dir, "raw_sales")
    if refuse:
        validation.parse_dates_strict(sales_df)
    return validation.find_unparseable_dates(sales_df)


def repair_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows by day and source date format."""
    return validation.date_format_counts(chain.table(spark, data_dir, "raw_sales"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw sales and add an occurrence count to each row."""
    return cleaning.deduplicate_with_counts(chain.table(spark, data_dir, "raw_sales"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and product ids in the sales that have no dimension row, with likely matches."""
    sales_df = chain.table(spark, data_dir, "raw_sales")
    return union_all(
        _with_dimension_name(
            name,
            integrity.orphan_ids(
                sales_df, chain.table(spark, data_dir, table), join_key
            ),
        )
        for name, (table, join_key) in _DIMENSIONS.items()
    )


def recovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales extract with misspelled ids corrected and date formats normalized."""
    sales_df, products_df, stores_df = chain.read_tables(spark, data_dir, *_INPUTS)
    return integrity.recover_sales(sales_df, stores_df, products_df)


def dimension_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate store and product ids and the join fan-out they cause in the sales."""
    sales_df = chain.table(spark, data_dir, "raw_sales")
    return union_all(
        _with_dimension_name(
            name,
            integrity.repeated_ids(
                sales_df, chain.table(spark, data_dir, table), join_key
            ),
        )
        for name, (table, join_key) in _DIMENSIONS.items()
    )


def _with_dimension_name(name: str, findings: DataFrame) -> DataFrame:
    return findings.select(F.lit(name).alias("dimension"), "*")


def conflicting_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on the same receipt with conflicting values."""
    return integrity.conflicting_sales(chain.table(spark, data_dir, "raw_sales"))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged amounts with revenue at catalogue prices, by store and month."""
    return integrity.reconcile_amounts(chain.sales_lines(spark, data_dir))


def store_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's raw rows by type of data quality issue."""
    return store_health.quality_scorecard(
        *chain.read_tables(spark, data_dir, "raw_sales", "products")
    )


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, run_date: datetime.date = chain.EXTRACT_DATE
) -> DataFrame:
    """Return the date ranges in which a store reported no sales."""
    return store_health.reporting_gaps(
        chain.table(spark, data_dir, "raw_sales"), run_date
    )


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a store's row count was unusually high or low."""
    return store_health.unusual_days(chain.table(spark, data_dir, "raw_sales"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly quantity and amount drift from each store's own history, largest first."""
    return weekly_drift(*chain.read_tables(spark, data_dir, "raw_sales", "sales_feed"))


def store_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Randomly sample 20 distinct rows per store for manual review."""
    return sampling.sample_per_store(
        chain.table(spark, data_dir, "raw_sales"), seed=seed
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Number all sales rows in a reproducible random order."""
    return sampling.seeded_shuffle(chain.table(spark, data_dir, "raw_sales"), seed)
