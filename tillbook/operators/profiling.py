"""Table profiling: row and column counts, missing values and previews."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ascending_sort_keys, column, nan_to_null
from tillbook.functions.money import percent
from tillbook.operators.joins import union_all
from tillbook.operators.ordering import top_rows


def profile_table(
    table_name: str, df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute a one-row profile in a single scan, for ``table_shapes`` and ``missing_values``."""
    null_counts = (
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(column(c).isNull()).alias("n_missing"),
        )
        for c in df.columns
    )
    return nan_to_null(df).agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.array(*null_counts).alias("missing"),
        *extra_aggregates,
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_table`` on each named table and union the results."""
    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def table_shapes(profiles: DataFrame) -> DataFrame:
    """Return the row and column counts of each table."""
    return profiles.select("table_name", "n_rows", "n_columns")


def missing_values(profiles: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls and NaNs for each column that has any."""
    return (
        profiles.select("table_name", "n_rows", F.inline("missing"))
        .filter(F.col("n_missing") > 0)
        .withColumn("percent_missing", percent(F.col("n_missing"), F.col("n_rows")))
        .drop("n_rows")
    )


def preview(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, since a DataFrame has no inherent order."""
    return top_rows(nan_to_null(df), ascending_sort_keys(*df.columns), count)


def row_as_json(cols: list[str]) -> Column:
    """Serialize ``cols`` to a JSON ``row`` column, so different schemas can share one table."""
    return F.to_json(F.struct(*map(column, cols)), {"ignoreNullFields": "false"}).alias(
        "row"
    )


def first_rows(table_name: str, df: DataFrame, count: int) -> DataFrame:
    """Return the first rows in file order as JSON. Unlike ``preview``, this avoids a full scan."""
    json_rows = [
        json_row for (json_row,) in df.select(row_as_json(df.columns)).take(count)
    ]
    exploded = F.posexplode(F.lit(json_rows).cast("array<string>")).alias(
        "index", "row"
    )
    rows = df.sparkSession.range(1, numPartitions=1).select(exploded)
    return rows.select(
        F.lit(table_name).alias("table_name"), F.expr("index + 1 AS position"), "row"
    )
