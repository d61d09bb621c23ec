"""Helpers for column references, sort keys and null handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier. CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.expr(quote_identifier(name))


def ascending_sort_keys(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for consistent tie-breaking across reports."""
    return [column(name).asc_nulls_last() for name in names]


def ranking_sort_keys(measure: str, *tie_breakers: str) -> list[Column]:
    """Return ranking sort keys: the measure descending with nulls last, then the tie-breakers."""
    return [column(measure).desc_nulls_last(), *ascending_sort_keys(*tie_breakers)]


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark treats NaN as greater than any other number, so it would fail upper-bound checks. It
    would also propagate through sums.
    """
    return df.withColumns(
        {
            field.name: F.nanvl(column(field.name), F.lit(None).cast(field.dataType))
            for field in df.schema
            if isinstance(field.dataType, (DoubleType, FloatType))
        }
    )
