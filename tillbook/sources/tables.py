"""Helpers to validate, read, overwrite and append to plain Parquet tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import (
    ConfigurationError,
    IncompleteTableError,
    MissingColumnError,
    MissingInputError,
    UnreadableInputError,
)
from tillbook.functions.columns import column
from tillbook.session import run_concurrently
from tillbook.sources import files

# Python exception types raised for Spark failures.
SPARK_FAILURES = (PySparkException, Py4JJavaError)

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Matches the entries that a completed or interrupted write leaves in a table directory.
_TABLE_FILES_GLOB = "{part-*,*.parquet,*=*,batch-*,_*,.*.crc,.spark-staging-*}"


def describe_failure(error: Exception) -> str:
    """Return the first line of a Spark error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


@contextmanager
def reading(name: str) -> Iterator[None]:
    """Re-raise a Spark failure inside the block as an ``UnreadableInputError`` naming the input."""
    try:
        yield
    except SPARK_FAILURES as error:
        raise UnreadableInputError(
            f"{name} cannot be read: {describe_failure(error)}"
        ) from error


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if the path or glob pattern has no matches."""
    if not files.count_glob_matches(spark, path):
        raise MissingInputError(f"{path} does not exist")


def require_columns(
    name: str, actual_columns: Sequence[str], schema: StructType
) -> None:
    """Raise ``MissingColumnError`` listing any columns of ``schema`` that are missing."""
    missing_columns = [
        col_name for col_name in schema.names if col_name not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{name} lacks the column(s) {', '.join(missing_columns)}"
        )


def conform_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, keeping any extra columns at the end."""
    schema_columns = [column(field.name).cast(field.dataType) for field in schema]
    return table.select(
        *schema_columns, *(column(c) for c in table.columns if c not in schema.names)
    )


def read_parquet_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an input, raising an ``InputError`` if it is missing, unreadable or lacks a column."""
    with reading(path):
        require_path(spark, path)
        df = spark.read.parquet(path)
        require_columns(path, df.columns, schema)
        return conform_to_schema(df, schema)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ConfigurationError`` if overwriting the directory would delete non-table files."""
    entry_count = files.count_glob_matches(spark, f"{path}/*")
    if entry_count and entry_count > files.count_glob_matches(
        spark, f"{path}/{_TABLE_FILES_GLOB}"
    ):
        raise ConfigurationError(f"{path} holds files that are not part of a table")


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return it as read back from storage."""
    require_replaceable(table.sparkSession, path)
    table.write.option(_SUCCESS_MARKER_OPTION, True).parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def replace_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Run ``replace_table`` concurrently for independent tables, each at ``output_dir/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a batch to a table. Retrying a ``batch_id`` overwrites the previous attempt."""
    return replace_table(batch_df, f"{path}/batch-{batch_id:010d}")


def count_committed_batches(spark: SparkSession, path: str) -> int:
    """Count the batches of a table that have a ``_SUCCESS`` marker."""
    return files.count_glob_matches(spark, f"{path}/batch-*/_SUCCESS")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by ``replace_table`` or ``append_batch``, ignoring uncommitted batches.

    Raises ``IncompleteTableError`` if no write has been committed, so that reports never treat
    an interrupted load as complete.
    """
    require_path(spark, path)
    markers = files.glob_paths(spark, f"{path}/{{_SUCCESS,batch-*/_SUCCESS}}")
    if not markers:
        raise IncompleteTableError(f"{path} holds no finished write")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(marker.removesuffix("/_SUCCESS") for marker in markers))
