"""Test helpers for building small tables, comparing results and simulating job crashes."""

import datetime
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.plans import chain
from tillbook.plans.definitions import definition_sql, expand_placeholders
from tillbook.sources import files

NAN = float("nan")


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def create_arrow_table(records: Iterable[Sequence], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def add_parquet_file(
    folder: Path, table_name: str, records: Iterable[Sequence]
) -> None:
    """Append records to a retail table as a new Parquet part file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(records, chain.TABLES[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_retail_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all retail tables to ``folder``, creating empty tables for any not provided."""
    for name in chain.TABLES:
        add_parquet_file(folder, name, tables.get(name, ()))
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB on the retail tables in ``data_dir``, expanding shared ``{{placeholders}}``."""
    with duckdb.connect() as connection:
        for name in chain.TABLES:
            path = Path(chain.table_path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(expand_placeholders(sql)).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_query(data_dir, definition_sql(query_name))


def rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples, preserving row order and converting timestamps to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, pa.Table):
        return list(table)
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return tuple((value is None, 0 if value is None else value) for value in rounded)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, including duplicates; floats use a 1e-11 relative tolerance."""
    actual, expected = (
        sorted(rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in itertools.zip_longest(
        actual, expected, fillvalue=()
    ):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedStop(Exception):
    """Raised to simulate a crash of the driver process."""


def run_with_restarts(job: Callable[[], object], folder: Path) -> int:
    """Run a job to completion, simulating one crash and restart after each kind of write.

    Writes under ``folder`` count as the same kind if their paths differ only in digits. Returns
    the number of restarts.
    """
    restart_count = 0
    seen_patterns: set[str] = set()

    def inject_crash(write: Callable) -> Callable:
        def write_then_crash(
            owner: object, path: str, *args: object, **kwargs: object
        ) -> None:
            write(owner, path, *args, **kwargs)
            path_pattern = re.sub("[0-9]", "", path)
            if path.startswith(str(folder)) and path_pattern not in seen_patterns:
                seen_patterns.add(path_pattern)
                raise SimulatedStop(path)

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inject_crash(DataFrameWriter.parquet))
        patch.setattr(files, "create_text", inject_crash(files.create_text))
        while True:
            try:
                job()
                return restart_count
            except (SimulatedStop, StreamingQueryException) as error:
                if not isinstance(error, SimulatedStop) and "SimulatedStop" not in str(
                    error
                ):
                    raise
                restart_count += 1
