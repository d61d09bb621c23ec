"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import default_settings
from tillbook.sources import files
from tillbook.sources.workspace import materialize, scratch_folder, create_temp_dir

Columns = dict[str, pa.Array | np.ndarray | list]

# Arrays built from this much text fit in the CPU cache.
SLICE_BYTES = 1 << 18

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_app_ids: set[str] = set()
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_temp_dir(spark, 'code')}/tillbook-tasks.zip"
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_app_ids.add(sc.applicationId)


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to shared storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, _scratch_dir.get())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_table`` wrote inside the block."""
    with scratch_folder(spark, "temporary") as folder:
        reset_token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(reset_token)


def text_column(name: str = "text") -> Column:
    """Sanitize a text column for the operators: null becomes empty, invalid UTF-8 U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_digest(name: str = "text") -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.sha2(text_column(name), 256)).substr(1, 16)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # The Python worker outlives the task and would otherwise hold its peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str, max_rows: int = 4096
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct of ``schema`` for each text.

    ``func`` receives a slice of the texts and of any extra columns, and returns one row per text.
    The UDF is marked nondeterministic so Spark evaluates it once, however many fields are used.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in text_slices(columns[0], max_rows=max_rows)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(run, spark_schema).asNondeterministic()


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A text over ``max_bytes`` gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_bytes, "right")
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
