"""Write a corpus as seekable files of token ids, and read all or part of it back.

Tasks write and read shards directly. A shard is renamed to its final path only when complete, so
task retries are safe. It becomes part of the corpus only once Spark has committed the manifest.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import find_true_runs
from tillbook.llm.tasks import Columns, map_batches, text_column
from tillbook.llm.token_shard import ShardReader, ShardWriter
from tillbook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tillbook.session import get_parallelism
from tillbook.sources import files
from tillbook.sources.tables import read_table, replace_table

MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)

_MAX_SHARD_DOCS = 1 << 20
_TOKENS_PER_READ = 1 << 21
_WRITE_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_tokens: int = 1 << 28
) -> DataFrame:
    """Tokenize every row into shards in ascending ``doc_id`` order, and return their manifest.

    ``folder`` must be new or empty, on a file system that Arrow can access from every executor. A
    shard is closed after the document that brings it to ``shard_tokens``. Null and empty texts
    encode to just the end-of-document token. Every row is written: null ids sort last, and
    duplicate ids are ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.count_glob_matches(spark, f"{folder}/*"):
        raise ConfigurationError(f"{folder} is not empty")
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
        .repartitionByRange(get_parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_bytes = 2 if vocabulary.largest_id() < 1 << 16 else 4
    write_partition = partial(
        _write_shards, vocabulary, _to_arrow_uri(spark, folder), id_bytes, shard_tokens
    )
    return replace_table(
        map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    With ``doc_ids``, only shards that may contain them are opened and only their frames are read.
    Ids missing from the corpus produce no row.
    """
    manifest = read_table(spark, f"{folder}/manifest", MANIFEST_SCHEMA)
    # The unpartitioned window is safe here: the manifest has only one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.withColumn("start", token_offset).repartition(
        get_parallelism(spark)
    )
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    read_partition = partial(_read_shards, _to_arrow_uri(spark, folder), requested_ids)
    return map_batches(shards, read_partition, "doc_id long, start long, ids binary")


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder to an Arrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://")
    )


def _encode_documents(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice, token_ids, offsets in vocabulary.encode(batch["text"]):
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            )


def _write_shards(
    vocabulary: Vocabulary,
    address: str,
    id_bytes: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    task_context = TaskContext.get()
    file_system, folder = FileSystem.from_uri(address)
    documents = _encode_documents(vocabulary, batches)
    for shard_index, first_doc in enumerate(documents):
        name = f"tokens-{task_context.partitionId():08d}-{shard_index:06d}.zst"
        temp_path = f"{folder}/.{name}.attempt-{task_context.taskAttemptId()}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= shard_tokens
                    or len(writer.doc_ids) == _MAX_SHARD_DOCS
                ):
                    break
            writer.finish()
        file_system.move(temp_path, f"{folder}/{name}")
        non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
            None
        ]
        yield {
            "shard": [name],
            "first_doc_id": non_null_ids[:1],
            "last_doc_id": non_null_ids[-1:],
            "n_docs": [len(writer.doc_ids)],
            "n_tokens": [writer.n_tokens],
        }


def _read_shards(
    address: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, folder = FileSystem.from_uri(address)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not _may_contain_docs(entry, wanted):
            continue
        with file_system.open_input_file(f"{folder}/{entry['shard']}") as file:
            reader = ShardReader(file, entry["shard"])
            for start, stop in _coalesce_read_ranges(reader, wanted):
                yield {
                    "doc_id": reader.doc_ids[start:stop],
                    "start": entry["start"] + reader.token_bounds[start:stop],
                    "ids": [
                        token_ids.astype(TOKEN_ID_DTYPE).tobytes()
                        for token_ids in reader.read(start, stop)
                    ],
                }


def _may_contain_docs(entry: dict, wanted: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and wanted.searchsorted(min_id) < wanted.searchsorted(
        max_id, "right"
    )


def _coalesce_read_ranges(
    reader: ShardReader, wanted: np.ndarray | None
) -> Iterator[tuple[int, int]]:
    """Yield contiguous ranges of requested documents, each small enough for a single read."""
    ranges = [(0, len(reader.doc_ids))]
    if wanted is not None:
        is_requested = pc.is_in(reader.doc_ids, pa.array(wanted))
        ranges = zip(*find_true_runs(is_requested.to_numpy(zero_copy_only=False)))
    for start, end in ranges:
        while start < end:
            token_limit_stop = reader.token_bounds.searchsorted(
                reader.token_bounds[start] + _TOKENS_PER_READ
            )
            yield start, min(token_limit_stop, end)
            start = token_limit_stop
