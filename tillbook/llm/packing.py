"""Pack tokenized documents into training sequences with little padding and few splits.

A document is split into chunks only if it exceeds the context window. A packing plan built from
the histogram of chunk lengths determines which lengths share a sequence, and each chunk is assigned
by its rank among chunks of the same length. Assignment shuffles only the lengths, not the tokens.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tillbook.llm.packing_plan import PackingStrategy, plan_sequences
from tillbook.llm.tasks import Columns, map_batches, materialize_table, text_column
from tillbook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tillbook.operators.ordering import add_row_numbers

# Limits the size of the histogram and therefore of the plan, which is broadcast to every task.
MAX_LENGTH_CLASSES = 1024


@dataclass(frozen=True)
class PackingResult:
    """Document chunks and their sequence assignments, with ``piece_id`` as the join key.

    ``pieces`` has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the token ``ids``.
    ``places`` has the zero-based ``sequence_id`` and the ``offset`` within it, with no gaps.
    """

    pieces: DataFrame
    places: DataFrame
    window: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with its padded ``ids`` and its ``pieces`` for attention masks."""
        chunk_struct = F.struct("offset", "length", "doc_id", "start", "ids")
        grouped = (
            self.pieces.join(self.places, "piece_id")
            .groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(chunk_struct)).alias("pieces"))
        )
        token_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        return grouped.select(
            "sequence_id",
            F.rpad(token_ids, self.window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 4096, step: int = 8
) -> PackingResult:
    """Assign every token of every row to exactly one sequence of at most ``window`` tokens.

    Lengths are rounded up to multiples of ``step`` for planning, which adds about half a step of
    padding per chunk. Null and empty texts encode to just the end token. All rows are packed,
    including duplicates and rows with null ids. Chunks in the same length bin are assigned in id
    order. Other columns are ignored.
    """
    if window % step or window // step > MAX_LENGTH_CLASSES:
        raise ConfigurationError(
            f"window must be step times at most {MAX_LENGTH_CLASSES}"
        )
    chunks = map_batches(
        docs.select(F.col("doc_id").cast("long"), text_column().alias("text")),
        partial(_chunk_documents, vocabulary, window),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    chunks = materialize_table(
        chunks.withColumn("piece_id", F.monotonically_increasing_id()), "pieces"
    )
    binned = chunks.drop("ids").withColumn("steps", F.ceil(F.col("length") / step))

    histogram = np.zeros(window // step + 1, np.int64)
    for length_bin, count in binned.groupBy("steps").count().collect():
        histogram[length_bin] = count
    slots = _build_slots(docs.sparkSession, plan_sequences(histogram), histogram)

    sort_columns = [
        F.col(name) for name in ("steps", "doc_id", "start", "doc_tokens", "piece_id")
    ]
    ranked = add_row_numbers(binned, sort_columns, "rank")
    in_slot = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    sequence_id = F.col("first_sequence") + (
        F.col("rank") - F.col("first_rank")
    ) % F.col("repeats")
    assigned = ranked.join(F.broadcast(slots), "steps").filter(in_slot)
    assigned = assigned.withColumn("sequence_id", sequence_id)
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    assignments = assigned.select(
        "piece_id", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return PackingResult(chunks, assignments, window)


def _chunk_documents(
    vocabulary: Vocabulary, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice, token_ids, offsets in vocabulary.encode(batch["text"]):
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // window)
            doc_indices = segment_ids(sizes_to_offsets(chunk_counts))
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            yield {
                "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(
                    token_ids.astype(TOKEN_ID_DTYPE, copy=False),
                    sizes_to_offsets(lengths),
                ),
            }


def _build_slots(
    spark: SparkSession, strategies: list[PackingStrategy], histogram: np.ndarray
) -> DataFrame:
    """Return the range of chunk ranks assigned to each (packing strategy, length bin) pair."""
    bin_offsets = sizes_to_offsets(histogram)
    assigned_counts = Counter()
    slots, first_sequence = [], 0
    for chunk_counts, repeats in strategies:
        for length_bin, count in chunk_counts.items():
            first_rank = bin_offsets[length_bin] + assigned_counts[length_bin] + 1
            assigned_counts[length_bin] += count * repeats
            last_rank = bin_offsets[length_bin] + assigned_counts[length_bin]
            slots.append((length_bin, first_rank, last_rank, first_sequence, repeats))
        first_sequence += repeats
    column_names = ["steps", "first_rank", "last_rank", "first_sequence", "repeats"]
    columns = np.array(slots, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
