"""Detect verbatim or lightly edited benchmark items anywhere in a document.

A window the size of an item slides over each document one word at a time and is truncated at the
document boundaries. A window is a leak if the exact weighted Jaccard similarity between its
shingles and the item's meets the threshold. Shingles are weighted by character count because long
words are rarer and are stronger evidence of a passage's source.

Only windows that provably fall below the threshold are pruned, so every leak is found.
Documents are searched within their input partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.similar_windows import WindowIndex
from tillbook.llm.tasks import (
    Columns,
    text_digest,
    make_text_udf,
    materialize_table,
    text_column,
)
from tillbook.llm.words import TextUnits, build_shingles
from tillbook.operators.joins import join_null_safe, union_all

_MAX_WEIGHT = 32
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, first_word: long, similarity: double>>"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak matching criteria and limits on how much of the benchmark a task holds in memory.

    Two-word shingles and a similarity of 0.6 tolerate about one changed word in eight. A benchmark
    exceeding ``part_items`` or ``part_bytes`` is split into chunks of about that size and processed
    sequentially, with the same result.
    """

    shingle_words: int = 2
    min_similarity: float = 0.6
    part_items: int = 10_000
    part_bytes: int = 1 << 23


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, given a benchmark of ``item_id`` and ``text``.

    Each leak contains the ``item_id``, the ``first_word`` of its best window (the earliest on a
    tie) and the ``similarity``. Matching ignores case, whitespace and punctuation. Null texts and
    texts without words never match on either side, and benchmark items are deduplicated. Rows are
    processed independently, so ids may be null or duplicated. Other columns are ignored.
    """
    annotated = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return annotated.select("row.doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    leak_columns = _iter_leak_columns(benchmark, config)
    annotated = docs.select(F.struct("*").alias("row")).withColumn(
        "leaks", next(leak_columns)
    )
    extra_hits = [
        materialize_table(_hits(annotated.select("row"), leaks), "leaks")
        for leaks in leak_columns
    ]
    if not extra_hits:
        return annotated
    hits = (
        union_all(extra_hits)
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("leaks")).alias("more"))
    )
    joined = join_null_safe(
        annotated.withColumn("digest", text_digest("row.text")), hits, ["digest"]
    )
    return joined.select(
        "row", F.coalesce(F.concat("leaks", "more"), "leaks").alias("leaks")
    )


def _hits(docs: DataFrame, leaks: Column) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each distinct contaminated text."""
    contaminated = docs.withColumn("leaks", leaks).filter(F.size("leaks") > 0)
    return contaminated.select(
        text_digest("row.text").alias("digest"), "leaks"
    ).dropDuplicates(["digest"])


def _iter_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Measure and split the benchmark, yielding one column of ``row.text`` leaks per chunk."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_column().alias("text")
    ).distinct()
    n_items, n_bytes = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_chunks = max(
        -(-n_items // config.part_items), -(-(n_bytes or 0) // config.part_bytes), 1
    )
    for chunk_id in range(n_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        )
        matcher = _BenchmarkMatcher(chunk.toArrow(), config)
        yield make_text_udf(benchmark.sparkSession, matcher.leaks, _LEAKS_SCHEMA)(
            text_column("row.text")
        )["leaks"]


class _BenchmarkMatcher:
    """A matcher for one benchmark chunk. Tasks receive the raw items and build the index lazily."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"]
        self._search = config

    @cached_property
    def _index(self) -> WindowIndex:
        return WindowIndex(
            self._weighted_shingles(self._texts), self._search.min_similarity
        )

    def leaks(self, texts: pa.Array) -> Columns:
        """Return the best-matching window of each benchmark item found in each text."""
        leaks = [[] for _ in range(len(texts))]
        for row, item, first_word, similarity in self._index.search(
            self._weighted_shingles(texts)
        ):
            leaks[row].append((self._ids[item], first_word, similarity))
        return {"leaks": leaks}

    def _weighted_shingles(self, texts: pa.Array) -> TextUnits:
        shingles = build_shingles(texts, self._search.shingle_words)
        return shingles._replace(lengths=np.minimum(shingles.lengths, _MAX_WEIGHT))
