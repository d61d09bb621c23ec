"""Deduplicate passages across documents using a distributed suffix array.

1. Sample the suffixes to choose splitters that range-partition them into equal-sized buckets.
2. Assign suffixes to buckets by their leading bytes. Those equal to a splitter are salted across
   all buckets it borders, so even a passage shared by a third of the corpus causes no skew.
3. Sort each bucket with multikey quicksort and find duplicate windows from common prefixes.
4. Compare windows at a splitter across buckets, with each bucket emitting its earliest occurrence.

The result is exact and does not depend on which splitters were sampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    merge_spans,
    mix64,
    find_run_offsets,
)
from tillbook.llm.sparse_suffixes import (
    SEED_BYTES,
    SortedBucket,
    find_anchors,
    pack,
    suffix_dtype,
    unpack,
)
from tillbook.llm.tasks import (
    Columns,
    map_batches,
    make_text_udf,
    materialize_table,
    text_column,
)
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.ordering import add_row_numbers
from tillbook.session import get_parallelism

# Caps the number of splitters (32 bytes each) sent to the tasks in one pass.
MAX_BUCKETS_PER_PASS = 1 << 20

_SAMPLES_PER_BUCKET = 256
_WINDOWS_PER_SAMPLE = 256
_MATCHES_SCHEMA = "doc_id long, checksum long, start long, end long, window binary"


@dataclass(frozen=True)
class PassageSearchConfig:
    """The minimum length of a removed passage, in bytes, and the partitioning settings.

    A task sorts one bucket at a time and needs about 600 bytes per suffix. The buckets are
    shuffled in ``passes`` sequential ranges: more passes mean more corpus scans but less scratch
    disk. Neither ``bucket_suffixes`` nor ``passes`` affects the result.
    """

    window: int = 50
    bucket_suffixes: int = 250_000
    passes: int = 2

    def __post_init__(self) -> None:
        if not SEED_BYTES <= self.window <= 1000:
            raise ConfigurationError(f"window must be from {SEED_BYTES} to 1000 bytes")


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with
    a smaller id. Windows are matched against the original input and never cross documents. Spans
    are the maximal removed byte ranges, given as ``[start, end)``.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored.
    """
    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    result = make_text_udf(docs.sparkSession, _remove_span_bytes, schema)(
        text_column("row.text"), "spans"
    )
    docs_with_spans = _with_spans(docs.select("doc_id", "text"), search)
    return docs_with_spans.select("row.doc_id", result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from each row's ``text``.

    Characters only partly covered by a span are preserved. Rows left with only whitespace after
    removal are dropped. Rows without spans, including those with null or empty text, pass through
    unchanged, as do all other columns.
    """
    remove_spans_udf = make_text_udf(
        docs.sparkSession, _remove_span_characters, "rest string"
    )
    has_no_spans = F.col("spans").isNull()
    remaining_text = remove_spans_udf(
        F.when(~has_no_spans, text_column("row.text")), "spans"
    )["rest"]
    return (
        _with_spans(docs, search)
        .select("row", has_no_spans.alias("untouched"), remaining_text.alias("rest"))
        .filter(F.col("untouched") | F.col("rest").rlike(r"\S"))
        .select(
            F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
        )
        .select("row.*")
    )


def _with_spans(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each ``row`` with its unmerged ``spans`` packed as longs, or null if it has none.

    The join key includes the text checksum to distinguish rows that share an id.
    """
    keys = (F.col("doc_id").cast("long"), F.crc32(text_column()).alias("checksum"))
    texts = docs.select(*keys, text_column().cast("binary").alias("content")).filter(
        F.col("doc_id").isNotNull()
    )
    spans = (
        _find_repeated_spans(texts, search)
        .repartition("doc_id", "checksum")
        .groupBy("doc_id", "checksum")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("spans"))
    )
    rows = docs.select(*keys, F.struct("*").alias("row"))
    return join_null_safe(rows, spans, ["doc_id", "checksum"]).select("row", "spans")


def _find_repeated_spans(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    splitters = _sample_splitters(texts, search)
    n_buckets = (splitters.agg(F.max("high")).first()[0] or 0) + 1
    buckets_per_pass = min(-(-n_buckets // search.passes), MAX_BUCKETS_PER_PASS)
    matches = union_all(
        _sort_buckets(
            texts,
            splitters,
            range(start, min(start + buckets_per_pass, n_buckets)),
            search,
        )
        for start in range(0, n_buckets, buckets_per_pass)
    )
    # Each bucket emits a window from only one document, however many documents contain it.
    unresolved = matches.filter(F.col("window").isNotNull())
    earliest = unresolved.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    joined = join_null_safe(unresolved, earliest, ["window"])
    across_buckets = joined.filter(F.col("doc_id") > F.col("earliest"))
    within_buckets = matches.filter(F.col("window").isNull())
    return union_all([within_buckets, across_buckets.drop("earliest")]).drop("window")


def _sample_splitters(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each distinct splitter's ``seed`` and the ``low`` and ``high`` buckets it borders."""
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, search.bucket_suffixes)
    stride = _WINDOWS_PER_SAMPLE * search.bucket_suffixes // samples_per_bucket
    # A sample may start before the text, so that every window is equally likely to be selected.
    first_start = F.pmod(F.xxhash64("doc_id"), F.lit(stride)) - _WINDOWS_PER_SAMPLE + 1
    max_start = F.length("content") - search.window
    starts = F.when(
        first_start <= max_start, F.sequence(first_start, max_start, F.lit(stride))
    )
    start = F.col("start")
    length = _WINDOWS_PER_SAMPLE + search.window - 1
    sample = F.col("content").substr(
        F.greatest(start, F.lit(0)) + 1, F.least(start, F.lit(0)) + length
    )
    samples = texts.select("content", F.explode(starts).alias("start")).select(sample)
    seeds = materialize_table(
        map_batches(samples, partial(_seeds, search.window), "seed binary"), "seeds"
    )

    seeds_with_ids = seeds.withColumn("tie_break", F.monotonically_increasing_id())
    ranked = add_row_numbers(
        seeds_with_ids, [F.col("seed"), F.col("tie_break")], "rank"
    )
    bucket_id = (F.col("rank") / samples_per_bucket).cast("long")
    splitters = (
        ranked.filter(F.col("rank") % samples_per_bucket == 0)
        .groupBy("seed")
        .agg((F.min(bucket_id) - 1).alias("low"), F.max(bucket_id).alias("high"))
    )
    return materialize_table(splitters, "splitters")


def _seeds(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for anchors in find_anchors(*get_bytes_and_offsets(batch[0]), window):
            seeds = anchors.seeds()
            yield {"seed": to_binary_array(seeds, np.arange(len(seeds) + 1))}


class _SuffixPartitioner:
    """Range partitioner that assigns suffixes to the buckets of a single pass."""

    def __init__(self, splitters: DataFrame, buckets: range) -> None:
        overlaps_range = (F.col("high") >= buckets.start) & (
            F.col("low") < buckets.stop
        )
        collected = (
            splitters.filter(overlaps_range).toArrow().sort_by("low").to_pydict()
        )
        self.buckets = buckets
        self._seeds = np.array([b"", *collected["seed"]], f"S{SEED_BYTES}")
        self._low = np.array([0, *collected["low"]])
        self._high = np.array([0, *collected["high"]])

    def place(self, seeds: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices, bucket ids and ``divided`` (salted) flags of in-range suffixes."""
        splitter_idx = self._seeds.searchsorted(seeds, "right") - 1
        fanout = np.where(
            self._seeds[splitter_idx] == seeds,
            self._high[splitter_idx] - self._low[splitter_idx] + 1,
            1,
        )
        buckets = self._high[splitter_idx] - mix64(salts).astype(np.int64) % fanout
        selected = np.flatnonzero(
            (buckets >= self.buckets.start) & (buckets < self.buckets.stop)
        )
        return selected, buckets[selected], fanout[selected] > 1


def _sort_buckets(
    texts: DataFrame, splitters: DataFrame, buckets: range, search: PassageSearchConfig
) -> DataFrame:
    """Return the duplicate spans in a bucket range, plus unresolved windows with their bytes."""
    partition_fn = partial(
        _partition_suffixes, _SuffixPartitioner(splitters, buckets), search
    )
    blocks = (
        map_batches(texts, partition_fn, "bucket int, block binary")
        .repartitionById(
            min(get_parallelism(texts.sparkSession), len(buckets)), F.col("bucket")
        )
        .sortWithinPartitions("bucket")
    )
    return materialize_table(
        map_batches(blocks, partial(_match_buckets, search.window), _MATCHES_SCHEMA),
        "matches",
    )


def _partition_suffixes(
    partitioner: _SuffixPartitioner,
    search: PassageSearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    buffer, n_buffered = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        checksums = batch["checksum"].to_numpy()
        for anchors in find_anchors(
            *get_bytes_and_offsets(batch["content"]), search.window
        ):
            salts = (
                (doc_ids[anchors.rows] << 32)
                + checksums[anchors.rows]
                + anchors.positions
            )
            selected, buckets, is_salted = partitioner.place(anchors.seeds(), salts)
            rows = anchors.rows[selected]
            suffixes = np.empty(len(selected), suffix_dtype(search.window))
            suffixes["doc_id"], suffixes["checksum"] = doc_ids[rows], checksums[rows]
            suffixes["position"], suffixes["divided"] = (
                anchors.positions[selected],
                is_salted,
            )
            suffixes["before"], suffixes["after"] = (
                anchors.before[selected],
                anchors.after[selected],
            )
            suffixes["context"] = anchors.contexts(selected)
            buffer.append((buckets, suffixes))
            n_buffered += len(suffixes)
            if n_buffered >= search.bucket_suffixes:
                yield _blocks(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _blocks(buffer)


def _blocks(buffer: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
    """Pack suffixes into one row per bucket, since per-row overhead exceeds a suffix's size."""
    buckets, suffixes = map(np.concatenate, zip(*buffer))
    order = buckets.argsort(kind="stable")
    bucket_starts = find_run_offsets(buckets[order])[:-1]
    blocks = [
        pack(suffixes.take(indices)) for indices in np.split(order, bucket_starts[1:])
    ]
    return {"bucket": buckets[order[bucket_starts]], "block": blocks}


def _match_buckets(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["block"])
    )
    for _, blocks in groupby(rows, itemgetter(0)):
        suffixes = np.concatenate(
            [unpack(block.as_py(), window) for _, block in blocks]
        )
        yield from _iter_matches(SortedBucket(suffixes, window))


def _iter_matches(bucket: SortedBucket) -> Iterator[Columns]:
    doc_ids, checksums, positions, is_salted = (
        bucket.suffixes[name].astype(np.int64)
        for name in ("doc_id", "checksum", "position", "divided")
    )

    def build_spans(
        rows: np.ndarray, max_lead: np.ndarray | int, min_lead: np.ndarray | int
    ) -> Columns:
        return {
            "doc_id": doc_ids[rows],
            "checksum": checksums[rows],
            "start": positions[rows] - max_lead,
            "end": positions[rows] - min_lead + bucket.window,
        }

    # All windows of a suffix cover its anchor, so its duplicate windows form a single span.
    max_leads = np.full(len(doc_ids), -1)
    min_leads = np.full(len(doc_ids), bucket.window)
    for lead, rows, is_duplicate in bucket.compare_windows():
        duplicates = rows[is_duplicate]
        earliest = rows[~is_duplicate]
        max_leads[duplicates] = lead
        min_leads[duplicates] = np.minimum(min_leads[duplicates], lead)
        unresolved = earliest.compress(is_salted[earliest])
        if len(unresolved):
            content = bucket.window_bytes(unresolved, lead)
            windows = to_binary_array(
                content, np.arange(len(unresolved) + 1) * bucket.window
            )
            yield build_spans(unresolved, lead, lead) | {"window": windows}
    duplicates = np.flatnonzero(max_leads >= 0)
    yield build_spans(duplicates, max_leads[duplicates], min_leads[duplicates]) | {
        "window": pa.nulls(len(duplicates))
    }


def _merged(packed: pa.ListScalar) -> list[tuple[int, int]]:
    if not packed.is_valid:
        return []
    spans = np.sort(packed.values.to_numpy())
    starts, ends = merge_spans(spans >> 32, spans & 0xFFFFFFFF)
    return list(zip(starts.tolist(), ends.tolist()))


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )


def _remove_span_bytes(texts: pa.Array, packed: pa.Array) -> Columns:
    contents = texts.cast(pa.large_binary()).to_pylist()
    spans = list(map(_merged, packed))
    return {
        "n_bytes": list(map(len, contents)),
        "spans": spans,
        "kept": list(map(_remove_spans, contents, spans)),
    }


def _remove_span_characters(texts: pa.Array, packed: pa.Array) -> Columns:
    remaining_texts = []
    for content, spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), map(_merged, packed)
    ):
        aligned_spans = [
            (
                _find_utf8_boundary(content, start, 1),
                _find_utf8_boundary(content, end, -1),
            )
            for start, end in spans
        ]
        remaining_texts.append(
            _remove_spans(content, aligned_spans).decode() if spans else None
        )
    return {"rest": remaining_texts}


def _find_utf8_boundary(content: bytes, offset: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    while offset < len(content) and content[offset] & 0xC0 == 0x80:
        offset += step
    return offset
