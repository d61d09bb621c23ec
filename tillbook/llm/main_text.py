"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

The CRF is trained on a bounded sample of labelled pages. Each page is then Viterbi-decoded in full
by the task that reads it, so extraction needs no shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import crf
from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.block_features import BlockTransition, PageOutline
from tillbook.llm.page_blocks import Block, parse_page
from tillbook.llm.page_layouts import SyntheticPage
from tillbook.llm.tasks import (
    Columns,
    map_batches,
    make_text_udf,
    materialize_table,
    text_column,
)
from tillbook.session import get_parallelism

# For training only, longer pages are split into sequences of at most this many blocks.
MAX_SEQUENCE_BLOCKS = 256

# Limits the size of a synthetic page, even for languages written without spaces.
_MAX_WORD_LENGTH = 30

_SEQUENCE_SCHEMA = """
    draw long, first int, features array<array<int>>, joints array<long>, labels array<long>
"""


@dataclass(frozen=True)
class Extractor:
    """A trained CRF and the hashes of the features seen during training."""

    features: pa.Array
    field: crf.LinearChainCRF

    def main_texts(self, htmls: pa.Array) -> Columns:
        """Return the blocks of each page that the CRF labels as main text, one per line."""
        pages = list(map(parse_page, htmls.to_pylist()))
        outlines = list(map(PageOutline, pages))
        features = list(map(_hash_block_features, outlines))
        transitions = [list(outline.joints()) for outline in outlines]
        sequences = _build_sequence_batch(
            pa.array(features, pa.large_list(pa.large_list(pa.int32()))),
            pa.array(transitions, pa.large_list(pa.int64())),
            self.features,
        )
        labels = np.split(self.field.viterbi(sequences), sequences.bounds[1:-1])
        main_blocks = (
            compress(page.blocks, is_main) for page, is_main in zip(pages, labels)
        )
        return {
            "text": [
                "\n".join(block.text for block in blocks) for blocks in main_blocks
            ]
        }


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Null or empty HTML yields empty text, and malformed HTML is
    parsed on a best-effort basis. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored.
    """
    extract_udf = make_text_udf(pages.sparkSession, extractor.main_texts, "text string")
    texts = pages.select(
        "page_id", "url", extract_udf(text_column("html"))["text"].alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def train_extractor(labelled_pages: DataFrame, max_chains: int = 4000) -> Extractor:
    """Train the CRF on pages with ``html`` and ``main_text`` (one block per line).

    At most ``max_chains`` sequences, sampled by page hash, are collected to the driver. A null
    ``main_text`` means the page has no main text, and duplicate rows count once. An extractor
    trained on empty input extracts no text.
    """
    pages = labelled_pages.select(
        text_column("html").alias("html"), text_column("main_text").alias("main_text")
    )
    labelled_sequences = map_batches(
        _sample_by_hash(pages, max_chains), _build_labelled_sequences, _SEQUENCE_SCHEMA
    )
    sample = labelled_sequences.orderBy("draw", "first").limit(max_chains).toArrow()
    features, transitions, labels = (
        sample[name].combine_chunks() for name in ("features", "joints", "labels")
    )
    known_features = features.flatten().flatten().unique()
    sequences = _build_sequence_batch(features, transitions, known_features)
    return Extractor(
        known_features,
        crf.fit(
            sequences,
            labels.flatten().to_numpy(),
            len(known_features),
            len(BlockTransition),
        ),
    )


def synthesize_labelled_pages(
    pages: DataFrame, count: int = 3000, max_sources: int = 300
) -> DataFrame:
    """Generate about ``count`` rows for ``train_extractor`` from an unlabelled crawl.

    Each row is a ``SyntheticPage`` built from the words of one of at most ``max_sources`` sampled
    pages. An empty crawl yields no rows.
    """
    sources = _sample_by_hash(
        pages.select(text_column("html").alias("html")), max_sources
    )
    synthesize = partial(_synthesize_pages, -(-count // max(sources.count(), 1)))
    return materialize_table(
        map_batches(sources, synthesize, "html string, main_text string"),
        "labelled-pages",
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample and repartition the ``max_rows`` distinct rows with the lowest hashes (``draw``).

    The cutoff is computed from the hashes alone, so only the sampled rows are shuffled.
    """
    hashed = df.withColumn("draw", F.xxhash64(*df.columns))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_rows)
    sampled = hashed.filter(
        F.col("draw") <= F.lit(lowest_hashes.agg(F.max("draw")).first()[0])
    )
    n_partitions = min(get_parallelism(df.sparkSession), max_rows)
    return materialize_table(sampled.dropDuplicates(["draw"]), "sample").repartition(
        n_partitions
    )


def _synthesize_pages(
    each: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for source in batch.to_pylist():
            blocks = parse_page(source["html"]).blocks
            words = [
                word[:_MAX_WORD_LENGTH]
                for block in blocks
                for word in block.text.split()
            ]
            pages = [SyntheticPage(words, source["draw"] + i) for i in range(each)]
            yield {
                "html": [page.html for page in pages],
                "main_text": [page.main_text for page in pages],
            }


def _build_labelled_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            outline, starts = PageOutline(page), range(
                0, len(page.blocks), MAX_SEQUENCE_BLOCKS
            )
            page_columns = {
                "features": _hash_block_features(outline),
                "joints": list(outline.joints()),
                "labels": _label_blocks(page.blocks, row["main_text"]),
            }
            yield {"draw": [row["draw"]] * len(starts), "first": list(starts)} | {
                name: [values[start : start + MAX_SEQUENCE_BLOCKS] for start in starts]
                for name, values in page_columns.items()
            }


def _hash_block_features(outline: PageOutline) -> list[list[int]]:
    return list(map(_hash_feature_names, outline.features()))


@lru_cache(maxsize=1 << 12)
def _hash_feature_names(names: tuple[str, ...]) -> list[int]:
    """Hash feature names, since storing the strings would make the sample several times larger."""
    return [zlib.crc32(name.encode()) >> 1 for name in names]


def _label_blocks(blocks: Sequence[Block], main_text: str) -> np.ndarray:
    """Label blocks by aligning them with the lines of ``main_text``.

    Alignment is needed because a menu may repeat a line, such as the headline.
    """
    lines = [" ".join(line.split()) for line in main_text.split("\n") if line.strip()]
    alignment = SequenceMatcher(None, [block.text for block in blocks], lines)
    labels = np.zeros(len(blocks), np.int64)
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def _build_sequence_batch(
    features: pa.Array, transitions: pa.Array, known_features: pa.Array
) -> crf.SequenceBatch:
    """Build a CRF batch, mapping features to ``known_features`` indices and dropping unseen ones."""
    block_features = features.flatten()
    feature_indices = pc.index_in(block_features.flatten(), known_features)
    return crf.SequenceBatch(
        pc.list_parent_indices(block_features)
        .filter(feature_indices.is_valid())
        .to_numpy(),
        feature_indices.drop_null().to_numpy().astype(np.int64),
        transitions.flatten().to_numpy(),
        sizes_to_offsets(transitions.value_lengths().to_numpy()),
    )
