"""Quality filters that reject repetitive texts, using a word-level suffix array.

Suffixes that share a prefix are adjacent in the array and form an LCP interval. The innermost
interval around a suffix gives the longest repeat that starts there, and that repeat is maximal
unless the one starting a word earlier contains it. This finds repeats of every length at once.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    merge_spans,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from tillbook.llm.suffix_sort import longest_match_lengths
from tillbook.llm.tasks import Columns, make_text_udf, text_column

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds, all in words except the percentage and the fraction.

    The base rules require at least ``min_words``, with at most ``max_window_percent`` of the words
    in repeats of ``window_words`` or more. In addition, repeats of ``min_repeat`` or more may cover
    at most ``max_covered_fraction`` of the word characters, and none may exceed ``max_repeat``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_covered_fraction: float = 0.25
    max_repeat: int = 200


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, full-text repetition metrics and the ``kept`` flag for each row.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts,
    including the first and overlapping ones; ``repeats`` holds their merged spans as word offsets.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.

    Null and empty texts have zero metrics and fail the minimum length. Rows are evaluated
    independently, so ids may be null or duplicated. Other columns are ignored.
    """
    metrics = _repetition_metrics_column(docs.sparkSession, rules).alias("measures")
    return docs.select("doc_id", metrics).select("doc_id", "measures.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, unchanged."""
    return docs.filter(_repetition_metrics_column(docs.sparkSession, rules)["kept"])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array of a sequence whose last symbol is unique.

    Prefix doubling sorts only the suffixes that are still tied. The ranks from each round then give
    the common prefix lengths of adjacent suffixes, one bit at a time.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    keys = symbols
    rank_history = []
    ranks = np.zeros(len(symbols), np.int32)
    while len(tied):
        key_order = keys.argsort()
        order[tied] = order[tied[key_order]]
        run_offsets = find_run_offsets(keys[key_order])
        run_sizes = np.diff(run_offsets)
        ranks = ranks.copy()
        ranks[order[tied]] = np.repeat(tied[run_offsets[:-1]], run_sizes)
        tied = tied[np.repeat(run_sizes > 1, run_sizes)]
        starts = order[tied]
        keys = (
            ranks[starts].astype(np.int64) << 32
            | ranks[starts + (1 << len(rank_history))]
        )
        rank_history.append(ranks)

    lcp = np.zeros(len(symbols), np.int64)
    for bit, ranks in reversed(list(enumerate(rank_history[:-1]))):
        ranks_match = ranks[order[:-1] + lcp[1:]] == ranks[order[1:] + lcp[1:]]
        lcp[1:] += ranks_match * (1 << bit)
    return order, lcp


def _repetition_metrics_column(spark: SparkSession, rules: RepetitionRules) -> Column:
    return make_text_udf(
        spark, partial(_compute_repetition_metrics, rules), _METRICS_SCHEMA
    )(text_column())


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> Columns:
    symbols, lengths, offsets = _encode_words(texts)
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty_like(order)
    repeat_lengths[order] = longest_match_lengths(lcp)

    n_words = np.diff(offsets) - 1
    word_chars = segment_sums(lengths, offsets)
    starts, ends = _merge_repeat_spans(repeat_lengths, rules.window_words)
    n_repeat_words = segment_sums(ends - starts, starts.searchsorted(offsets))
    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_window_percent * n_words

    starts, ends = _merge_repeat_spans(repeat_lengths, rules.min_repeat)
    span_offsets = starts.searchsorted(offsets)
    char_offsets = sizes_to_offsets(lengths)
    covered_chars = segment_sums(
        char_offsets[ends] - char_offsets[starts], span_offsets
    )
    covered_fraction = covered_chars / np.maximum(word_chars, 1)
    longest_repeat = np.maximum.reduceat(repeat_lengths, offsets[:-1])
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat
    )

    doc_starts = offsets[segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    content, byte_offsets = get_bytes_and_offsets(texts)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.flatnonzero(_IS_SYMBOL.take(content)).searchsorted(byte_offsets)
        ),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeats": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a symbol and length for each word and end-of-text sentinel, plus per-text offsets.

    No two texts share a symbol, so one suffix array serves the whole batch.
    """
    tokens = pc.ascii_split_whitespace(texts)
    token_lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    is_word = token_lengths > 0
    word_counts = segment_sums(is_word, tokens.offsets.to_numpy())
    offsets = sizes_to_offsets(word_counts + 1)
    positions = concat_ranges(offsets[:-1], word_counts)
    symbols = segment_ids(offsets) << 32
    lengths = np.zeros(offsets[-1], np.int64)
    symbols[positions] += (
        tokens.flatten().dictionary_encode().indices.to_numpy()[is_word] + 1
    )
    lengths[positions] = token_lengths[is_word]
    return symbols, lengths, offsets


def _merge_repeat_spans(
    repeat_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the spans of all maximal repeats of at least ``min_length`` words."""
    is_maximal = repeat_lengths >= min_length
    is_maximal[1:] &= repeat_lengths[1:] >= repeat_lengths[:-1]
    starts = np.flatnonzero(is_maximal)
    return merge_spans(starts, starts + repeat_lengths[starts])


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
