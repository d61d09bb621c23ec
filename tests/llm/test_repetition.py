import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from tests.support import assert_same_rows, rows
from tillbook.llm.repetition import drop_repetitive, measure_repetition, suffix_array


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {i + offset for i in starts for offset in range(ngram_size)}


def measure_repetition_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_chars = sum(map(len, words))
    n_repeated_words = len(find_repeated_positions(words, 8))
    return (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
        sum(len(words[i]) for i in find_repeated_positions(words, 5)) / max(n_chars, 1),
    )


def test_repetition_metrics_match_brute_force(spark):
    rng, fragments = Random(0), [
        "a ",
        "é#\n",
        "b\t",
        "<c> ",
        "\n",
        " \r\n",
        "\x1c ",
        "d",
    ]
    texts = ["".join(rng.choices(fragments[: 2 + n % 7], k=3 * n)) for n in range(150)]
    docs = [*enumerate([*texts, "same " * 30_000]), *EDGE_CASE_DOCS]
    metrics_df = measure_repetition(create_documents_df(spark, docs)).drop(
        "kept", "longest_repeat", "repeats"
    )
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *measure_repetition_brute_force(text or ""))
            for doc_id, text in docs
        ],
    )


def test_maximal_repeats_are_merged_into_spans(spark):
    metrics_df = measure_repetition(
        create_documents_df(spark, [(1, "a b c d e f x a b c d e f y b c d e f")])
    )
    spans = [tuple(span) for span in metrics_df.first().repeats]
    assert (metrics_df.first().longest_repeat, spans) == (
        6,
        [(0, 6), (7, 13), (14, 19)],
    )


def test_drops_documents_with_short_or_long_repeats_that_pass_base_rules(spark):
    short_repeats = " ".join(
        f"{generate_text(n, 9)} {n} we all sing this same line {-n}" for n in range(20)
    )
    long_repeat = " ".join(
        [generate_text(1, 250), generate_text(2, 3000), generate_text(1, 250)]
    )
    docs_df = create_documents_df(
        spark, enumerate([generate_text(3, 300), short_repeats, long_repeat])
    )
    assert measure_repetition(docs_df).filter("base_failed").isEmpty()
    assert rows(drop_repetitive(docs_df)) == rows(docs_df.filter("doc_id = 0"))


def test_empty_input_returns_no_metrics(spark):
    assert rows(measure_repetition(create_documents_df(spark, []))) == []


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None, derandomize=True)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in order] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
