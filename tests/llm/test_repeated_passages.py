from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from tests.support import assert_same_rows, rows
from tillbook.llm.repeated_passages import (
    PassageSearchConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tillbook.llm.suffix_sort import multikey_quicksort


def find_passages_brute_force(docs, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_window = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(content) - window_size + 1):
            min_doc_id_by_window.setdefault(
                content[offset : offset + window_size], doc_id
            )
    for doc_id, content in encoded_docs:
        duplicate_mask = np.zeros(len(content), bool)
        for offset in range(len(content) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[content[offset : offset + window_size]]
                < doc_id
            ):
                duplicate_mask[offset : offset + window_size] = True
        n_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        yield doc_id, len(content), n_spans, np.frombuffer(content, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def generate_overlapping_texts():
    """Generate documents that share substrings, some periodic, with lengths around the window size."""
    rng = Random(0)
    sources = [
        generate_text(1, 60),
        generate_text(2, 60, "cc"),
        "ab" * 100,
        "\0" * 150,
        "abcdefg" * 30,
    ]

    def sample_substring():
        source = rng.choice([*sources, generate_text(rng.random(), 40)])
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(20, 90)]

    boilerplate = generate_text(3, 20)
    texts = [
        "".join(sample_substring() for _ in range(4)) + boilerplate * (n % 3 == 0)
        for n in range(200)
    ]
    return [*zip(rng.sample(range(-100, 800), len(texts)), texts), *EDGE_CASE_DOCS]


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(bucket_suffixes=40, passes=3),
        PassageSearchConfig(23, 300, 1),
    ],
    ids=["one bucket", "splitters inside common passages", "short window"],
)
def test_repeated_passages_match_brute_force(spark, search):
    docs = generate_overlapping_texts()
    passages_df = find_repeated_passages(create_documents_df(spark, docs), search)
    actual_df = passages_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert_same_rows(actual_df, find_passages_brute_force(docs, search.window))


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(1, 30)
    docs = [
        (1, f"ä{passage}é"),
        (2, f"xĤ{passage}èy"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, docs)
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [docs[0], (2, "xĤèy"), *docs[3:]]
    )


def test_empty_input_returns_no_passages(spark):
    assert rows(find_repeated_passages(create_documents_df(spark, []))) == []


@given(
    st.lists(st.lists(st.sampled_from([0, 255]), min_size=11, max_size=11), max_size=40)
)
@settings(deadline=None, derandomize=True)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = multikey_quicksort(
        np.array(strings, np.uint8).reshape(-1, 11), [len(strings)]
    )
    assert [strings[i] for i in order] == sorted(strings)
