from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows
from tillbook.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tillbook.llm.simhash import HammingIndex, window_fingerprints

ITEMS = [(i, generate_text(5000 + i, 8 + 3 * i)) for i in range(40)]


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def leaks(spark, docs, items, config=LeakSearchConfig()):
    leaks_df = find_leaks(
        create_documents_df(spark, docs), create_benchmark_df(spark, items), config
    )
    return rows(leaks_df.selectExpr("doc_id", "inline(leaks)"))


def build_weighted_bag(bigrams):
    bag = Counter()
    for bigram in bigrams:
        bag[bigram] += min(len("".join(bigram)), 32)
    return bag


def find_leaks_brute_force(docs, items, min_similarity=0.6):
    for item_id, item in items:
        window_size = len(item.split()) - 1
        item_bag = build_weighted_bag(pairwise(item.split()))
        for doc_id, text in docs:
            bigrams = list(pairwise(text.split()))
            best_match = (0, 0.0)
            for start in range(1 - window_size, len(bigrams)):
                window_bag = build_weighted_bag(
                    bigrams[max(start, 0) : start + window_size]
                )
                intersection = (window_bag & item_bag).total()
                similarity = intersection / (
                    window_bag.total() + item_bag.total() - intersection
                )
                if similarity > best_match[1]:
                    best_match = (max(start, 0), similarity)
            if best_match[1] >= min_similarity:
                yield (doc_id, item_id, *best_match)


@pytest.mark.parametrize("part_items", [10_000, 15])
def test_finds_all_verbatim_items_at_any_offset(spark, part_items):
    docs = [
        (i, f"{generate_text(i, i**3)} {text.upper()}! {generate_text(-i, i % 3 * 20)}")
        for i, text in ITEMS
    ]
    items = [*ITEMS, ITEMS[0], (77, None), (None, ""), (78, "?!")]
    matches = leaks(
        spark, docs + EDGE_CASE_DOCS, items, LeakSearchConfig(part_items=part_items)
    )
    assert_same_rows(matches, [(i, i, i**3, 1.0) for i, _ in ITEMS])


def test_matches_lightly_edited_items_but_not_reordered_words(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 50)} {replace_random_words(text, 1, n)} {generate_text(-n, 50)}",
        )
        for n, text in ITEMS[5:]
    ]
    docs += [(-n, " ".join(sorted(text.split()))) for n, text in ITEMS[5:]]
    matches = leaks(spark, docs, ITEMS)
    assert all(
        doc_id == item_id and 0.6 <= similarity < 1
        for doc_id, item_id, _, similarity in matches
    )
    assert len(matches) >= 0.95 * len(ITEMS[5:])


def test_uses_exact_similarity_for_edited_items_near_threshold(spark):
    # Synthetic edits: one word in eight is substituted, deleted or followed by an insertion.
    rng = np.random.default_rng(0)
    items = ITEMS[4:24:5]
    docs = []
    for i in range(160):
        words = items[i % 4][1].split()
        for idx in rng.choice(len(words), len(words) // 8, replace=False):
            words[idx] = rng.choice(["other", "", f"{words[idx]} added"])
        prefix = generate_text(i, i % 3 * 10)
        suffix = generate_text(-i, i % 5 * 5)
        docs.append((i, " ".join([prefix, *words, suffix])))
    expected = list(find_leaks_brute_force(docs, items))
    assert sum(similarity < 0.7 for *_, similarity in expected) >= 40
    assert_same_rows(leaks(spark, docs, items), expected)


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 1.0])
def test_repeated_bigram_matches_are_capped_at_count_in_item(spark, min_similarity):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["a", "bb", "c" * 20], 2 + n % 23)) for n in range(70)]
    docs = list(enumerate(texts[20:]))
    items = list(enumerate(texts[:20]))
    matches = leaks(spark, docs, items, LeakSearchConfig(min_similarity=min_similarity))
    assert_same_rows(matches, list(find_leaks_brute_force(docs, items, min_similarity)))


def test_finds_all_items_when_document_repeats_their_shared_template(spark):
    template = generate_text(7, 30)
    items = [(item_id, f"{template} q{item_id}") for item_id in range(100, 300)]
    expected = list(find_leaks_brute_force([(1, f"{template} " * 3)], items))
    assert len(expected) == len(items)
    assert_same_rows(leaks(spark, [(1, f"{template} " * 100)], items), expected)


@pytest.mark.parametrize(
    "before, after, least_pairs", [(50, 50, 30), (0, 50, 24), (50, 0, 24)]
)
def test_partial_match_requires_75_percent_of_item_or_60_percent_at_document_boundary(
    spark, before, after, least_pairs
):
    # Equal-length words give each of the item's 40 bigrams the same weight.
    words = [f"w{i:02}" for i in range(41)]
    docs = [
        (
            num_pairs,
            " ".join(
                ["pad"] * before
                + words[start : start + num_pairs + 1]
                + ["pad"] * after
            ),
        )
        for num_pairs in (least_pairs - 1, least_pairs)
        for start in range(10)
    ]
    matches = leaks(spark, docs, [(1, " ".join(words))])
    assert [(num_pairs, similarity) for num_pairs, *_, similarity in matches] == [
        (least_pairs, 0.6)
    ] * 10


def test_reports_first_occurrence_of_repeated_item(spark):
    text = ITEMS[9][1]
    assert leaks(spark, [(1, f"a b {text} c {text}")], ITEMS) == [(1, 9, 2, 1.0)]


def test_preserves_uncontaminated_rows(spark):
    docs_df = create_documents_df(spark, [(1, ITEMS[3][1]), *EDGE_CASE_DOCS])
    assert_same_rows(
        drop_contaminated(docs_df, create_benchmark_df(spark, ITEMS)),
        create_documents_df(spark, EDGE_CASE_DOCS),
    )


def test_empty_input_returns_no_leaks(spark):
    assert leaks(spark, [], ITEMS) == leaks(spark, EDGE_CASE_DOCS, []) == []


@pytest.mark.parametrize("sizes", [(1, 7, 50), (1500, 6000)])
def test_sliding_window_fingerprints_match_brute_force(sizes):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 4200, np.uint64)
    weights = rng.integers(1, 33, 4200)
    votes = (2.0 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) - 1) * weights[
        :, None
    ]
    for size, fingerprints in window_fingerprints(hashes, weights, sizes).items():
        bits = [
            votes[i : i + size].sum(axis=0) > 0 for i in range(len(hashes) - size + 1)
        ]
        assert fingerprints.tobytes() == np.packbits(np.array(bits, bool)).tobytes()


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = rng.random((5000, 64)) < (radius + 0.5) / 64
    queries = rng.choice(fingerprints, 5000) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )
