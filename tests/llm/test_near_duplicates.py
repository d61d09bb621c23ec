from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, rows
from tillbook.errors import ConfigurationError
from tillbook.llm import near_duplicates
from tillbook.llm.minhash import Banding, pairwise_jaccard
from tillbook.llm.near_duplicates import (
    JaccardJoinConfig,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from tillbook.llm.words import build_shingles


def gram_set(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def jaccard_similarity(left, right):
    return len(left & right) / max(len(left | right), 1)


def cluster_brute_force(docs):
    texts = [text or "" for _, text in docs]
    shingle_sets, degrees, labels = (
        list(map(gram_set, texts)),
        [0] * len(docs),
        list(range(len(docs))),
    )
    for a, b in combinations(range(len(docs)), 2):
        if (
            texts[a] == texts[b]
            or jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    cluster_ids = {}
    for label, (doc_id, _) in zip(labels, docs):
        if doc_id is not None:
            cluster_ids[label] = min(doc_id, cluster_ids.get(label, doc_id))
    return [
        (doc[0], cluster_ids.get(label), degree)
        for doc, label, degree in zip(docs, labels, degrees)
    ]


def families():
    """Generate near-duplicates of two texts, a chain of successive edits, and unrelated documents."""
    texts = [
        replace_random_words(generate_text(seed % 2, 150), seed % 7, seed)
        for seed in range(90)
    ]
    texts += [generate_text(seed, 80) for seed in range(10, 30)]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 1, 200 + step))
    return [*enumerate([*texts, texts[0].upper().replace(" ", ",\n")]), *EDGE_CASE_DOCS]


@pytest.mark.parametrize("block_texts", [1024, 6])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    docs = families()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, docs), JaccardJoinConfig(block_texts=block_texts)
    )
    assert_same_rows(clusters_df, cluster_brute_force(docs))


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    texts = map(" ".join, (words_a, words_a[:84], words_b, words_b[:83]))
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(clusters_df, [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)])


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_link_blocks", None)
    docs = [
        (seed, replace_random_words(generate_text(1, 200), 1, seed))
        for seed in range(3000)
    ]
    config = JaccardJoinConfig(block_texts=1, max_hashes=16)
    clusters_df = cluster_near_duplicates(create_documents_df(spark, docs), config)
    assert_same_rows(clusters_df, [(doc_id, 0, 2999) for doc_id, _ in docs])


def test_deduplication_keeps_min_id_per_cluster_and_preserves_columns(spark):
    docs = [
        (3, generate_text(1, 99)),
        (1, replace_random_words(generate_text(1, 99), 1, 0)),
        (None, generate_text(1, 99)),
        *EDGE_CASE_DOCS,
    ]
    docs_df = create_documents_df(spark, docs)
    deduplicated_df = deduplicate_by_cluster(docs_df)
    duplicates = {
        docs[0],
        docs[2],
        (901, ""),
        (None, None),
        (2**63 - 1, dict(docs)[2**63 - 1]),
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(docs) - duplicates)


def test_empty_input_returns_no_clusters(spark):
    assert rows(cluster_near_duplicates(create_documents_df(spark, []))) == []


def test_lsh_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.95, 64)
    assert (
        banding.recall(0.8)
        >= 0.95
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    texts = [generate_text(seed, 104) for seed in range(2000)]
    full_keys = banding.keys(build_shingles(pa.array(texts), 5))
    truncated_keys = banding.keys(
        build_shingles(pa.array([" ".join(text.split()[:84]) for text in texts]), 5)
    )
    assert (full_keys == truncated_keys).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ConfigurationError):
        Banding.for_recall(0.1, 0.9999, 4)


def test_pairwise_jaccard_is_exact():
    texts = [
        replace_random_words(generate_text(seed % 2, 60), seed % 5, seed)
        for seed in range(40)
    ]
    texts += ["", "a b", "A, b"]
    shingles = build_shingles(pa.array(texts), 5)
    shingle_sets = list(map(gram_set, texts))
    assert np.array_equal(
        pairwise_jaccard(shingles, shingles),
        [[jaccard_similarity(a, b) for b in shingle_sets] for a in shingle_sets],
    )
