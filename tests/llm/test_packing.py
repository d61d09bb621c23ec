from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from tests.support import assert_same_rows, rows
from tillbook.llm.packing import pack_documents
from tillbook.llm.packing_plan import (
    enumerate_combinations,
    fit_combinations,
    nonnegative_least_squares,
    plan_sequences,
)
from tillbook.llm.queries import (
    END_ID,
    PACKING_VOCABULARY,
    packed_pieces,
    pack_and_list_pieces,
)
from tillbook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary


def test_sequences_contain_each_token_once_followed_by_padding(spark, plain_ids):
    docs = [*((i, generate_text(i, i)) for i in range(150)), *EDGE_CASE_DOCS]
    vocabulary = Vocabulary.load(spark, PACKING_VOCABULARY, END_ID)
    sequences = (
        pack_documents(create_documents_df(spark, docs), vocabulary, 256, 4)
        .sequences(7)
        .collect()
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    actual = []
    for row in sequences:
        token_ids, end = tuple(np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()), 0
        for offset, length, doc_id, start in row.pieces:
            assert offset == end
            end += length
            actual.append((doc_id, start, token_ids[offset:end]))
        assert len(token_ids) == 256 and set(token_ids[end:]) <= {7}
    encoded = zip(docs, plain_ids(PACKING_VOCABULARY, [text for _, text in docs]))
    expected = [
        (doc_id, start, tuple(token_ids[start : start + 256]))
        for (doc_id, _), token_ids in encoded
        for start in range(0, len(token_ids), 256)
    ]
    assert_same_rows(actual, expected)


def test_packing_has_low_padding_overhead(spark, medium_dir):
    totals_df = packed_pieces(spark, medium_dir).groupBy("sequence_id").sum("length")
    token_counts = [total for _, total in rows(totals_df)]
    assert max(token_counts) <= 4096 and np.mean(token_counts) >= 0.98 * 4096


def test_empty_input_returns_no_pieces(spark):
    assert rows(pack_and_list_pieces(create_documents_df(spark, []))) == []


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    lengths, counts = enumerate_combinations(24)
    assert ((lengths * counts).sum(axis=1) == 24).all()
    target = np.random.default_rng(0).integers(0, 1000, 25).astype(float)
    solution = nonnegative_least_squares(lengths, counts.astype(float), target)
    matrix = np.array([np.bincount(*column, 25) for column in zip(lengths, counts)])
    gradient = matrix @ (target - solution @ matrix)
    assert (
        solution.min() >= 0
        and gradient.max() < 0.1
        and abs(gradient[solution > 0]).max() < 1e-6
    )


def test_exact_fit_leaves_no_remainder_for_greedy_packing():
    histogram = np.bincount([8, 7, 5], minlength=21) * 1000
    patterns, remainder = fit_combinations(histogram)
    assert sum(pattern.repeats for pattern in patterns) == 1000 and not remainder.any()


@pytest.mark.parametrize("most", [2, 50, 10**10])
@pytest.mark.parametrize("longest", [3, 20, 64])
def test_packing_plan_covers_histogram_exactly(most, longest):
    histogram = np.zeros(65, np.int64)
    histogram[1 : longest + 1] = np.random.default_rng(longest).integers(
        0, most, longest
    )
    planned_counts = Counter()
    for pieces, repeats in plan_sequences(histogram):
        assert repeats > 0 and 0 < sum(pieces.elements()) <= 64
        planned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert [planned_counts[length] for length in range(65)] == histogram.tolist()
