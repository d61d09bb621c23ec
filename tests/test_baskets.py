"""Test basket counts and ranks against brute-force enumeration of all pairs and subsets."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.support import assert_same_rows, create_df, rows
from tillbook.operators.frequent_sets import find_frequent_itemsets


@pytest.fixture(scope="module")
def contents():
    """Return small baskets of common products and large baskets that also contain rare ones."""
    rng = random.Random(4)
    product_ids = [f"p{i}" for i in range(40)]
    small_baskets = [
        rng.sample(product_ids[:15], rng.randint(1, 4)) for _ in range(120)
    ]
    large_baskets = [
        rng.sample(product_ids[5:], size) for size in (7, 9, 12, 20, 25, 25, 30)
    ]
    return [*small_baskets, *large_baskets, ["lone"]]


def reference_pagerank(baskets, iterations):
    weights = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    degrees = Counter(a for a, _ in weights)
    weighted_degrees = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for (a, b), weight in weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / weighted_degrees[a]
    return [(product, degrees[product], score) for product, score in scores.items()]


# These thresholds classify zero, a few and about ninety baskets as large, respectively.
LARGE_BASKET_THRESHOLDS = [500, 5, 1]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(130)]
    items = [
        (str(n), product) for n, basket in enumerate(baskets) for product in basket
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in itertools.combinations(basket, size)
    )
    expected = [
        (",".join(itemset), len(itemset), n, n / 130)
        for itemset, n in support_counts.items()
        if n >= 130 / 20
    ]
    assert max(size for _, size, _, _ in expected) >= 5
    sales_df = create_df(spark, items * 2, "sale_id string, product_id string")
    assert_same_rows(find_frequent_itemsets(sales_df, one_in=20), expected)


def test_very_large_basket_counts_toward_support(spark):
    product_ids = [f"p{i:04d}" for i in range(3000)]
    paired_items = [
        (f"t{repeat}-{n // 2}", product)
        for repeat in range(4)
        for n, product in enumerate(product_ids)
    ]
    items = paired_items + [("giant", product) for product in product_ids]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, items, "sale_id string, product_id string")
    )
    expected = [
        (f"{a},{b}", 2, 5, 5 / 6001)
        for a, b in zip(product_ids[::2], product_ids[1::2])
    ]
    assert_same_rows(itemsets_df, expected)
