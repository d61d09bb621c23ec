"""Apriori-style frequent itemset mining, extending frequent pairs one product at a time.

An itemset is stored as a prefix ``ids``, in ascending order of support, plus a final
``product_id``. Baskets are only checked against candidates, so no basket is expanded into its
subsets or collected in one task. MLlib's FP-growth is avoided because its tree is as deep as the
largest basket, and a single basket of a few thousand products can crash it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import basket_items, bought_together
from tillbook.operators.joins import union_all
from tillbook.sources.workspace import materialize

_ITEMSET_KEYS = ["ids", "product_id"]


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, one_in: int = 2_000
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support of at least ``1 / one_in``."""
    items = basket_items(sales)
    num_baskets = items.select("sale_id").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets / one_in))

    pairs = materialize(
        _order_items_by_support(bought_together(items, min_count)), "frequent-sets"
    )
    singletons = items.select("sale_id", F.array("product_id").alias("ids"))
    itemsets = [pairs]
    matches = _find_supporting_baskets(singletons, pairs, items)
    while not (
        candidates := materialize(_candidates(itemsets[-1], pairs), "candidates")
    ).isEmpty():
        prefix_baskets = matches.select("sale_id", _full_itemset())
        matches = materialize(
            _find_supporting_baskets(prefix_baskets, candidates, items), "held-sets"
        )
        counts = matches.groupBy(*_ITEMSET_KEYS).agg(F.count("*").alias("baskets"))
        itemsets.append(
            materialize(counts.filter(F.col("baskets") >= min_count), "frequent-sets")
        )

    return union_all(itemsets).select(
        F.array_join(F.sort_array(_full_itemset()), ",").alias("product_ids"),
        F.size(_full_itemset()).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(num_baskets)).alias("support"),
    )


def _full_itemset() -> Column:
    return F.array_append("ids", F.col("product_id")).alias("ids")


def _order_items_by_support(pairs: DataFrame) -> DataFrame:
    """Order the products in each pair by ascending support.

    A best seller pairs with almost every product, so it goes last to avoid being extended.
    """
    pair_items = [
        F.struct(
            F.col(f"baskets_{side}").alias("baskets"),
            F.col(f"product_{side}").alias("id"),
        )
        for side in "ab"
    ]
    return pairs.select(
        F.array(F.least(*pair_items)["id"]).alias("ids"),
        F.greatest(*pair_items)["id"].alias("product_id"),
        F.col("together").alias("baskets"),
    )


def _candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by every product that is frequent with both its prefix and last item."""
    extensions = pairs.selectExpr("ids[0] AS last", "product_id")
    return (
        itemsets.selectExpr("ids", "product_id AS last")
        .join(extensions, "last")
        .join(itemsets, _ITEMSET_KEYS, "left_semi")
        .selectExpr("array_append(ids, last) AS ids", "product_id")
    )


def _find_supporting_baskets(
    prefix_baskets: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the baskets that contain both a candidate's prefix ``ids`` and its ``product_id``."""
    return prefix_baskets.join(candidates, "ids").join(
        items, ["sale_id", "product_id"], "left_semi"
    )
