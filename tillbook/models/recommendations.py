"""Product recommendations for each store, based on what similar stores sell.

Stores are clustered into a few peer groups by fitting a multinomial mixture model to the products
they sell. Products are ranked once per group, and each store is recommended its group's top
products that it has not sold. This avoids scoring the full store-by-product cross join.

Weights use fixed-point values, so the sums and the resulting recommendations do not depend on
Spark's aggregation order.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ranking_sort_keys
from tillbook.functions.dates import parse_day
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordering import add_row_numbers, top_rows_per_group
from tillbook.operators.sampling import DEFAULT_SEED, random_key
from tillbook.sources.workspace import materialize

_MEMBERSHIP_SCALE = 1_000
_LOG_FIXED_POINT_SCALE = 10_000

# Additive smoothing of each store's membership in every group, which stabilises small groups.
_MEMBERSHIP_SMOOTHING = 20

# Softmax sharpness: higher values concentrate a store's membership in its best-fitting groups.
_INVERSE_TEMPERATURE = 2


def recommend_products(
    sales: DataFrame,
    cutoff_date: datetime.date,
    top_n: int = 10,
    num_groups: int = 12,
    iterations: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend each store the ``top_n`` products that it did not sell before ``cutoff_date``.

    ``score`` approximates the number of stores in its peer group that sold the product.
    """
    keys = ["store_id", "product_id"]
    training_sales = sales.filter(parse_day(F.col("sale_date")) < cutoff_date).dropna(
        subset=keys
    )
    # Log-scale the counts so that a heavily duplicated row cannot dominate the other sales.
    weight = F.rint(10 * (1 + F.log2(F.count("*")))).alias("weight")
    assortments = materialize(training_sales.groupBy(*keys).agg(weight), "assortments")
    random_scores = F.array(
        *(
            random_key(seed + group, ["store_id"]) / 2.0**63
            for group in range(num_groups)
        )
    )
    memberships = _with_memberships(assortments, random_scores)
    for _ in range(iterations):
        memberships = _run_em_step(assortments, memberships, num_groups)

    seller_weights = _weighted_group_sums(num_groups, "1").alias("sellers")
    product_scores = (
        join_null_safe(assortments, memberships, ["store_id"])
        .groupBy("product_id")
        .agg(seller_weights)
        .select("product_id", F.posexplode("sellers").alias("peer_group", "score"))
    )
    ranking = add_row_numbers(
        product_scores, ranking_sort_keys("score", "product_id"), "rank", ["peer_group"]
    )
    best_group = F.array_position("member", F.array_max("member")).cast("int") - 1
    recommendations = top_unsold_products(
        assortments,
        memberships.select("store_id", best_group.alias("peer_group")),
        ranking,
        top_n,
    )
    score = F.col("score") / _MEMBERSHIP_SCALE
    return recommendations.select(
        "store_id", "position", "product_id", score.alias("score")
    )


def top_unsold_products(
    assortments: DataFrame, peer_groups: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return each store's ``top_n`` products by peer group rank, excluding those it has sold.

    For a store that sells nearly everything, these may rank very low. Unsold ranks form gaps that
    start at rank 1 or right after a sold rank, so only the first ``top_n`` gaps need searching.
    """
    keys = ["store_id", "peer_group", "rank"]
    rank = F.col("rank")
    ranked = join_null_safe(
        assortments.join(peer_groups, "store_id"), ranking, ["peer_group", "product_id"]
    )
    # Add a sentinel rank 0 for every store so that a gap starting at rank 1 needs no special case.
    sold_ranks = ranked.select(*keys).unionByName(
        peer_groups.withColumn("rank", F.lit(0))
    )
    sold_ranks = materialize(sold_ranks, "taken-ranks")
    gap_starts = sold_ranks.withColumn("rank", rank + 1).join(
        sold_ranks, keys, "left_anti"
    )
    first_gap_starts = top_rows_per_group(gap_starts, ["store_id"], [rank], top_n)
    candidates = first_gap_starts.withColumn(
        "rank", F.explode(F.sequence(rank, rank + (top_n - 1)))
    )
    unsold_ranks = (
        candidates.select(*keys).distinct().join(sold_ranks, keys, "left_anti")
    )
    unsold_products = unsold_ranks.join(ranking, ["peer_group", "rank"])
    return top_rows_per_group(unsold_products, ["store_id"], [rank], top_n)


def _sums_per_group(num_groups: int, sql_template: str) -> Column:
    """Sum ``sql_template`` per group into an array, substituting each index for ``{group}``."""
    return F.array(
        *(
            F.expr(f"sum({sql_template.format(group=group)})")
            for group in range(num_groups)
        )
    )


def _weighted_group_sums(num_groups: int, weight_expr: str) -> Column:
    """Sum ``weight_expr`` times the store's smoothed membership for each group."""
    return _sums_per_group(
        num_groups, f"(member[{{group}}] + {_MEMBERSHIP_SMOOTHING}) * {weight_expr}"
    )


def _run_em_step(
    assortments: DataFrame, memberships: DataFrame, num_groups: int
) -> DataFrame:
    """Run one expectation-maximisation step and return the updated store memberships."""
    group_totals = memberships.agg(
        _weighted_group_sums(num_groups, "store_weight")
    ).scalar()
    log_probs = F.zip_with(
        "parts",
        "wholes",
        lambda weight, total: F.rint(F.log(weight / total) * _LOG_FIXED_POINT_SCALE),
    )
    product_log_probs = (
        join_null_safe(assortments, memberships, ["store_id"])
        .groupBy("product_id")
        .agg(_weighted_group_sums(num_groups, "weight").alias("parts"))
        .select("*", group_totals.alias("wholes"))
        .select("product_id", log_probs.alias("points"))
    )
    log_likelihoods = _sums_per_group(num_groups, "points[{group}] * weight")
    return _with_memberships(
        join_null_safe(assortments, product_log_probs, ["product_id"]), log_likelihoods
    )


def _with_memberships(assortments: DataFrame, group_scores: Column) -> DataFrame:
    """Materialize each store's ``member`` array: a fixed-point softmax of its group scores.

    The scores are standardised first. Otherwise a high-volume store's own rows would lock it into
    one group from the first iteration.
    """

    def array_mean(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)

    variance = array_mean(F.transform("fits", lambda score: score * score))
    scale = _INVERSE_TEMPERATURE / F.when(variance > 0, F.sqrt(variance)).otherwise(1)
    normalizer = _MEMBERSHIP_SCALE / (array_mean("weights") * F.size("weights"))
    memberships = (
        assortments.groupBy("store_id")
        .agg(F.sum("weight").alias("store_weight"), group_scores.alias("fits"))
        .withColumn(
            "fits", F.transform("fits", lambda score: score - array_mean("fits"))
        )
        .withColumn("weights", F.transform("fits", lambda score: F.exp(score * scale)))
        .withColumn(
            "member", F.transform("weights", lambda weight: F.rint(weight * normalizer))
        )
    )
    return materialize(
        memberships.select("store_id", "store_weight", "member"), "peers"
    )
