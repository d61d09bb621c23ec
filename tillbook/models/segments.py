"""Store segmentation by product category mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.functions.text import normalize_category
from tillbook.operators.catalog import product_categories
from tillbook.operators.joins import join_null_safe
from tillbook.operators.sampling import DEFAULT_SEED
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize

_STORES_PER_PARTITION = 10_000


def category_profiles(
    sales: DataFrame, products: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Return each store's categorised row count (``n_rows``) and a map of category ``shares``."""
    normalized_products = products.withColumn(
        "category", normalize_category(F.col("category"))
    )
    categories = product_categories(normalized_products).filter(
        F.col("category").isNotNull()
    )
    n_rows = F.col("n_rows")
    valid_sales = sales.filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    )
    store_product_counts = valid_sales.groupBy("store_id", "product_id").count()
    return (
        join_null_safe(store_product_counts, categories, ["product_id"], "inner")
        .groupBy("store_id", "category")
        .agg(F.sum("count").alias("count"))
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "shares"
            ),
        )
        .filter(n_rows >= min_rows)
        .withColumn(
            "shares", F.transform_values("shares", lambda _, count: count / n_rows)
        )
    )


def segment_stores(
    profiles: DataFrame,
    num_segments: int = 5,
    num_runs: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each store a ``segment`` using the lowest-cost k-means run on ``category_profiles``.

    Segments are numbered from 1 in order of their smallest store id.
    """
    categories = profiles.select(F.explode(F.map_keys("shares")).alias("category"))
    all_categories = categories.agg(F.sort_array(F.collect_set("category"))).scalar()
    features = F.transform(
        "categories", lambda name: null_to_zero(F.try_element_at("shares", name))
    )
    store_features = materialize(
        profiles.select("*", all_categories.alias("categories")).select(
            "store_id", "n_rows", features.alias("features")
        ),
        "store-profiles",
    ).withColumn("features", array_to_vector("features"))
    num_stores = store_features.count()
    if num_stores == 0:
        return store_features.select("store_id", "n_rows", F.lit(1).alias("segment"))

    # K-means samples initial centroids per partition, so partitioning must be deterministic.
    num_partitions = num_stores // _STORES_PER_PARTITION + 2
    training_data = store_features.repartition(
        num_partitions, "store_id"
    ).sortWithinPartitions("store_id")
    # One initialisation step per segment finds rare profiles even among many identical ones.
    make_estimator = partial(KMeans, k=num_segments, initSteps=num_segments, maxIter=50)
    estimators = (make_estimator(seed=seed + run) for run in range(num_runs))
    models = run_concurrently(
        store_features.sparkSession,
        [partial(estimator.fit, training_data) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))

    predictions = best_model.transform(store_features)
    segment_ids = predictions.groupBy("prediction").agg(
        F.min("store_id").alias("first_store")
    )
    segment_ids = segment_ids.withColumn(
        "segment", F.row_number().over(Window.orderBy("first_store"))
    )
    return predictions.join(F.broadcast(segment_ids), "prediction").select(
        "store_id", "n_rows", "segment"
    )
