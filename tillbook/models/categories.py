"""Predict product categories with a naive Bayes classifier over the words in product names.

The model is a table of word and category counts that is joined to the names, so a vocabulary
that grows with the catalogue never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ranking_sort_keys
from tillbook.functions.text import normalize_category, comparable_name, empty_to_null
from tillbook.models.holdout import is_held_out
from tillbook.operators.joins import join_null_safe
from tillbook.sources.workspace import materialize


def classify_products(products: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return the ``label`` and ``predicted`` category of each unlabelled or held-out product.

    Names with no words in the training vocabulary fall back to the most frequent category.
    """
    label = F.col("label")
    examples = materialize(_prepare_examples(products), "category-examples")
    is_training = label.isNotNull() & ~is_held_out("product_id")
    training_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)
    majority_class = (
        training_df.groupBy(label)
        .count()
        .orderBy(*ranking_sort_keys("count", "label"))
        .limit(1)
    )
    predictions = _predict_labels(
        training_df, inference_df.select("name_key", "words").distinct(), smoothing
    )
    return join_null_safe(inference_df, predictions, ["name_key"]).select(
        "product_id",
        "product_name",
        label,
        F.coalesce("predicted", majority_class.select("label").scalar()).alias(
            "predicted"
        ),
    )


def _prepare_examples(products: DataFrame) -> DataFrame:
    name = comparable_name(F.col("product_name"))
    words = F.array_distinct(
        F.regexp_extract_all(name, F.lit(r"\p{L}[\p{L}\p{M}]*+"), 0)
    )
    label = empty_to_null(normalize_category(F.col("category")))
    return (
        products.filter(
            F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
        )
        .select("product_id", "product_name", label.alias("label"))
        .distinct()
        .withColumns({"name_key": F.sha2(name, 256), "words": words})
    )


def _predict_labels(
    training_df: DataFrame, names: DataFrame, smoothing: float
) -> DataFrame:
    """Predict the most likely label for each name, among the labels that share a word with it."""
    word_label_groups = training_df.select(
        "label", F.explode("words").alias("word")
    ).groupBy("word", "label")
    word_scores = word_label_groups.agg(
        _to_fixed_point(F.log1p(F.count("*") / smoothing)).alias("points")
    )
    vocabulary_size = word_scores.agg(F.count_distinct("word")).scalar()
    label_stats = training_df.groupBy("label").agg(
        F.count("*").alias("examples"), F.sum(F.size("words")).alias("label_words")
    )
    unseen_word_log_prob = -F.log(F.col("label_words") / smoothing + vocabulary_size)
    score = F.col("points") + _to_fixed_point(
        F.log("examples") + F.col("length") * unseen_word_log_prob
    )
    candidates = (
        names.select(
            "name_key",
            F.size("words").alias("length"),
            F.explode("words").alias("word"),
        )
        .join(word_scores, "word")
        .groupBy("name_key", "length", "label")
        .agg(F.sum("points").alias("points"))
    )
    return (
        join_null_safe(candidates, label_stats, ["label"])
        .select("name_key", "label", (-score).alias("cost"))
        .groupBy("name_key")
        .agg(F.min_by("label", F.struct("cost", "label")).alias("predicted"))
    )


def _to_fixed_point(log_odds: Column) -> Column:
    """Convert to fixed point so that sums are order-independent and near ties are deterministic."""
    return F.rint(log_odds * 1_000_000)
