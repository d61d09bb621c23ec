"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all
but the last preserve the input columns. Every stage accepts an empty DataFrame, nulls in any
column, duplicate rows and extra columns; see the underlying operators for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language import filter_known_languages, train_language_model
from tillbook.llm.near_duplicates import deduplicate_by_cluster
from tillbook.llm.queries import read_corpus_table, pack_and_list_pieces
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.tasks import temporary_tables
from tillbook.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts in no known language.

    Null texts and texts without letters are dropped. Rows are never dropped just for a missing
    label, even if all labels are missing.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_by_cluster(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes seen in an earlier document and recompute ``n_chars``.

    Documents that end up empty are dropped.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return each piece's position and ids."""
    return pack_and_list_pieces(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage in the shared directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with temporary_tables(spark):
            df = materialize(stage(spark, df, sf_dir), name)
    return df
