"""Predefined queries over a directory of ``documents``, ``pages`` and ``benchmark`` tables.

Each query applies one operator, with its default settings, to a whole table. Large outputs such as
token ids and deduplicated text are summarized by their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.main_text import (
    extract_main_text,
    synthesize_labelled_pages,
    train_extractor,
)
from tillbook.llm.near_duplicates import cluster_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.repeated_passages import find_repeated_passages
from tillbook.llm.repetition import measure_repetition
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tillbook.sources.workspace import create_temp_dir

END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
FILE_VOCABULARY = "byte_bpe_50k.json"

# Phrases whose word positions are included in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out the rest for testing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads, notices and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(synthesize_labelled_pages(pages)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a 4,096-token training sequence."""
    return pack_and_list_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece with its position, token ``ids`` and their checksum."""
    packing = pack_documents(
        docs, Vocabulary.load(docs.sparkSession, PACKING_VOCABULARY, END_ID)
    )
    pieces = packing.pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pieces.join(packing.places, "piece_id").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families, permissiveness score and base phrase positions."""
    scans = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scans.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(read_corpus_table(spark, data_dir, "documents")).drop(
        "repeats"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_similarity = F.array_max("leaks.similarity")
    closest_index = F.array_position("leaks.similarity", max_similarity).cast("int") - 1
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (_array_size("leaks") > 0).alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        F.get("leaks.item_id", closest_index).alias("closest_item"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    token_dir = output_dir or create_temp_dir(spark, "token-files")
    vocabulary = Vocabulary.load(spark, FILE_VOCABULARY, END_ID)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, token_dir
    )
    return read_token_files(spark, token_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a digest of its remaining bytes."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")
