import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, rows
from tillbook.llm.tasks import materialize_table, temporary_tables
from tillbook.sources import files

ITEM = generate_text(500, 40)
PASSAGE = generate_text(501, 60)
CLEAN_DOCS = [(i, generate_text(i, 150)) for i in range(10)]
DIRTY_DOCS = [
    (20, CLEAN_DOCS[0][1]),
    (21, replace_random_words(CLEAN_DOCS[1][1], 2, 0)),
    (22, f"{generate_text(22, 100)} {PASSAGE}"),
    (23, f"{PASSAGE}{generate_text(23, 100)}"),
    (24, f"{generate_text(24, 100)} {ITEM}"),
]


def write_tables(spark, data_dir, docs):
    docs_df = create_documents_df(spark, docs).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 3, "aa"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    stage_dfs = [
        write_tables(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCS)
    ]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(
            materialize_table(stage(spark, stage_dfs[-1], str(tmp_path)), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    tracked_ids = {*range(25), 900, 901, 902, 903}
    ids_by_stage = [
        {doc_id for (doc_id,) in rows(df.select("doc_id"))} & tracked_ids
        for df in stage_dfs
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{900, 901, 902, 903}, {20, 21}, set(), {24}, set()]
    docs_to_pack = set(rows(stage_dfs[4].select("doc_id", "text")))
    assert {*CLEAN_DOCS, DIRTY_DOCS[2], (23, generate_text(23, 100))} <= docs_to_pack
    assert stage_dfs[4].filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("docs", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, docs):
    write_tables(spark, tmp_path, docs)
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark):
        [scoped_file, *_] = materialize_table(spark.range(3), "test").inputFiles()
    [unscoped_file, *_] = materialize_table(spark.range(3), "test").inputFiles()
    assert [
        files.count_glob_matches(spark, file) for file in (scoped_file, unscoped_file)
    ] == [0, 1]
