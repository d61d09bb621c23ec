import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows
from tillbook.errors import ConfigurationError
from tillbook.llm.language import (
    ProfileConfig,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tillbook.llm.queries import read_corpus_table, document_languages

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "x"), ("12", "y"), ("z", None)]
    return train_language_model(
        create_df(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA)
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labelled_df = read_corpus_table(spark, medium_dir, "documents")
    held_out_df = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    correct = [
        pred == lang for pred, lang in rows(held_out_df.select("lang_pred", "lang"))
    ]
    assert (
        len(correct) == pytest.approx(labelled_df.count() / 4, rel=0.1)
        and np.mean(correct) >= 0.98
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(50, 500, 'aa')} {generate_text(51, 20_000, 'bb')}"
    assert (
        identify_languages(create_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_edge_case_rows_get_known_language_unless_text_has_no_letters(spark, model):
    predictions = rows(
        identify_languages(create_documents_df(spark, EDGE_CASE_DOCS), model)
    )
    assert model.languages == list(SYLLABLES) and len(predictions) == len(
        EDGE_CASE_DOCS
    )
    undetermined = [row for row in predictions if row[1] not in SYLLABLES]
    assert_same_rows(
        undetermined, [(doc_id, "und", 0.0) for doc_id in (900, 901, 902, 903, None)]
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_drops_texts_in_unknown_languages(spark, model):
    greek_text = "το γρήγορο καφέ σκυλί πηδά πάνω από τον φράχτη"
    docs_df = create_documents_df(
        spark, [(1, generate_text(60, 12, "cc")), (2, greek_text), (3, None)]
    )
    assert rows(filter_known_languages(docs_df, model)) == rows(
        docs_df.filter("doc_id = 1")
    )


def test_prototypes_do_not_depend_on_partitioning(spark, model):
    retrained_model = train_language_model(
        create_df(spark, EXAMPLES, LABELLED_SCHEMA).repartition(7)
    )
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = train_language_model(
        create_df(spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    )
    assert tied_model.nearest(pa.array(["same words"]))["lang_pred"] == ["a"]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert rows(identify_languages(create_documents_df(spark, []), empty_model)) == []
    docs_df = create_documents_df(spark, [(1, "word"), (2, "12")])
    assert_same_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert rows(filter_known_languages(docs_df, empty_model).select("doc_id")) == [(1,)]


def test_rejects_too_many_labels(spark):
    labelled_df = spark.range(1001).select(
        F.lit("a").alias("text"), F.expr("string(id) AS lang")
    )
    with pytest.raises(ConfigurationError):
        train_language_model(labelled_df)


def test_profile_is_weighted_sum_of_order_sensitive_ngram_vectors():
    config = ProfileConfig()
    normalized = "\0abab\0ba\0abab\0"

    def encode_ngram(ngram):
        return 1 - 2.0 * config.bind(np.array([list(map(ord, ngram))]))[0]

    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    expected = sum(
        math.ceil(math.sqrt(count)) * encode_ngram(ngram)
        for ngram, count in counts.items()
    )
    profile = config.bundle(
        *config.weighted_grams(pa.array(["other", "ABab, 12 ba abab"]))
    )[1]
    assert np.array_equal(profile, expected)
    assert abs(encode_ngram("abc") @ encode_ngram("cba")) < 0.1 * config.dimensions
