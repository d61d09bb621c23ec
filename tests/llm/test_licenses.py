import re
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from tests.support import assert_same_rows, rows
from tillbook.llm.license_terms import MalformedExpression, evaluate, to_postfix
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import license_notices

BASE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def scan_licenses_brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (i, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    offsets = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def test_notice_offsets_match_brute_force(spark, tmp_path):
    rng = Random(0)
    words = [
        "CC",
        "cc by",
        "by",
        "acc",
        "GENERAL public",
        "License",
        "all\nrights",
        "reserved",
    ]
    words += ["é", "lesser", "nc", "SPDX-License-Identifier:", "(", "or"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", " ", "-", "_\0", ""]) for _ in range(n)
        )
        for n in range(200)
    ]
    docs = [*enumerate([*texts, f"{generate_text(1, 60_000)} cc by"]), *EDGE_CASE_DOCS]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_notices(spark, str(tmp_path))
    expected = [
        (doc_id, *scan_licenses_brute_force(text or "")) for doc_id, text in docs
    ]
    assert_same_rows(result_df.drop("labels", "score"), expected)
    for base_labels, labels, score in rows(
        result_df.select("base_labels", "labels", "score")
    ):
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_most_restrictive_license_determines_score(spark):
    # Synthetic license notices.
    cases = [
        ("Nothing is said here.", "", 0.5),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.1),
        ("GNU Lesser General Public License", "gpl,lgpl", 0.6),
        ("é // SPDX-License-Identifier: MIT OR GPL-2.0+\nand more", "gpl,mit", 0.9),
        ("SPDX-License-Identifier: (MIT AND", "unknown", 0.2),
        ("MIT License. Tous droits réservés.", "mit,reserved", 0.0),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(text for text, *_ in cases))
    )
    expected = [
        (doc_id, labels, score) for doc_id, (_, labels, score) in enumerate(cases)
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "array_join(labels, ',')", "score"), expected
    )


def test_empty_input_returns_no_findings(spark):
    assert rows(scan_licenses(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("expression", "freedom"),
    [
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", 0.9),
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", 0.1),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", 0.6),
        ("GPL-2.0 WITH Font-exception-2.0 */", 0.4),
        ("(" * 5000 + "0BSD" + ")" * 5000, 0.9),
    ],
    ids=range(5),
)
def test_follows_spdx_operator_precedence(expression, freedom):
    assert evaluate(to_postfix(expression)).freedom == freedom


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "(MIT", "MIT AND )", "(A OR B) WITH C"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(to_postfix(expression))
