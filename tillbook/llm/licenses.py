"""Detect license notices and SPDX tags in text with a single Aho-Corasick pass."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_terms import (
    PERMISSIVENESS,
    UNKNOWN,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from tillbook.llm.tasks import Columns, make_text_udf, text_column

# Common notice phrases for each license family, in lowercase and without punctuation.
NOTICES = {
    "agpl": ["affero general public license", "gnu agpl", "agplv3"],
    "apache": ["apache license", "apache licence", "apache org licenses"],
    "bsd": [
        "bsd license",
        "bsd licence",
        "redistribution and use in source and binary forms",
    ],
    "cc-by": [
        "cc by",
        "creative commons attribution",
        "creativecommons org licenses by",
    ],
    "cc-by-nc": ["cc by nc", "attribution noncommercial", "org licenses by nc"],
    "cc-by-nd": ["cc by nd", "attribution noderivatives", "org licenses by nd"],
    "cc-by-sa": ["cc by sa", "attribution sharealike", "org licenses by sa"],
    "gfdl": ["gnu free documentation license"],
    "gpl": [
        "general public license",
        "general public licence",
        "gnu gpl",
        "gplv2",
        "gplv3",
    ],
    "isc": ["isc license", "isc licence"],
    "lgpl": ["lesser general public license", "gnu lgpl", "lgplv3"],
    "mit": [
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ],
    "mpl": ["mozilla public license"],
    "public-domain": [
        "cc0",
        "public domain dedication",
        "released into the public domain",
    ],
    "reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
        "tous droits réservés",
    ],
}

# The normalized tag that precedes an SPDX license expression.
SPDX_TAG = "spdx license identifier"

# Texts are scanned as UTF-8 bytes, decoded as Latin-1 so that each byte is one character.
_WORD = re.compile("[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_AFTER_TAG = re.compile(r"[ \t]*:?")

_SCAN_SCHEMA = """
    n_words long,
    findings array<struct<word: long, phrase: string, label: string, freedom: double>>
"""


def scan_licenses(
    docs: DataFrame,
    freedom: Mapping[str, float] = PERMISSIVENESS,
    default_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``findings``, ``labels`` and ``score`` for each row.

    A word is a run of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive
    for ASCII only. Each finding holds the index of its first ``word``, the matched ``phrase``, the
    license family ``label`` and its permissiveness (``freedom``). Permissiveness is null for a
    match nested in a longer one, such as the GPL phrase inside the LGPL phrase. An SPDX tag yields
    one finding per family in its expression, or ``unknown`` if the expression is malformed. The
    score is the minimum permissiveness, or ``default_score`` if there are no findings.

    Null and empty texts have no words and no findings. Rows are processed independently, so ids
    may be null or duplicated. Other columns are ignored.
    """
    scan_udf = make_text_udf(
        docs.sparkSession,
        _LicenseScanner({**PERMISSIVENESS, **freedom}).scan,
        _SCAN_SCHEMA,
    )
    return docs.select("doc_id", scan_udf(text_column()).alias("scan")).select(
        "doc_id",
        "scan.*",
        F.sort_array(F.array_distinct("scan.findings.label")).alias("labels"),
        F.coalesce(
            F.array_min("scan.findings.freedom"), F.lit(float(default_score))
        ).alias("score"),
    )


class _LicenseScanner:
    def __init__(self, freedom: Mapping[str, float]) -> None:
        self._freedom = freedom
        self._automaton = ahocorasick.Automaton()
        for label, phrases in [*NOTICES.items(), (UNKNOWN, [SPDX_TAG])]:
            for phrase in phrases:
                key = f" {phrase} ".encode().decode("latin-1")
                self._automaton.add_word(key, (len(phrase.split()), phrase, label))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and license findings for each text."""
        n_words, findings = [], []
        for content in texts.cast(pa.large_binary()).to_pylist():
            words = content.translate(_TO_WORDS).split()
            n_words.append(len(words))
            findings.append(
                list(self._judge(self._places(words), content.decode("latin-1")))
            )
        return {"n_words": n_words, "findings": findings}

    def _places(self, words: list[bytes]) -> list[tuple[int, int, str, str]]:
        """Return (start word, end word, phrase, label) matches, by position, then longest first."""
        normalized_text = f" {b' '.join(words).decode('latin-1')} "
        matches, prev_end_char, end = [], 0, 0
        for end_char, (length, phrase, label) in self._automaton.iter(normalized_text):
            end += normalized_text.count(" ", prev_end_char, end_char)
            prev_end_char = end_char
            matches.append((end - length, end, phrase, label))
        return sorted(matches, key=lambda match: (match[0], -match[1]))

    def _judge(
        self, matches: list[tuple[int, int, str, str]], text: str
    ) -> Iterator[tuple]:
        max_end = 0
        numbered_words = enumerate(_WORD.finditer(text), 1)
        for start, end, phrase, label in matches:
            if phrase == SPDX_TAG:
                last_word = next(
                    word for number, word in numbered_words if number == end
                )
                labels, permissiveness = self._expression(text, last_word.end())
            else:
                labels, permissiveness = [label], (
                    self._freedom[label] if end > max_end else None
                )
            max_end = max(max_end, end)
            yield from (
                (start, phrase, label, permissiveness) for label in sorted(labels)
            )

    def _expression(self, text: str, offset: int) -> tuple[frozenset[str], float]:
        try:
            return evaluate(
                to_postfix(text, _AFTER_TAG.match(text, offset).end()), self._freedom
            )
        except MalformedExpression:
            return frozenset([UNKNOWN]), self._freedom[UNKNOWN]
