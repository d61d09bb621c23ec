"""Language identification with hyperdimensional letter profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Each letter has a random vector of +1 and -1. An n-gram binds its letters' vectors, each rotated by
its position. A text bundles (sums) its n-grams, a language bundles its texts, and a text is
assigned the language with the highest cosine similarity. All sums are integers, so results do not
depend on partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import GOLDEN_RATIO_64, mix64, segment_ids
from tillbook.llm.tasks import (
    Columns,
    map_batches,
    make_text_udf,
    text_column,
    text_slices,
)
from tillbook.llm.words import fold

UNDETERMINED = "und"

# Limits the size of the prototype matrix, which every task holds in memory.
MAX_LANGUAGES = 1000

_LETTER_OR_MARK = r"[\p{L}\p{M}]"
_TEXT_BATCH_SIZE = 64
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class ProfileConfig:
    """The vector dimensionality (a multiple of 64) and the number of letters per n-gram."""

    dimensions: int = 2048
    gram_size: int = 3

    def weighted_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as rows of letters, and a text-by-n-gram weight matrix.

        Separators between words collapse to a single blank. Each weight is the square root of the
        count, rounded up, so that a few frequent n-grams do not dominate.
        """
        letters, bounds = fold(texts, _LETTER_OR_MARK)
        keep_mask = letters != 0
        keep_mask[1:] |= letters[:-1] != 0
        keep_mask[bounds[:-1]] = True
        letters = letters[keep_mask]
        text_ids = segment_ids(bounds)[keep_mask]

        n_windows = max(len(letters) - self.gram_size + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(self.gram_size):
            hashes = hashes * GOLDEN_RATIO_64 + letters[offset : offset + n_windows]
        starts = np.flatnonzero(text_ids[:n_windows] == text_ids[self.gram_size - 1 :])
        codes, unique_hashes = pd.factorize(hashes[starts])
        unique_starts = np.empty(len(unique_hashes), np.int64)
        unique_starts[codes] = starts

        shape = (len(texts), len(unique_hashes))
        counts = np.bincount(
            text_ids[starts] * shape[1] + codes, minlength=shape[0] * shape[1]
        )
        weights = np.ceil(np.sqrt(counts.reshape(shape), dtype=np.float32))
        return letters[unique_starts[:, None] + np.arange(self.gram_size)], weights

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram as a bit vector, where 1 represents -1 so XOR acts as multiplication.

        Letter vectors are derived by hashing code points, so every script is supported.
        """
        alphabet, codes = np.unique(ngrams, return_inverse=True)
        lanes = np.arange(self.dimensions // 64)
        vectors = mix64(alphabet[:, None].astype(np.int64) * len(lanes) + lanes)
        packed_bits = np.zeros((len(ngrams), len(lanes)), "<u8")
        for offset in range(self.gram_size):
            packed_bits ^= np.roll(vectors, self.gram_size - 1 - offset, axis=1)[
                codes[:, offset]
            ]
        return np.unpackbits(packed_bits.view(np.uint8), axis=1)

    def bundle(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of weights."""
        negative_sums = np.zeros((len(weights), self.dimensions))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            chunk = slice(start, start + _NGRAM_BATCH_SIZE)
            negative_sums += weights[:, chunk] @ self.bind(ngrams[chunk]).astype(
                np.float32
            )
        return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one prototype vector per language, in alphabetical order."""

    space: ProfileConfig
    languages: list[str]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> Columns:
        """Return each text's nearest language (the first on a tie) and its cosine similarity."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        profiles = self.space.bundle(*self.space.weighted_grams(texts))
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)
        return {
            "lang_pred": [
                self.languages[index] for index in similarities.argmax(axis=1)
            ],
            "score": similarities.max(axis=1).clip(0, 1),
        }


def train_language_model(
    labelled: DataFrame, space: ProfileConfig = ProfileConfig()
) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the ``text`` profiles of its rows.

    Rows with a null language or no letters are skipped, and duplicate rows count each time. Raises
    ``ConfigurationError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ConfigurationError(
            f"lang holds more than {MAX_LANGUAGES} different values"
        )
    examples = labelled.where(_has_letter()).select("lang", text_column().alias("text"))
    partial_sums = map_batches(
        examples,
        partial(_sum_vectors_by_language, space),
        "lang string, dimension int, total long",
    )
    totals = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = (
        totals["total"].to_numpy().reshape(-1, space.dimensions).astype(np.float64)
    )
    return LanguageModel(space, totals["lang"].unique().to_pylist(), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each document's full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity, floored at 0. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no languages. Rows are processed independently,
    so ids may be null or duplicated. Other columns are ignored.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Keep rows, unchanged, whose text scores above ``min_score`` for a language in the model.

    Unrelated vectors have a cosine similarity of about ``dimensions ** -0.5``; the default
    threshold is over four times that. Null texts and texts without letters are always dropped. If
    the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter())
    return docs.where(_predict_language(docs.sparkSession, model)["score"] > min_score)


def _has_letter() -> Column:
    return text_column().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    predict_udf = make_text_udf(
        spark, model.nearest, "lang_pred string, score double", _TEXT_BATCH_SIZE
    )
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    return F.when(_has_letter(), predict_udf(text_column())).otherwise(undetermined)


def _sum_vectors_by_language(
    space: ProfileConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
    for batch in batches:
        for chunk in text_slices(batch["text"], max_rows=_TEXT_BATCH_SIZE):
            ngrams, weights = space.weighted_grams(batch["text"][chunk])
            labels = batch["lang"][chunk].dictionary_encode()
            one_hot_labels = (
                np.arange(len(labels.dictionary))[:, None] == labels.indices.to_numpy()
            )
            profiles = space.bundle(ngrams, one_hot_labels.astype(np.float32) @ weights)
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                totals[language] += profile.astype(np.int64)
    for language, total in totals.items():
        yield {
            "lang": [language] * len(total),
            "dimension": np.arange(len(total)),
            "total": total,
        }
