"""MinHash LSH for candidate generation and exact Jaccard similarity for verification."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillbook.errors import ConfigurationError
from tillbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from tillbook.llm.words import TextUnits

# Shingles found in more than this many texts of a block are counted by matrix multiplication.
_COMMON_SHINGLE_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ConfigurationError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ConfigurationError(
            f"{max_hashes} hashes cannot reach a recall of {recall}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts of this similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: TextUnits) -> np.ndarray:
        """Return one row of band hashes for each text that has shingles."""
        starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
        hashes = shingles.hashes.astype(np.uint32) | 1
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        signatures = np.array(
            [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        )
        keys = np.zeros((self.bands, len(starts)), np.uint64)
        for row in signatures.reshape(self.rows, self.bands, len(starts)):
            keys = mix64(keys + row)
        return keys.T.astype(np.int64)


def pairwise_jaccard(left: TextUnits, right: TextUnits) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the shingle sets of two blocks of texts."""
    codes, unique_hashes = pd.factorize(np.concatenate((left.hashes, right.hashes)))
    left_codes, left_text_ids = _build_postings(codes[: len(left.hashes)], left.bounds)
    right_codes, right_text_ids = _build_postings(
        codes[len(left.hashes) :], right.bounds
    )
    n_left = len(left.bounds) - 1
    n_right = len(right.bounds) - 1

    doc_freqs = np.bincount(right_codes, minlength=len(unique_hashes))
    is_common = doc_freqs > _COMMON_SHINGLE_THRESHOLD
    match_counts = np.where(is_common, 0, doc_freqs)[left_codes]
    matched_text_ids = right_text_ids[
        concat_ranges(sizes_to_offsets(doc_freqs)[left_codes], match_counts)
    ]
    pair_indices = np.repeat(left_text_ids * n_right, match_counts) + matched_text_ids
    intersection_sizes = (
        np.bincount(pair_indices, minlength=n_left * n_right)
        .reshape(n_left, n_right)
        .astype(np.float64)
    )

    common_codes = np.flatnonzero(is_common)
    for start in range(0, len(common_codes), _COLUMN_BATCH_SIZE):
        columns = common_codes[start : start + _COLUMN_BATCH_SIZE]
        left_incidence = _build_incidence_matrix(
            left_codes, left_text_ids, n_left, columns
        )
        intersection_sizes += (
            left_incidence
            @ _build_incidence_matrix(right_codes, right_text_ids, n_right, columns).T
        )

    left_sizes = np.bincount(left_text_ids, minlength=n_left)
    right_sizes = np.bincount(right_text_ids, minlength=n_right)
    return intersection_sizes / np.maximum(
        left_sizes[:, None] + right_sizes - intersection_sizes, 1
    )


def find_majority_shingles(shingles: TextUnits) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts."""
    shingle_sets = _to_shingle_sets(shingles)
    hashes, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return hashes[2 * doc_freqs > len(shingle_sets)]


def similarity_to_sets(
    shingles: TextUnits, reference_sets: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the exact Jaccard similarity of each text to its corresponding reference set."""
    similarities = []
    for shingle_set, reference_set in zip(_to_shingle_sets(shingles), reference_sets):
        intersection_size = len(
            np.intersect1d(shingle_set, reference_set, assume_unique=True)
        )
        similarities.append(
            intersection_size
            / max(len(shingle_set) + len(reference_set) - intersection_size, 1)
        )
    return np.array(similarities)


def _to_shingle_sets(shingles: TextUnits) -> list[np.ndarray]:
    return [
        np.unique(hashes) for hashes in np.split(shingles.hashes, shingles.bounds[1:-1])
    ]


def _build_postings(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle code, text id) pairs as two arrays, sorted by shingle code."""
    pairs = np.sort(codes << 32 | segment_ids(offsets))
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_incidence_matrix(
    codes: np.ndarray, text_ids: np.ndarray, n_texts: int, columns: np.ndarray
) -> np.ndarray:
    """Build a binary text-by-shingle matrix for the shingle codes in ``columns``."""
    in_range = slice(*codes.searchsorted((columns[0], columns[-1] + 1)))
    column_indices = columns.searchsorted(codes[in_range])
    is_match = columns[column_indices] == codes[in_range]
    incidence = np.zeros((n_texts, len(columns)), np.float32)
    incidence[text_ids[in_range][is_match], column_indices[is_match]] = 1
    return incidence
