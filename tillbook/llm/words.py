"""Case-folded words and word shingles of a batch of texts, as 64-bit hashes."""

from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_true_runs,
)

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_NUM_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)


class TextUnits(NamedTuple):
    """The words or shingles of a batch of texts, in order, with their lengths in characters."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def fold(texts: pa.Array, kept: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of the texts and the per-text offsets.

    Characters outside the regex class ``kept`` become 0. Each text is padded with a 0 at both ends.
    """
    padded = [f"\0{text}\0" for text in texts.to_pylist()]
    return _case_folding_table(kept).take(
        _code_points("".join(padded))
    ), sizes_to_offsets(list(map(len, padded)))


def tokenize_words(texts: pa.Array) -> TextUnits:
    """Split texts into case-folded, hashed words: maximal runs of letters, marks and digits."""
    code_points, offsets = fold(texts, WORD_CHARACTER)
    starts, ends = find_true_runs(code_points != 0)
    powers, inverse_powers = _hash_powers(max(len(code_points).bit_length(), 19))
    polynomial_hashes = np.add.reduceat(
        code_points * powers[: len(code_points)], starts
    )
    return TextUnits(
        mix64(polynomial_hashes * inverse_powers[starts]),
        ends - starts,
        starts.searchsorted(offsets),
    )


def build_shingles(texts: pa.Array, size: int) -> TextUnits:
    """Build all ``size``-word shingles. A shorter text yields one, or none if it has no words."""
    words = tokenize_words(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    # Pad each text with empty words so that a short text still fills one shingle.
    padded_offsets = sizes_to_offsets(word_counts + size - 1)
    positions = concat_ranges(padded_offsets[:-1], word_counts)
    total = padded_offsets[-1]
    word_hashes = np.zeros(total + size, np.uint64)
    word_lengths = np.zeros(total + size, np.int32)
    word_hashes[positions], word_lengths[positions] = words.hashes, words.lengths

    hashes = np.zeros(total, np.uint64)
    lengths = np.zeros(total, np.int32)
    for shift in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[shift : shift + total]
        lengths += word_lengths[shift : shift + total]
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    return TextUnits(
        mix64(hashes[starts]), lengths[starts], sizes_to_offsets(shingle_counts)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _case_folding_table(kept: str) -> np.ndarray:
    code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    code_points[_SURROGATES] = 0
    all_characters = code_points.tobytes().decode("utf-32-le")
    # Unlike str.lower, Arrow maps each code point to exactly one code point.
    lowercased = _code_points(pc.utf8_lower(all_characters).as_py())
    table = np.zeros(_NUM_CODE_POINTS, np.uint32)
    for match in regex.finditer(f"{kept}+", all_characters):
        table[match.start() : match.end()] = lowercased[match.start() : match.end()]
    return table


@lru_cache(maxsize=1)
def _hash_powers(count_bits: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its inverse, modulo 2^64."""
    bases = (int(GOLDEN_RATIO_64), pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return tuple(np.full(1 << count_bits, base, np.uint64).cumprod() for base in bases)
