"""A sparse suffix array that still finds every repeated window of a given length.

Each text window is anchored at its minimizer: the position whose next 16 bytes, the seed, have the
lowest hash. Equal windows have the same seed at the same offset, and adjacent windows usually
share an anchor, so only the suffixes at anchors need sorting: one in 18 for 50-byte windows
(Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015). Each suffix stores
the bytes of all windows anchored at it. Hashes only select anchors; matching compares raw bytes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import GOLDEN_RATIO_64, find_run_offsets
from tillbook.llm.suffix_sort import (
    common_prefix_lengths,
    longest_match_lengths,
    multikey_quicksort,
)

SEED_BYTES = 16

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def suffix_dtype(window: int) -> np.dtype:
    """Return the structured dtype of a document suffix.

    A suffix's windows span ``before`` bytes before ``position`` and ``after`` bytes from it.
    ``context`` holds those bytes, padded so that the anchor is always at ``window - SEED_BYTES``.
    ``divided`` marks a suffix whose seed is split across multiple buckets.
    """
    return np.dtype(
        [
            ("doc_id", "<i8"),
            ("checksum", "<u4"),
            ("position", "<u4"),
            ("before", "<u2"),
            ("after", "<u2"),
            ("divided", "?"),
            ("context", "u1", (2 * window - SEED_BYTES,)),
        ]
    )


class Anchors:
    """The anchors of the windows that start in one chunk of concatenated texts."""

    def __init__(
        self, content: np.ndarray, text_offsets: np.ndarray, offset: int, window: int
    ) -> None:
        chunk = content[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        minimizers = _find_minimizers(chunk, window)
        run_offsets = find_run_offsets(minimizers)
        positions = minimizers[run_offsets[:-1]].astype(np.int64) + offset
        rows = text_offsets.searchsorted(positions, "right") - 1
        starts = np.maximum(run_offsets[:-1] + offset, text_offsets[rows])
        ends = np.minimum(run_offsets[1:] + offset + window - 1, text_offsets[rows + 1])
        has_full_window = ends - starts >= window

        self.window = window
        self.rows = rows[has_full_window]
        self.positions = (positions - text_offsets[rows])[has_full_window]
        self.before = (positions - starts)[has_full_window]
        self.after = (ends - positions)[has_full_window]
        self._stretch = chunk
        self._places = positions[has_full_window] - offset

    def seeds(self) -> np.ndarray:
        """Return the first ``SEED_BYTES`` bytes of each suffix as a byte string."""
        seed_bytes = sliding_window_view(self._stretch, SEED_BYTES)[self._places]
        return seed_bytes.view(f"S{SEED_BYTES}").ravel()

    def contexts(self, selection: np.ndarray) -> np.ndarray:
        """Return the ``context`` field for the selected suffixes."""
        max_lead = self.window - SEED_BYTES
        offsets = np.arange(-max_lead, self.window)
        limits = np.arange(self.window + 1)[:, None]
        context_view = sliding_window_view(
            np.pad(self._stretch, max_lead), len(offsets)
        )
        start_mask = (offsets >= -limits)[self.before[selection]]
        return context_view[self._places[selection]] * (
            start_mask & (offsets < limits)[self.after[selection]]
        )


def find_anchors(
    content: np.ndarray, text_offsets: np.ndarray, window: int
) -> Iterator[Anchors]:
    """Yield the anchors of all text windows in chunks of bounded size."""
    for offset in range(0, len(content) - window + 1, _WINDOWS_PER_CHUNK):
        yield Anchors(content, text_offsets, offset, window)


def _find_minimizers(chunk: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's lowest-hashing seed, taking the leftmost on ties."""
    half_hashes = (
        np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)) * GOLDEN_RATIO_64
    )
    hashes = (
        (half_hashes[:-8] >> 29) + half_hashes[8:] + GOLDEN_RATIO_64
    ) * GOLDEN_RATIO_64
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    seeds_per_window = window - SEED_BYTES + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return min_keys.astype(np.uint32)


def pack(suffixes: np.ndarray) -> bytes:
    """Serialize suffixes into one block for the shuffle, compressing them field by field."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(suffixes.nbytes)
    fields = [
        compressor.compress(np.ascontiguousarray(suffixes[name]))
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for name in suffixes.dtype.names
    ]
    return b"".join([*fields, compressor.flush()])


def unpack(block: bytes, window: int) -> np.ndarray:
    """Deserialize the suffixes in a block produced by ``pack``."""
    content = zstandard.decompress(block)
    dtype = suffix_dtype(window)
    suffixes = np.empty(len(content) // dtype.itemsize, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        suffixes[name] = np.frombuffer(
            content, field_dtype, len(suffixes), offset * len(suffixes)
        )
    return suffixes


class SortedBucket:
    """The suffixes of one bucket that may have a match, in sorted order.

    Two windows are equal if they match both after and before their anchors. The forward match
    uses the longest common prefix (LCP) array of the sorted suffixes. The backward match uses the
    LCP array of the reversed bytes before the anchors, sorted within each seed.
    """

    def __init__(self, suffixes: np.ndarray, window: int) -> None:
        self.window = window
        self.reach = window - SEED_BYTES
        forward_bytes = suffixes["context"][:, self.reach :]
        order = multikey_quicksort(forward_bytes, np.array([len(suffixes)]))
        forward_lcp = common_prefix_lengths(forward_bytes[order])
        is_candidate = (longest_match_lengths(forward_lcp) >= SEED_BYTES) | suffixes[
            "divided"
        ][order]
        self.suffixes = suffixes.take(order[is_candidate])
        self._forward = forward_lcp[is_candidate]

        is_new_seed = self._forward < SEED_BYTES
        backward_bytes = self.suffixes["context"][:, : self.reach][:, ::-1]
        order = multikey_quicksort(
            backward_bytes,
            np.diff(np.flatnonzero(is_new_seed), append=len(backward_bytes)),
        )
        self._backward = np.where(
            is_new_seed, 0, common_prefix_lengths(backward_bytes[order])
        )
        self._backward_rank = np.empty_like(order)
        self._backward_rank[order] = np.arange(len(order))

    def compare_windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compare the windows that start ``lead`` bytes before their anchors, for each ``lead``.

        Yields ``lead``, the indices of the suffixes whose window may have a duplicate, and a mask
        of those whose window also occurs in this bucket in a document with a smaller id.
        """
        is_split = self.suffixes["divided"]
        doc_ids = self.suffixes["doc_id"].copy()
        matched_after = np.where(
            is_split, self.window, longest_match_lengths(self._forward)
        )
        matched_before = longest_match_lengths(self._backward)[self._backward_rank]
        min_lead = self.window - np.minimum(self.suffixes["after"], matched_after)
        max_lead = np.minimum(
            self.suffixes["before"], np.where(is_split, self.reach, matched_before)
        )
        for lead in range(self.reach + 1):
            rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            forward_groups = np.cumsum(self._forward < self.window - lead)[rows]
            backward_groups = np.cumsum(self._backward < lead)[
                self._backward_rank[rows]
            ]
            group_ids, unique_keys = pd.factorize(
                forward_groups * (len(doc_ids) + 1) + backward_groups
            )
            min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
            yield lead, rows, doc_ids[rows] > min_doc_ids[group_ids]

    def window_bytes(self, rows: np.ndarray, lead: int) -> np.ndarray:
        """Return the windows that start ``lead`` bytes before the anchors of the given suffixes."""
        return self.suffixes["context"][
            rows, self.reach - lead : self.reach - lead + self.window
        ]
