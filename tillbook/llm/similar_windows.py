"""Exact search for text windows that match an item by weighted Jaccard similarity.

A window with similarity ``t`` shares at least a fraction ``t`` of the item's weight. The item's
most frequent shingles, up to half of that minimum overlap, are skipped and the rest are used as
probes, so a matching window must reach the remaining overlap on probes alone (an extended prefix
filter: Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Every window that passes the
filter is scored, so the choice of probes affects only the cost, never the result.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from tillbook.llm.words import TextUnits

_MAX_HITS_PER_BATCH = 1 << 16


class _ShingledTexts(NamedTuple):
    """Shingles as index term ids, with their weights, weight prefix sums and per-text offsets."""

    terms: np.ndarray
    weights: np.ndarray
    running: np.ndarray
    bounds: np.ndarray


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows: item id, text row, first start position and window count."""

    items: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class WindowIndex:
    """Finds every item whose similarity to a text window is at least ``min_similarity``.

    A window has as many shingles as the item, clipped to the boundaries of its text. Shingles are
    weighted by their ``lengths``.
    """

    def __init__(self, items: TextUnits, min_similarity: float) -> None:
        self._min_similarity = min_similarity
        self._sizes = np.diff(items.bounds)
        self._totals = segment_sums(items.lengths, items.bounds)
        self._hashes, terms = np.unique(items.hashes, return_inverse=True)
        # Reserve one extra term id for shingles that appear in no item.
        self._terms = len(self._hashes) + 1
        self._entries, first_indices, self._copies = np.unique(
            segment_ids(items.bounds) * self._terms + terms,
            return_index=True,
            return_counts=True,
        )
        item_ids, terms = np.divmod(self._entries, self._terms)
        offsets = item_ids.searchsorted(np.arange(len(items.bounds)))
        order = np.lexsort(
            (items.lengths[first_indices], -np.bincount(terms)[terms], item_ids)
        )
        weights = (items.lengths[first_indices] * self._copies)[order]
        min_overlap = np.floor(min_similarity * self._totals)
        is_skipped = (
            np.cumsum(weights) - sizes_to_offsets(self._totals)[item_ids]
            <= min_overlap[item_ids] / 2
        )
        self._needed = min_overlap - segment_sums(weights * is_skipped, offsets)
        self._probe_items = item_ids[~is_skipped]
        self._probe_terms = terms[order][~is_skipped]
        self._probe_bounds = sizes_to_offsets(~is_skipped)[offsets]

    def search(self, shingles: TextUnits) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text, item, first shingle, similarity) for each best window, earliest on ties."""
        terms = _lookup_indices(self._hashes, shingles.hashes)
        texts = _ShingledTexts(
            terms, shingles.lengths, sizes_to_offsets(shingles.lengths), shingles.bounds
        )
        for items, positions in self._hits(terms):
            runs = self._candidates(texts, items, positions)
            yield from self._best_windows(texts, runs)

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item and position of every probe hit, in batches that never split an item."""
        positions = np.flatnonzero(terms < len(self._hashes))
        positions = positions[terms[positions].argsort()]
        term_counts = np.bincount(terms[positions], minlength=self._terms)
        starts = sizes_to_offsets(term_counts)[self._probe_terms]
        counts = term_counts[self._probe_terms]
        batch_offsets = find_run_offsets(
            sizes_to_offsets(counts)[self._probe_bounds[:-1]] // _MAX_HITS_PER_BATCH
        )
        for start, stop in pairwise(self._probe_bounds[batch_offsets]):
            batch = slice(start, stop)
            items = np.repeat(self._probe_items[batch], counts[batch])
            yield items, positions[concat_ranges(starts[batch], counts[batch])]

    def _candidates(
        self, texts: _ShingledTexts, items: np.ndarray, positions: np.ndarray
    ) -> _WindowRuns:
        """Return all windows covering a hit that starts a window with enough probe weight."""
        stride = len(texts.terms) + 1
        keys = np.sort(items * stride + positions)
        items, positions = np.divmod(keys, stride)
        prefix_sums = sizes_to_offsets(texts.weights[positions])
        end_keys = items * stride + np.minimum(positions + self._sizes[items], stride)
        is_candidate = (
            prefix_sums[keys.searchsorted(end_keys)] - prefix_sums[:-1]
            >= self._needed[items]
        )
        items = items[is_candidate]
        positions = positions[is_candidate]

        rows = texts.bounds.searchsorted(positions, "right") - 1
        sizes = self._sizes[items]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(items) != 0)
            | (np.diff(rows) != 0)
            | (np.diff(positions) > sizes[1:])
        )
        starts = (positions - sizes + 1)[is_boundary[:-1]]
        return _WindowRuns(
            items[is_boundary[:-1]],
            rows[is_boundary[:-1]],
            starts,
            positions[is_boundary[1:]] + 1 - starts,
        )

    def _best_windows(
        self, texts: _ShingledTexts, runs: _WindowRuns
    ) -> Iterator[tuple[int, int, int, float]]:
        items = np.repeat(runs.items, runs.counts)
        rows = np.repeat(runs.rows, runs.counts)
        starts, ends = _clip_spans(
            texts, rows, concat_ranges(runs.starts, runs.counts), self._sizes[items]
        )
        overlaps = self._shared_weights(texts, runs)
        total_weights = (
            texts.running[ends] - texts.running[starts] + self._totals[items]
        )
        similarities = overlaps / (total_weights - overlaps)
        pair_keys = rows * len(self._sizes) + items
        matches = np.flatnonzero(similarities >= self._min_similarity)
        matches = matches[np.lexsort((-similarities[matches], pair_keys[matches]))]
        best_matches = matches[find_run_offsets(pair_keys[matches])[:-1]]
        columns = (rows, items, starts - texts.bounds[rows], similarities)
        return zip(*(column[best_matches].tolist() for column in columns))

    def _shared_weights(self, texts: _ShingledTexts, runs: _WindowRuns) -> np.ndarray:
        """Compute each window's weighted overlap with its item, in time independent of its size.

        If a shingle occurs ``n`` times in the item, an occurrence in the text counts only in the
        windows that contain it but not its ``n``-th previous occurrence. Those windows are
        consecutive, so its weight is added to and subtracted from a running total once each.
        """
        sizes = self._sizes[runs.items]
        span_starts, span_ends = _clip_spans(
            texts, runs.rows, runs.starts, runs.counts + sizes - 1
        )
        run_ids = segment_ids(sizes_to_offsets(span_ends - span_starts))
        positions = concat_ranges(span_starts, span_ends - span_starts)
        entries = _lookup_indices(
            self._entries, runs.items[run_ids] * self._terms + texts.terms[positions]
        )
        keys = run_ids * len(self._entries) + entries
        matches = np.flatnonzero(entries < len(self._entries))
        matches = matches[keys[matches].argsort(kind="stable")]
        run_ids = run_ids[matches]
        positions = positions[matches]
        keys = keys[matches]

        first_starts = positions - sizes[run_ids] + 1
        nth_previous = np.arange(len(matches)) - self._copies[entries[matches]]
        repeats = np.flatnonzero(
            (nth_previous >= 0) & (keys.take(nth_previous, mode="clip") == keys)
        )
        first_starts[repeats] = np.maximum(
            first_starts[repeats], positions[nth_previous[repeats]] + 1
        )
        offsets = sizes_to_offsets(runs.counts)
        deltas = np.zeros(offsets[-1] + 1)
        for starts, sign in ((first_starts, 1), (positions + 1, -1)):
            windows = offsets[run_ids] + np.clip(
                starts - runs.starts[run_ids], 0, runs.counts[run_ids]
            )
            deltas += sign * np.bincount(windows, texts.weights[positions], len(deltas))
        return np.cumsum(deltas[:-1])


def _clip_spans(
    texts: _ShingledTexts, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each span, clipped to the boundaries of its text."""
    text_starts = texts.bounds[rows]
    text_ends = texts.bounds[rows + 1]
    return np.maximum(starts, text_starts), np.minimum(starts + sizes, text_ends)


def _lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = sorted_keys.searchsorted(values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices
