"""Multikey quicksort (Bentley and Sedgewick, 1997) and longest common prefixes of byte rows."""

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix within each consecutive group.

    Rows are partitioned three ways on an eight-byte key. Rows below or above the pivot are split
    again on the same key, and equal rows on the next. Each pass splits all unsorted partitions.
    """
    n_rows, width = strings.shape
    padded = np.zeros((n_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    keys = padded.view(">u8").T.astype(np.uint64, order="C")
    rng = np.random.default_rng(0)

    order, rows = np.empty(n_rows, np.int64), np.arange(n_rows)
    sizes = np.asarray(group_sizes, np.int64)
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while True:
        done = (sizes < 2) | (depths == len(keys))
        is_sorted = np.repeat(done, sizes)
        order[concat_ranges(starts[done], sizes[done])] = rows.compress(is_sorted)
        rows = rows.compress(~is_sorted)
        if not len(rows):
            return order
        starts = starts[~done]
        sizes = sizes[~done]
        depths = depths[~done]

        offsets = sizes_to_offsets(sizes)[:-1]
        values = keys.take(rows + np.repeat(depths * n_rows, sizes))
        pivot_indices = offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)
        pivot = np.repeat(values[pivot_indices], sizes)
        is_less, is_equal = values < pivot, values == pivot
        rows = np.concatenate(
            [rows.compress(mask) for mask in (is_less, is_equal, values > pivot)]
        )
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_equal)
        )
        starts = np.concatenate((starts, starts + n_less, starts + n_less + n_equal))
        sizes = np.concatenate((n_less, n_equal, sizes - n_less - n_equal))
        depths = np.concatenate((depths, depths + 1, depths))


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row; 0 for row 0."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def longest_match_lengths(lcp: np.ndarray) -> np.ndarray:
    """Given the LCP array of sorted strings, return each string's maximum LCP with any other."""
    max_lcp = lcp.copy()
    max_lcp[:-1] = np.maximum(lcp[:-1], lcp[1:])
    return max_lcp
