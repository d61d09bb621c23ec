"""Sliding-window SimHash fingerprints and multi-index Hamming distance search."""

from collections.abc import Collection

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges

NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOWS_PER_CHUNK = 2048


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash (Charikar, 2002) of every full sliding window of each size.

    Each hash casts a weighted vote on every bit. Prefix sums of the votes make the cost of a window
    independent of its size. Votes are biased to be non-negative, so one 64-bit addition can update
    several packed counters: carries between them cancel out when the prefix sums are subtracted.
    """
    bias = int(weights.max())
    max_size = max(sizes, default=1)
    dtype = np.uint16 if 2 * bias * max_size < 1 << 16 else np.uint32
    weights = weights.astype(dtype)[:, None]
    chunks_by_size = {size: [] for size in sizes}
    for start in range(0, len(hashes), _WINDOWS_PER_CHUNK):
        chunk_slice = slice(start, start + _WINDOWS_PER_CHUNK + max_size - 1)
        votes = (
            np.unpackbits(hashes[chunk_slice].view(np.uint8))
            .astype(dtype)
            .reshape(-1, 64)
        )
        votes *= 2 * weights[chunk_slice]
        votes += bias - weights[chunk_slice]
        prefix_sums = np.zeros((len(votes) + 1, 64), dtype).view(np.uint64)
        np.cumsum(votes.view(np.uint64), axis=0, out=prefix_sums[1:])
        for size, chunks in chunks_by_size.items():
            bits = (prefix_sums[size:] - prefix_sums[:-size]).view(dtype) > bias * size
            chunks.append(np.packbits(bits[:_WINDOWS_PER_CHUNK]).view(np.uint64))
    return {size: np.concatenate(chunks) for size, chunks in chunks_by_size.items()}


class HammingIndex:
    """Exact search index for all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks. Two within the radius differ by at most ``radius // 4``
    bits in some block, so each is indexed under all block values within that distance (Norouzi,
    Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius // NUM_BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (keys.argsort(kind="stable") // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all matches; pairs may repeat."""
        pairs = []
        for block, (occupied, offsets, entries) in zip(_blocks(queries), self._tables):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block[query_idx].astype(np.int64)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            stored_idx = entries[concat_ranges(starts, counts)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints.take(stored_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append((query_idx[matches], stored_idx[matches]))
        query_idx, stored_idx = map(np.concatenate, zip(*pairs))
        return query_idx, stored_idx


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
