"""Compute sequence packing strategies and their repeat counts from a histogram of chunk lengths.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Its cost depends on the number of distinct lengths, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The solver stops when no combination's gradient, measured in chunks, exceeds this value.
_TOLERANCE = 0.05


class PackingStrategy(NamedTuple):
    """Chunk counts by length (``pieces``) and the number of sequences using them (``repeats``)."""

    pieces: Counter
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return strategies that pack exactly ``histogram[n]`` chunks of each length ``n``.

    The histogram's last index is the window size.
    """
    strategies, residual = fit_combinations(histogram)
    return strategies + pack_greedily(residual)


def enumerate_combinations(window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return combinations that fill the window exactly, as rows of three lengths and their counts.

    Includes all combinations of up to three chunks and, to cover shorter chunks, combinations of
    any number of chunks with at most two distinct lengths.
    """

    def generate_combinations() -> Iterator[tuple[int, ...]]:
        for short in range(window // 3 + 1):
            for middle in range(short, (window - short) // 2 + 1):
                yield short, middle, window - short - middle, min(short, 1), min(
                    middle, 1
                ), 1
        for long in range(1, window):
            for n_long in range(1, window // long + 1):
                remainder = window - long * n_long
                if not remainder and n_long > 3:
                    yield 0, 0, long, 0, 0, n_long
                for short in range(1, min(long, remainder + 1)):
                    if remainder % short == 0 and n_long + remainder // short > 3:
                        yield 0, short, long, 0, remainder // short, n_long

    combinations = np.array(list(generate_combinations()))
    return combinations[:, :3], combinations[:, 3:]


def nonnegative_least_squares(
    row_indices: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active-set method.

    The matrix is sparse: column ``j`` holds ``values[j]`` at ``row_indices[j]``.
    """
    active = np.zeros(0, np.int64)
    weights = np.zeros(0)
    basis = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(6 * len(target)):
        gradient = np.einsum(
            "ij,ij->i", (target - weights @ basis)[row_indices], values
        )
        gradient[active] = 0
        best = gradient.argmax()
        if gradient[best] <= max(_TOLERANCE, 1e-7 * target.max()):
            break
        basis = np.vstack(
            (basis, np.bincount(row_indices[best], values[best], len(target)))
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis @ basis[-1]
        active = np.append(active, best)
        weights = np.append(weights, 0)
        while (unconstrained := np.linalg.solve(gram, basis @ target)).min() < 0:
            # Step towards the unconstrained solution until the first weight reaches zero.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[infeasible] / (
                weights[infeasible] - unconstrained[infeasible]
            )
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )[keep_mask]
            active = active[keep_mask]
            basis = basis[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        weights = unconstrained
    return np.bincount(active, weights, len(row_indices))


def fit_combinations(histogram: np.ndarray) -> tuple[list[PackingStrategy], np.ndarray]:
    """Fit full-window strategies by rounded least squares; return them and the residual histogram."""
    lengths, counts = enumerate_combinations(len(histogram) - 1)
    norms = np.linalg.norm(counts, axis=1)
    target = histogram.astype(np.float64)
    weights = (
        nonnegative_least_squares(lengths, counts / norms[:, None], target) / norms
    )

    strategies, residual = [], histogram.copy()
    for index in sorted(
        np.flatnonzero(weights), key=lambda index: -lengths[index].max()
    ):
        chunk_counts = Counter(np.repeat(lengths[index], counts[index]).tolist())
        max_repeats = min(
            int(residual[length]) // count for length, count in chunk_counts.items()
        )
        if repeats := min(round(weights[index]), max_repeats):
            strategies.append(PackingStrategy(chunk_counts, repeats))
            for length, count in chunk_counts.items():
                residual[length] -= count * repeats
    return strategies, residual


def pack_greedily(histogram: np.ndarray) -> list[PackingStrategy]:
    """Pack chunks using best-fit decreasing, processing identically packed sequences as a group."""
    window = len(histogram) - 1
    by_capacity: list[list[PackingStrategy]] = [[] for _ in range(window)]
    by_capacity.append([PackingStrategy(Counter(), int(histogram.sum()))])
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity[capacity]
            )
            chunk_counts, repeats = by_capacity[capacity].pop()
            per_sequence = min(capacity // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                PackingStrategy(
                    chunk_counts + Counter({length: per_sequence}), n_sequences
                )
            )
            if n_sequences < repeats:
                by_capacity[capacity].append(
                    PackingStrategy(chunk_counts, repeats - n_sequences)
                )
            remaining -= per_sequence * n_sequences
    return [strategy for strategies in by_capacity[:window] for strategy in strategies]
