"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

A position's features give the emission score of label 1 relative to label 0. The transition score
of two adjacent labels depends on the transition type between their positions. Each pass is
vectorized across sequences and advances one position at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from tillbook.llm.arrays import segment_ids

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of sequences concatenated into flat arrays.

    ``features[i]`` is the index of a feature active at ``positions[i]``. ``joints`` holds each
    position's transition type relative to the previous position.
    """

    positions: np.ndarray
    features: np.ndarray
    joints: np.ndarray
    bounds: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """The positions of all sequences grouped by time step, starting from the second step."""
        offsets = np.arange(len(self.joints)) - self.bounds[segment_ids(self.bounds)]
        return np.split(offsets.argsort(kind="stable"), np.bincount(offsets).cumsum())[
            1:-1
        ]

    @cached_property
    def lasts(self) -> np.ndarray:
        """The last position of each non-empty sequence."""
        return self.bounds[1:][np.diff(self.bounds) > 0] - 1


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with one weight per feature and one score per transition type and label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, chains: SequenceBatch) -> np.ndarray:
        """Return the emission scores of both labels at each position."""
        totals = np.bincount(
            chains.positions, self.weights[chains.features], len(chains.joints)
        )
        return np.column_stack((np.zeros(len(totals)), totals))

    def viterbi(self, chains: SequenceBatch) -> np.ndarray:
        """Decode the most probable labelling of each sequence. Ties resolve to label 0."""
        best_scores = self.scores(chains)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in chains.steps:
            path_scores = (
                best_scores[indices - 1, :, None]
                + self.transitions[chains.joints[indices]]
            )
            backpointers[indices] = path_scores[:, 1] > path_scores[:, 0]
            best_scores[indices] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = best_scores.argmax(axis=1)
        for indices in reversed(chains.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels


def fit(
    chains: SequenceBatch,
    labels: np.ndarray,
    n_features: int,
    n_transition_types: int,
    penalty: float = 1.0,
    max_steps: int = 200,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 ``penalty`` on its weights."""
    objective = partial(penalised_loss, chains, labels, n_features, penalty)
    initial_parameters = np.zeros(n_features + 4 * n_transition_types)
    return _unflatten(
        _minimise_lbfgs(objective, initial_parameters, max_steps), n_features
    )


def penalised_loss(
    chains: SequenceBatch,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the L2-penalised negative log-likelihood and its gradient using forward-backward."""
    model = _unflatten(parameters, n_features)
    emissions = model.scores(chains)
    transitions = model.transitions[chains.joints]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in chains.steps:
        path_scores = forward[indices - 1, :, None] + transitions[indices]
        forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(chains.steps):
        path_scores = (
            transitions[indices] + (emissions[indices] + backward[indices])[:, None]
        )
        backward[indices - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
    marginal_scores = forward + backward
    log_partition = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])

    edge_ends = np.concatenate([np.zeros(0, np.int64), *chains.steps])
    observed_ids = (
        4 * chains.joints[edge_ends] + 2 * labels[edge_ends - 1] + labels[edge_ends]
    )
    observed_score = (
        emissions[:, 1] @ labels + model.transitions.take(observed_ids).sum()
    )
    loss = (
        log_partition[chains.lasts].sum()
        - observed_score
        + penalty * (parameters @ parameters) / 2
    )

    residuals = np.exp(marginal_scores[:, 1] - log_partition) - labels
    suffix_scores = emissions + backward - log_partition[:, None]
    pair_probs = np.exp(
        forward[edge_ends - 1, :, None]
        + transitions[edge_ends]
        + suffix_scores[edge_ends, None]
    )
    pair_ids = 4 * chains.joints[edge_ends, None] + np.arange(4)
    n_pairs = model.transitions.size
    gradient = (
        np.bincount(chains.features, residuals[chains.positions], n_features),
        np.bincount(pair_ids.ravel(), pair_probs.ravel(), n_pairs)
        - np.bincount(observed_ids, minlength=n_pairs),
    )
    return loss, np.concatenate(gradient) + penalty * parameters


def _unflatten(parameters: np.ndarray, n_features: int) -> LinearChainCRF:
    return LinearChainCRF(
        parameters[:n_features], parameters[n_features:].reshape(-1, 2, 2)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over previous steps and their gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
