"""Linear-chain conditional random fields over many sequences at once.

Sequences are laid end to end in one array. They are worked through longest
first, so that the sequences still running at a step are a prefix of all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Chains:
    """Which rows of a concatenated array are the sequences' first, second, ... elements."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        self.starts = starts[order][lengths[order] > 0]
        ordered = lengths[order][lengths[order] > 0]
        longest = int(ordered[0]) if len(ordered) else 0
        # Number of sequences with more than t elements.
        self.running = np.searchsorted(-ordered, -np.arange(longest), side="left").tolist()

    def steps(self):
        return [self.starts[:n] + t for t, n in enumerate(self.running)]


@dataclass
class ChainModel:
    """Weights of features by state, and scores of first states and of steps between states."""

    weights: np.ndarray
    first: np.ndarray
    moves: np.ndarray

    def marginals(self, emissions: np.ndarray, chains: Chains) -> np.ndarray:
        """The probability of each state at every element (forward-backward)."""
        return _forward_backward(self, emissions, chains)[0]

    def best_path(self, emissions: np.ndarray) -> np.ndarray:
        """The most probable states of one sequence (Viterbi)."""
        score = emissions[0] + self.first
        back = np.zeros(emissions.shape, np.int64)
        for t in range(1, len(emissions)):
            options = score[:, None] + self.moves
            back[t] = options.argmax(axis=0)
            score = options.max(axis=0) + emissions[t]
        path = [int(score.argmax())]
        for t in range(len(emissions) - 1, 0, -1):
            path.append(int(back[t][path[-1]]))
        return np.array(path[::-1])


def _forward_backward(model: ChainModel, emissions: np.ndarray, chains: Chains):
    """State marginals, and the expected numbers of moves between states."""
    e = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    moves = np.exp(model.moves)
    forward, backward = np.empty_like(e), np.ones_like(e)
    steps = chains.steps()
    for t, at in enumerate(steps):
        a = e[at] * (np.exp(model.first) if t == 0 else forward[at - 1] @ moves)
        forward[at] = a / a.sum(axis=1, keepdims=True)
    moved = np.zeros_like(moves)
    for at in reversed(steps[1:]):
        seen = e[at] * backward[at]
        b = seen @ moves.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        pairs = np.einsum("ni,nj->nij", forward[at - 1], seen) * moves
        moved += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), moved


def fit_chain(
    features: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    n_states: int,
    rounds: int = 150,
    rate: float = 0.1,
    ridge: float = 1e-4,
) -> ChainModel:
    """Fit by maximum likelihood with a ridge penalty (Adam on the full gradient).

    The result depends on the input alone: weights start at zero.
    """
    chains = Chains(lengths)
    steps = chains.steps()
    known = np.eye(n_states)[states]
    first = known[steps[0]].sum(axis=0)
    moved = np.zeros((n_states, n_states))
    for at in steps[1:]:
        moved += known[at - 1].T @ known[at]
    model = ChainModel(
        np.zeros((features.shape[1], n_states)), np.zeros(n_states), np.zeros((n_states, n_states))
    )
    parts = (model.weights, model.first, model.moves)
    means = [np.zeros_like(p) for p in parts]
    squares = [np.zeros_like(p) for p in parts]
    for k in range(1, rounds + 1):
        seen, expected = _forward_backward(model, features @ model.weights, chains)
        gradients = (
            features.T @ (known - seen),
            first - seen[steps[0]].sum(axis=0),
            moved - expected,
        )
        for p, g, m, s in zip(parts, gradients, means, squares):
            g = g / len(features) - ridge * p
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p += rate * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.999**k)) + 1e-8)
    return model
