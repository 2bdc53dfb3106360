"""A linear-chain conditional random field with two labels, for short sequences with sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Field:
    """``weights`` of the features speak for label 1; ``step[a, b]`` for label b after a; ``first`` for the start."""

    weights: np.ndarray
    step: np.ndarray
    first: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in features])

    def decode(self, features: list[np.ndarray]) -> list[int]:
        """The most probable labels of one sequence (Viterbi)."""
        if not features:
            return []
        best, back = self.first.copy(), []
        for at, score in enumerate(self.scores(features)):
            if at:
                paths = best[:, None] + self.step
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + [0.0, score]
        labels = [int(best.argmax())]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def train(
    sequences: list[tuple[list[np.ndarray], list[int]]], size: int, epochs: int = 80, rate: float = 0.15, decay: float = 1e-3
) -> Field:
    """Maximise the likelihood of the labels by gradient steps over all sequences (Adam).

    Expected label and transition counts come from the forward and backward recursions, run for all
    sequences at once on arrays padded to the longest.
    """
    sequences = [s for s in sequences if s[0]]
    longest = max((len(s[0]) for s in sequences), default=0)
    rows = np.repeat(np.arange(len(sequences)), [len(s[0]) for s in sequences])
    places = np.concatenate([np.arange(len(s[0])) for s in sequences]) if sequences else np.zeros(0, int)
    blocks = [f for s in sequences for f in s[0]]
    index = np.concatenate(blocks) if blocks else np.zeros(0, int)
    owner = np.repeat(np.arange(len(blocks)), [len(f) for f in blocks])
    truth = np.zeros((len(sequences), longest), int)
    there = np.zeros((len(sequences), longest), bool)
    truth[rows, places] = [y for s in sequences for y in s[1]]
    there[rows, places] = True
    both = there[:, 1:] & there[:, :-1]
    seen_step = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    seen_first = np.bincount(truth[:, 0], minlength=2) if longest else np.zeros(2)
    values = np.zeros(size + 6)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for epoch in range(1, epochs + 1 if longest else 1):
        step, first = values[size : size + 4].reshape(2, 2), values[size + 4 :]
        emit = np.zeros((len(sequences), longest, 2))
        emit[rows, places, 1] = np.bincount(owner, values[index], len(blocks))
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = first + emit[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + emit[:, t]
            ahead[:, t] = np.where(there[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(step + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], moved, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        share = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(
            ahead[:, :-1, :, None] + step + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )
        error = truth[rows, places] - share[rows, places, 1]
        slope = np.concatenate(
            [
                np.bincount(index, error[owner], size),
                (seen_step - (pairs * both[:, :, None, None]).sum(axis=(0, 1))).ravel(),
                seen_first - share[:, 0].sum(axis=0),
            ]
        ) / len(sequences) - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**epoch)) / (np.sqrt(spread / (1 - 0.99**epoch)) + 1e-8)
    return Field(values[:size], values[size : size + 4].reshape(2, 2), values[size + 4 :])
