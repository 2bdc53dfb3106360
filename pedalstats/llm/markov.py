"""A hidden Markov model of symbol sequences: Baum-Welch counts and the exact forward likelihood."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Training runs on stretches of this length; likelihoods run over whole sequences.
STRETCH = 128
BLOCK = 2048


@dataclass
class Chain:
    """``first`` (states), ``step`` (state to state) and ``emit`` (symbol by state) hold probabilities."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.first, self.step.ravel(), self.emit.ravel()])


def unflat(values: np.ndarray, states: int) -> Chain:
    step = values[states : states + states**2].reshape(states, states)
    return Chain(values[:states], step, values[states + states**2 :].reshape(-1, states))


def start(weights: np.ndarray, states: int, seed: int = 5) -> Chain:
    """States that begin as noisy copies of the symbol shares in ``weights``."""
    noise = np.exp(np.random.default_rng(seed).normal(0, 0.7, (len(weights), states)))
    emit = (weights[:, None] + 1e-9) * noise
    return Chain(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))


def expected(chain: Chain, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected counts of starts, steps and emissions over all sequences, laid out like ``Chain.flat``, and their log10 likelihood.

    Values per token have the precision of ``chain``; sums are doubles.
    """
    states, kind = len(chain.first), chain.emit.dtype
    begins, first, step, emit = np.cumsum(lengths) - lengths, np.zeros(states), np.zeros((states, states)), np.zeros(chain.emit.shape)
    parts = -(-lengths // STRETCH)
    at = np.repeat(begins, parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.minimum(np.repeat(begins + lengths, parts) - at, STRETCH)
    order = np.argsort(-size, kind="stable")
    at, size = at[order], size[order]
    shares, forth, likelihood = np.ascontiguousarray(chain.emit.T), np.ascontiguousarray(chain.step.T), 0.0
    for low in range(0, len(at), BLOCK):
        here, long = at[low : low + BLOCK], size[low : low + BLOCK]
        # Column by column, first all first tokens, then all second ones: longer stretches come first in each.
        times = np.arange(long[0])[:, None]
        seen = times < long
        found = symbols[(here + times)[seen]]
        ends = np.cumsum(seen.sum(axis=1)).tolist()
        spans = list(zip([0, *ends[:-1]], ends, strict=True))
        shown = np.take(shares, found, axis=1)
        ahead, scale = np.empty_like(shown), np.empty(len(found), kind)
        for t, (a, b) in enumerate(spans):
            before = spans[t - 1][0]
            now = shown[:, a:b] * (forth @ ahead[:, before : before + b - a] if t else chain.first[:, None])
            scale[a:b] = now.sum(axis=0)
            np.divide(now, scale[a:b], out=ahead[:, a:b])
        likelihood += float(np.log10(scale).sum(dtype=np.float64))
        shown /= scale
        behind = np.ones((states, spans[-1][1] - spans[-1][0]), kind)
        for t in range(len(spans) - 1, -1, -1):
            a, b = spans[t]
            ahead_t = ahead[:, a:b]
            if t:
                before = spans[t - 1][0]
                weight = shown[:, a:b] * behind
                step += ahead[:, before : before + b - a] @ weight.T
            ahead_t *= behind
            if t:  # nothing follows the last token of a stretch, so its backward values are one
                behind = np.ones((states, a - before), kind)
                np.matmul(chain.step, weight, out=behind[:, : b - a])
        first += ahead[:, : spans[0][1]].sum(axis=1, dtype=np.float64)
        for state in range(states):
            emit[:, state] += np.bincount(found, ahead[state], len(emit))
    return np.concatenate([first, (step * chain.step).ravel(), emit.ravel()]), likelihood


def improved(counts: np.ndarray, weights: np.ndarray, states: int, prior: float = 20.0) -> Chain:
    """Probabilities from expected counts; ``prior`` counts by overall symbol shares keep every symbol possible."""
    raw = unflat(counts, states)
    first, step = raw.first + 0.1, raw.step + 0.1
    emit = raw.emit + prior * (weights[:, None] + 1e-9)
    return Chain(first / first.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def likelihoods(chain: Chain, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 likelihood of every whole sequence, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    state, out = np.tile(chain.first, (len(lengths), 1)), np.zeros(len(lengths))
    for t, n in enumerate(active.tolist()):
        now = (state[:n] @ chain.step if t else state[:n]) * chain.emit[symbols[begins[:n] + t]]
        scale = now.sum(axis=1)
        out[:n] += np.log10(scale)
        state[:n] = now / scale[:, None]
    final = np.zeros(len(lengths))
    final[order] = out
    return final
