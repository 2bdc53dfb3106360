"""How far two places of a long word sequence agree, for many pairs of places at once.

Only the suffixes that start at sampled places are sorted. The samples follow a difference cover: for
any two places, at most a few words on, both reach a sample together. So a query compares those few
words directly and reads the rest from the sorted suffixes, as the least common prefix between their
two ranks.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo 7 is one between two of these residues.
CYCLE, COVER = 7, (0, 1, 3)


def _steps() -> np.ndarray:
    """Words to go until both places are samples, by the first place's residue and the difference."""
    table = np.zeros((CYCLE, CYCLE), dtype=np.int64)
    for first in range(CYCLE):
        for apart in range(CYCLE):
            table[first, apart] = next(s for s in range(CYCLE) if (first + s) % CYCLE in COVER and (first + apart + s) % CYCLE in COVER)
    return table


def _names(*keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the keys, the same for equal keys."""
    whole = keys[0].astype(np.int64)
    for key in keys[1:]:
        whole = whole * (int(key.max()) + 1) + key
    return np.unique(whole, return_inverse=True)[1].astype(np.int64) + 1


class Extensions:
    """``ahead(i, j)`` counts the equal words from two different places on. Words are positive numbers."""

    def __init__(self, words: np.ndarray):
        n = self.size = len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, dtype=np.int64)])
        self.steps = _steps()
        # Names of 2, 4 and then 7 words from each place on, in their order.
        two = _names(self.words[:-1], self.words[1:])
        four = _names(two[:-2], two[2:])
        places = np.flatnonzero(np.isin(np.arange(n + CYCLE) % CYCLE, COVER))
        places = places[places < n]
        names = _names(four[places], four[places + 3])
        self.number = np.zeros(n + CYCLE, dtype=np.int64)
        self.number[places] = np.arange(len(places))
        # Samples are CYCLE words apart from the next of their kind, so names of twice the length join two names.
        levels, reach = [names], CYCLE
        while names.max() < len(places) and reach < n:
            on = places + reach
            names = _names(names, np.where(on < n, names[self.number[np.minimum(on, n)]], 0))
            levels.append(names)
            reach *= 2
        order = np.argsort(names, kind="stable")
        self.rank = np.empty(len(places), dtype=np.int64)
        self.rank[order] = np.arange(len(places))
        # Whole cycles that neighbours in the order share, from the longest names down.
        left, right, shared = places[order[:-1]], places[order[1:]], np.zeros(max(0, len(places) - 1), dtype=np.int32)
        for level in range(len(levels) - 1, -1, -1):
            a, b = left + shared * CYCLE, right + shared * CYCLE
            inside = (a < n) & (b < n)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            shared += np.where(inside & (levels[level][self.number[a]] == levels[level][self.number[b]]), 1 << level, 0).astype(np.int32)
        self.least = [shared]
        while 2 ** len(self.least) <= len(shared):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _direct(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, at most ``most`` (below CYCLE) of them."""
        count, open_ = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for step in range(CYCLE):
            open_ = open_[(most[open_] > step) & (self.words[i[open_] + step] == self.words[j[open_] + step])]
            if not len(open_):
                break
            count[open_] += 1
        return count

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from the places ``i`` and ``j`` on; ``i`` and ``j`` differ."""
        steps = self.steps[i % CYCLE, (j - i) % CYCLE]
        total = self._direct(i, j, steps)
        on = np.flatnonzero((total == steps) & (np.maximum(i, j) + steps < self.size))
        a, b = i[on] + steps[on], j[on] + steps[on]
        low, high = (f(self.rank[self.number[a]], self.rank[self.number[b]]) for f in (np.minimum, np.maximum))
        level = np.frexp((high - low).astype(float))[1] - 1
        shared = np.zeros(len(on), dtype=np.int64)
        for k in np.unique(level):
            here = level == k
            shared[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - 2**k])
        a, b = a + shared * CYCLE, b + shared * CYCLE
        total[on] += shared * CYCLE + self._direct(a, b, np.full(len(on), CYCLE))
        return total
