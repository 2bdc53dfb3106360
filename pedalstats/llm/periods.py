"""Find stretches of words that repeat with a fixed period, and drop the repeats.

A run is a stretch in which words one period apart are equal, at least four periods long, that no
neighbouring word extends. For every period, places on a grid are compared with the place one period
on; the grid is as fine as the shortest run needs, so the grids of all periods together hold few
places. Each hit is extended to both sides to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.extensions import Extensions

#: A run has so many periods and so many words at least.
PERIODS, SHORTEST = 4, 6
#: Bytes of text worked on at once; a longer text is handled alone, with some 200 bytes of memory a word.
PIECE = 1_000_000
#: All bytes as they are: words keep their case.
AS_IS = bytes(range(256))


def _grid_hits(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on each period's grid whose word returns one period on, and the periods.

    A run has ``step`` consecutive places or more with that property, so its grid meets each run.
    """
    places, periods = [], []
    for period in range(1, longest // PERIODS + 1):
        step = max(SHORTEST - period, (PERIODS - 1) * period)
        hits = np.flatnonzero(words[: -period : step] == words[period::step]) * step
        if len(hits):
            places.append(hits)
            periods.append(np.full(len(hits), period))
    empty = np.array([], dtype=np.int64)
    return np.concatenate([empty, *places]), np.concatenate([empty, *periods])


def _agree_nearby(words: np.ndarray, i: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether so many words around each place agree as the shortest run has."""
    need = SHORTEST - 1
    count, n = np.ones(len(i), dtype=np.int64), len(words)
    for way in (1, -1):
        open_ = np.arange(len(i))
        for step in range(1, need):
            a = i[open_] + way * step
            b = a + period[open_]
            inside = (a >= 0) & (b < n)
            open_, a, b = open_[inside], a[inside], b[inside]
            open_ = open_[words[a] == words[b]]
            count[open_] += 1
    return count >= need


def word_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    ``words`` are positive numbers; ``longest`` bounds the length of a run.
    """
    i, period = _grid_hits(words, longest)
    near = _agree_nearby(words, i, period)
    i, period = i[near], period[near]
    if not len(i):
        return i, i, i
    n = len(words)
    forward, backward = Extensions(words), Extensions(words[::-1].copy())
    after = forward.ahead(i, i + period)
    before = backward.ahead(n - 1 - i, n - 1 - i - period) - 1
    start, length = i - before, before + after + period
    whole = length >= np.maximum(SHORTEST, PERIODS * period)
    start, length, period = start[whole], length[whole], period[whole]
    # A run also returns after twice its period, and so on: the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _separated(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one line, each closed by a number of its own, and where each text begins in it."""
    n = len(starts) - 1
    top = int(words.max()) + 1 if len(words) else 1
    return np.insert(words, starts[1:], top + np.arange(n)), starts[:-1] + np.arange(n)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=PIECE):
        words, starts = split_words(batch["text"], AS_IS)
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        line, begins = _separated(numbers, starts)
        sizes = np.diff(starts)
        longest = int(sizes.max(initial=0))
        # Texts where no place agrees for a few words have no run; only the others get sorted suffixes.
        i, period = _grid_hits(line, longest)
        texts = np.unique(np.searchsorted(begins, i[_agree_nearby(line, i, period)], side="right") - 1)
        kept, found = np.ones(len(words), dtype=bool), [np.array([], dtype=np.int64)] * 4
        if len(texts):
            own = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in texts])
            bounds = np.concatenate([[0], np.cumsum(sizes[texts])])
            line, begins = _separated(numbers[own], bounds)
            start, length, period = word_runs(line, longest)
            which = np.searchsorted(begins, start, side="right") - 1
            start, text = start - begins[which], texts[which]
            found = [text, start, length, period]
            at = starts[text] + start
            edges = np.bincount(at + period, minlength=len(words) + 1) - np.bincount(at + length, minlength=len(words) + 1)
            kept = np.cumsum(edges[: len(words)]) == 0
        offsets = np.concatenate([[0], np.cumsum(np.bincount(found[0], minlength=batch.num_rows))]).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found[1:]], ["start", "length", "period"])
        left = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), pc.binary_join(rest, " ")],
            ["row", "n_words", "runs", "collapsed"],
        )


def find_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``n_words``, its ``runs`` and its ``collapsed`` text.

    A run has ``start`` (from 0), ``length`` and ``period`` in words; runs come by start, then period.
    ``collapsed`` keeps the words outside runs and each run's first period, joined by single spaces. A
    null text has no words, as has an empty one.
    """
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    schema = named.selectExpr(
        "row", "0L AS n_words", "array(named_struct('start', 0L, 'length', 0L, 'period', 0L)) AS runs", "text AS collapsed"
    ).schema
    return named.mapInArrow(_find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: its id, the longest run (ties: first start, then period) and digests of runs and text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return found.withColumn("best", best).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
