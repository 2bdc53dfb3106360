"""Runs of periodic words against a search that tries every stretch. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pedalstats.llm import periods
from pedalstats.llm.extensions import Extensions


def runs_of(words):
    """Every stretch with a smallest period that occurs four times and can't be extended."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(draw):
    """Random words with some blocks repeated several times."""
    words = []
    while len(words) < draw.integers(0, 120):
        block = draw.integers(1, 4, draw.integers(1, 9)).tolist()
        words += block * int(draw.integers(1, 8)) + block[: draw.integers(0, len(block) + 1)]
    return words


def test_extensions_count_equal_words():
    draw = np.random.default_rng(1)
    for _ in range(60):
        words = np.array(random_words(draw) + [1], dtype=np.int64)
        n = len(words)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
        i, j = i[i != j], j[i != j]
        got = Extensions(words).ahead(i, j) if len(i) else []
        for a, b, count in zip(i, j, got):
            expected = 0
            while max(a, b) + expected < n and words[a + expected] == words[b + expected]:
                expected += 1
            assert count == expected


def test_runs_against_every_stretch(spark):
    draw = np.random.default_rng(8)
    texts = [random_words(draw) for _ in range(400)] + [[1] * 500, [], [2] * 5, [2] * 6, [1, 2] * 4, [1, 2] * 3 + [1]]
    rows = [(i, "  ".join(f"w{w}" for w in words) + "\n") for i, words in enumerate(texts)] + [(len(texts), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("a column of the input"))
    got = {r["row"]["doc_id"]: r for r in periods.find_runs(docs).collect()}
    assert len(got) == len(rows) and got[len(texts)]["runs"] == [] and got[len(texts)]["n_words"] == 0
    for i, words in enumerate(texts):
        runs = runs_of(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(f"w{w}" for at, w in enumerate(words) if at not in dropped)
        assert got[i]["n_words"] == len(words)


def test_digests(spark):
    texts = [(1, "x a b a b a b a b"), (2, "A a A a"), (3, None)]
    one, two, three = periods.run_digests(periods.find_runs(spark.createDataFrame(texts, "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 1, 1, 8, 2, 4000)
    known = {x: spark.range(1).select(F.sha2(F.lit(x), 256)).first()[0] for x in ("1,8,2\n", "x a b", "", "A a A a")}
    assert (one["runs_sha256"], one["collapsed_sha256"]) == (known["1,8,2\n"], known["x a b"])
    assert tuple(two)[1:6] == (0, None, None, None, None) and (two["runs_sha256"], two["collapsed_sha256"]) == (known[""], known["A a A a"])
    assert (three["runs_sha256"], three["collapsed_sha256"]) == (known[""], known[""])


def test_no_rows(spark):
    assert periods.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
