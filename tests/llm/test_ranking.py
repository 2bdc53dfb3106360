"""Ranked documents against a plain score of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pedalstats.llm import ranking


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranks(docs, items, k):
    counted = {d: Counter(terms(text)) for d, text in docs}
    full = {d: c for d, c in counted.items() if c}
    n, total = len(full), sum(c.total() for c in full.values())
    held = Counter(t for c in full.values() for t in c)
    ranks = set()
    for item, text in items:
        scores = []
        for d, c in full.items():
            m = 100 - 25 + (25 * c.total() * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text)
            )
            if score > 0:
                scores.append((-score, d))
        ranks |= {(item, at + 1, d, -s) for at, (s, d) in enumerate(sorted(scores)[:k])}
    return ranks


@pytest.mark.parametrize("block", [ranking.BLOCK_BYTES, 300])
def test_ranks_equal_plain_scores(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranking, "HELD", 5000)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["É", "Été", "THE", "the", "9"]

    def text(most):
        return draw.choice([" ", ", ", "\n#"]).join(draw.choice(words[: draw.choice([8, 65])]) for _ in range(draw.randrange(most)))

    docs = [(i, text(60)) for i in range(300)]
    docs += [(300 + i, docs[i % 3][1]) for i in range(60)] + [(400, None), (401, ""), (402, "?!"), (403, "w1 " * 4000)]
    phrases = [text(9) for _ in range(6)]  # what items have in common
    items = [(f"i{i}", " ".join(draw.choice(phrases) for _ in range(3)) + " " + text(6)) for i in range(25)]
    items += [("none", None), ("empty", "--"), ("unknown", "nowhere"), ("long", "w1 w2 " * 50)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id string, text string")
    got = ranking.rank_documents(frame, asked, k=7).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_ranks(docs, items, 7)


def test_shared_terms_are_added_once():
    queries = [Counter({1: 1, 2: 1, 3: 2, 4: 1, 10 + i: 1}) for i in range(8)] + [Counter({1: 1, 3: 1})]
    sums = ranking.shared_sums(queries)
    parts = [Counter([leaf]) for leaf in sums.leaves]
    for pairs in sums.rounds:
        parts += [parts[a] + parts[b] for a, b in pairs]
    for query, nodes in zip(queries, sums.queries):
        assert sum((parts[n] for n in nodes), Counter()) == Counter(query.items())
    assert sum(map(len, sums.queries)) + sum(map(len, sums.rounds)) == 18 + 3  # 42 terms without sharing


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c}, text string") for c in ("doc_id long", "item_id string"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    for pair in ((docs, items), (some[0], items), (docs, some[1])):
        assert ranking.rank_documents(*pair).count() == 0
