"""Document jobs against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from pedalstats.llm import contamination, mixing, paragraphs, passages, repeats, scoring, sharding, simhash

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, row string, n long"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact and near copies, shared passages, repeats, odd white space and one long text."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéßÑ", k=pick.randint(2, 7))) for _ in range(250)]
    prose = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    shared = [prose(90) for _ in range(4)]
    made = [f"{prose(pick.randint(1, 120))}\n{pick.choice(shared) if i % 3 == 0 else prose(30)}\n{prose(pick.randint(1, 40))}" for i in range(90)]
    near = [x.replace(" a", " Zz", 1) for x in made[:12]]
    return [*made, *made[:5], *near, None, "", " \t\n", "One", "ab " * 400, prose(9000), "\n\nTwo  words\x0b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], (None if i % 11 == 0 else f"s{i % 4 if i % 2 else 0}"), "x", "y", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, texts, empty):
    def fingerprint(text):
        words = WORD.findall(lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = np.array([fingerprint(t) for t in texts], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4, np.arange(len(texts))
    for _ in texts:
        label = np.array([label[row].min() for row in near])
    found = {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (int(p), int(c)) for i, (p, c) in enumerate(zip(prints, label, strict=True))}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(label.tolist())
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_strings(docs, texts, empty):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[p : p + 400] for t in raw for p in range(len(t) - 399))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for p in range(len(text) - 399):
            if seen[text[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        spans = sum(1 for k, x in enumerate(gone) if x and (k == 0 or not gone[k - 1]))
        left = hashlib.sha256(bytes(b for b, x in zip(text, gone, strict=True) if not x)).hexdigest()
        assert found[i] == (len(text), sum(gone), spans, left)
    assert repeats.remove_repeats(empty).count() == 0


def test_multikey_order():
    pick = np.random.default_rng(1)
    keys = [pick.integers(0, 9, 60_000), pick.integers(0, 50, 60_000)]
    order = repeats.multikey_order(keys)
    assert sorted(order) == list(range(60_000))
    both = keys[0][order] * 100 + keys[1][order]
    assert (np.diff(both) >= 0).all()


def test_repeated_paragraphs(docs, texts, empty):
    lines = [
        ((i, k), {tuple(w[j : j + 5]) for j in range(len(w) - 4)})
        for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if len(w := WORD.findall(lower(line))) >= 5
    ]
    label = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if label[a] != label[b] and len(lines[a][1] & lines[b][1]) >= 0.8 * len(lines[a][1] | lines[b][1]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    sizes = collections.Counter(label)
    want = {lines[a][0]: lines[label[a]][0] for a in range(len(lines)) if sizes[label[a]] > 1}
    rows = paragraphs.repeated_paragraphs(docs, least_words=5).collect()
    assert {(r["doc_id"], r["line"]): (r["group_doc_id"], r["group_line"]) for r in rows} == want
    assert sum(not r["removed"] for r in rows) == len(set(want.values()))
    assert paragraphs.repeated_paragraphs(empty).count() == 0


def test_short_lines_are_paragraphs(spark):
    rows = [(1, "one two three four five\nonly four words here"), (2, "only four words here\nOne two  three four five"), (3, "one two three four six")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"), least_words=5).collect()
    assert {(r["doc_id"], r["line"], r["group_doc_id"], r["group_line"], r["removed"]) for r in found} == {(1, 0, 1, 0, False), (2, 1, 1, 0, True)}


def test_wrapped_passages_are_paragraphs(spark):
    """One made-up passage in lines of six words, after different beginnings; single short lines repeat too."""
    passage = "\n".join(" ".join(f"w{i * 6 + j}" for j in range(6)) for i in range(8))
    rows = [(1, f"a heading of five words\n\n{passage}"), (2, f"x y\n{passage}\n{'end ' * 30}"), (3, f"a heading of five words\n{'other words here ' * 9}")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Four lines make 20 words, so a paragraph begins at each of the first five lines.
    assert {(r["doc_id"], r["line"], r["last_line"], r["removed"]) for r in found} == {
        (d, first + i, first + i + 3, d == 2) for d, first in ((1, 2), (2, 1)) for i in range(5)
    }


def test_overlapping_paragraphs_do_not_repeat_each_other(spark):
    """A made-up text in short lines, once as such and once in two equal rows."""
    text = "a\nb\n" + " ".join(f"x{i}" for i in range(15)) + "\n" + " ".join(f"y{i}" for i in range(15))
    once = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert paragraphs.repeated_paragraphs(once).count() == 0
    twice = paragraphs.repeated_paragraphs(once.unionByName(once)).collect()
    assert sorted((r["line"], r["removed"]) for r in twice)[:2] == [(0, False), (0, True)]


def test_passages_inside_longer_paragraphs(spark, tmp_path):
    """One made-up passage of 50 words in the middle of long lines, broken differently; 24 words repeat too."""
    passage = [f"w{i}" for i in range(50)]
    around = {d: [f"{d}x{i}" for i in range(300)] for d in range(1, 5)}
    rows = [
        (1, " ".join(around[1][:200] + passage + around[1][200:])),
        (2, "short\n" + " ".join(around[2] + passage[:30]) + "\n" + " ".join(passage[30:] + around[2]).upper()),
        (3, " ".join(around[3] + passage[:24])),
        (4, "go round " * 200),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in passages.repeated_passages(docs.unionByName(docs)).collect()}
    assert {d: (r["group_doc_id"], r["group_line"], r["removed"]) for d, r in found.items()} == {1: (1, 0, False), 2: (1, 0, True)}
    for d, begin in ((1, 200), (2, 301)):
        assert begin <= found[d]["first_word"] and found[d]["first_word"] + found[d]["n_words"] <= begin + 50
        assert found[d]["n_words"] >= 25
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in passages.document_paragraphs(spark, str(tmp_path)).collect()} == {1, 2}


def test_hot_band_value_is_dealt_to_many_calls(spark):
    members = spark.range(400).selectExpr("id as same", "0 as band", "7L as value", "400L as n")
    rows = paragraphs.deal(members, block=10, call=100).collect()
    assert len(rows) == 400 * 40
    assert max(collections.Counter(r["call"] for r in rows).values()) <= 400
    met = collections.defaultdict(set)
    for r in rows:
        met[r["low"], r["high"]].add(r["same"])
    pairs = {(a, b) for group in met.values() for a in group for b in group}
    assert len(pairs) == 400 * 400


def test_benchmark_windows(spark, docs, texts, empty):
    items = [(1, " ".join(WORD.findall(texts[3])[5:30])), (2, "two WORDS"), (3, None), (None, "!!"), (10, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    windows = collections.defaultdict(set)
    for name, text in items:
        words = split(text)
        for k in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[k : k + 10])].add(str(name))
    found = {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(words[k : k + size])]
        assert found[i] == (len(words), len(hit), sorted(names))
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_shards(docs, texts, empty):
    rows = sharding.shard_rows(docs.unionByName(docs), ["doc_id", "text"], shards=7)
    places = [(r["shard"], r["slot"]) for r in rows.collect()]
    sizes = collections.Counter(s for s, _ in places)
    assert len(set(places)) == 2 * len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({slot for s, slot in places if s == shard} == set(range(n)) for shard, n in sizes.items())
    assert rows.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert sharding.shard_rows(empty, ["doc_id"]).count() == 0


def test_mix(docs, empty):
    rows = mixing.mix_counts(docs, block_words=16).collect()
    sources = collections.defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sources[r["source"]][0] += r["size"]
        sources[r["source"]][1] += r["taken"]
        sources[r["source"]][2] = r["target"]
    names = sorted(sources, key=lambda x: (x is None, x or ""))
    weights, left, targets = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, sum(v[0] for v in sources.values()), {}
    while True:  # share by weight, fix what is above its limit, share the rest again
        free = [n for n in names if n not in targets]
        share = {n: left * weights[n] / sum(weights[m] for m in free) for n in free}
        above = [n for n in free if share[n] > 3 * sources[n][0]]
        if not above:
            targets |= share
            break
        targets |= {n: 3 * sources[n][0] for n in above}
        left -= sum(3 * sources[n][0] for n in above)
    for name, (_, taken, target) in sources.items():
        assert target == pytest.approx(targets[name]) and abs(taken - target) <= 0.5
    mixed = mixing.mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r["text"])) for r in mixed.collect())
    assert words == sum(r["taken"] for r in rows)
    assert mixing.mix_counts(empty).count() == 0


def test_small_sources_reach_their_targets(spark):
    """Made-up sources of 10 to 5,000 words; what the shards take adds up to the same mix."""
    sizes = {"a": 5000, "b": 10, "c": 20, "d": 65, "e": 700}
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, text string")
    taken = {r["source"]: (r["taken"], r["target"]) for r in mixing.mix_counts(docs).collect()}
    assert all(abs(words - target) <= 0.5 for words, target in taken.values()) and taken["b"][0] == 30
    shards = mixing.mix_shards(docs, shards=4).collect()
    assert {r["shard"] for r in shards} == {0, 1, 2, 3}
    for source in sizes:
        assert sum(r["words"] for r in shards if r["source"] == source) == taken[source][0]
    assert all(600 < r["words"] < 2400 for r in shards if r["source"] == "a")  # about 1,300 each


def test_targets_of_equal_sources_add_up(spark):
    sized = spark.createDataFrame([(x, 100) for x in "abcd"], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    assert targets == pytest.approx({x: 400 * w / 13 for x, w in zip("abcd", (5, 2, 1, 5), strict=True)})


def test_scores(docs, texts, empty):
    import zlib

    tokens = [[*WORD.findall(lower(t or "")), "\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = collections.Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in scoring.score_texts(docs).collect()}
    for i, words in enumerate(tokens):
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        got = rows[i]
        assert (got["held_out"], got["n_tokens"], got["n_known"], got["train_tokens"]) == (held[i], len(words), sum(w in counts for w in words), total)
        assert got["base_score"] == pytest.approx(base) and got["score"] < 0
    assert scoring.score_texts(empty).count() == 0


def test_encoded_rows_are_no_larger_than_their_texts(docs, texts):
    rows = {r["doc_id"]: r for r in scoring.encode(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        length = len(WORD.findall(text or "")) + 1
        assert len(rows[i]["tokens"]) == length and len(rows[i]["classes"]) == 2 * length
    assert 0 < sum(r["words"] is not None for r in rows.values()) <= docs.rdd.getNumPartitions()


def test_training_does_not_depend_on_the_first_chunk(spark):
    parts = [spark.createDataFrame([(i, f"{a} {b} " * 40) for i in range(20)], "doc_id long, text string").coalesce(1) for a, b in (("red", "blue"), ("one", "two"))]
    one, two = map(scoring.encode, parts)
    weights = np.full(scoring.CLASSES + 1, 1 / (scoring.CLASSES + 1))
    assert np.allclose(scoring.train(one.unionByName(two), weights).flat(), scoring.train(two.unionByName(one), weights).flat())
