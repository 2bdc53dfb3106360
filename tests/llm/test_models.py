"""Models and page reading on small inputs made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np

from pedalstats.llm import derivatives, dom, field, main_text, markov, offsets, permutation


def test_markov_counts_and_likelihoods_match_enumeration():
    chain = markov.start(np.full(5, 0.2), 3)
    chain.first = np.array([0.5, 0.3, 0.2])
    sequences, total, logs = [[0, 1, 2], [3], [4, 4, 1, 0]], np.zeros(27), []
    for seen in sequences:
        whole, counts = 0.0, np.zeros(27)
        for states in itertools.product(range(3), repeat=len(seen)):
            p = chain.first[states[0]] * chain.emit[seen[0], states[0]]
            for a, b, x in zip(states, states[1:], seen[1:], strict=False):
                p *= chain.step[a, b] * chain.emit[x, b]
            whole += p
            counts[states[0]] += p
            for a, b in zip(states, states[1:], strict=False):
                counts[3 + 3 * a + b] += p
            for x, a in zip(seen, states, strict=True):
                counts[12 + 3 * x + a] += p
        total += counts / whole
        logs.append(np.log10(whole))
    symbols, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    counts, likelihood = markov.expected(chain, symbols, lengths)
    assert np.allclose(counts, total) and np.isclose(likelihood, sum(logs))
    assert np.allclose(markov.likelihoods(chain, symbols, lengths), logs)


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F

    for size in (1, 2, 3, 10, 97, 1000):
        rows = spark.range(size).select(permutation.permute(F.col("id"), F.lit(size).cast("long"), F.lit(5)).alias("p"))
        assert sorted(r["p"] for r in rows.collect()) == list(range(size))


def test_page_blocks():
    page = dom.read_page(
        "<html lang=fr><title>A &amp; B</title><body><p>One<br>two<p>Three <b>x</b><script>if (a<b) '</p>'</script>"
        "<ul><li>i<li><a href='/x?a=1&amp;b'>ii</a></ul><!-- no -->1 < 2<table><tr><td>c<td>d</table>"
    )
    assert [b.text for b in page.blocks] == ["One two", "Three x", "i", "ii", "1 < 2", "c", "d"]
    assert (page.title, page.language, page.links) == ("A & B", "fr", ["/x?a=1&b"])
    assert dom.read_page(None).blocks == [] and dom.read_page("").blocks == []


def test_field_learns_from_neighbours():
    pick = np.random.default_rng(2)
    sequences = []
    for _ in range(200):  # label 1 between an opening and a closing sign; the signs alone are ambiguous inside
        a, b = sorted(pick.integers(0, 9, 2))
        labels = [int(a <= i <= b) for i in range(9)]
        sequences.append(([np.array([y if pick.random() < 0.85 else 1 - y]) for y in labels], labels))
    model = field.train(sequences[:150], 2)
    right = [x == y for features, labels in sequences[150:] for x, y in zip(model.decode(features), labels, strict=True)]
    assert np.mean(right) > 0.9
    assert model.decode([]) == []


def test_main_text_of_held_out_pages(spark):
    word = lambda i: f"Word{i} goes on and on, as words do."
    made = lambda i: (
        f"<nav><a href=/>{word(i)}</a></nav><article><h1>{word(i + 1)}</h1><p>{word(i + 2)}</p></article><footer>{word(i + 3)}</footer>",
        f"{word(i + 1)}\n{word(i + 2)}",
    )
    model = main_text.train_field(spark.createDataFrame([made(i) for i in range(40)], "html string, text string"))
    pages = spark.createDataFrame([(i, made(i)[0], "old") for i in range(100, 110)] + [(0, None, "old")], "page_id long, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages, model).collect()}
    assert found == {i: (made(i)[1], len(made(i)[1])) for i in range(100, 110)} | {0: ("", 0)}
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0


def test_derived_records_refer_to_their_response(spark):
    schema = "record_id string, target_uri string, warc_date string, http_header string, body string, payload_digest string, more int"
    head, long = "HTTP/1.1 200 OK\r\nX: y\r\n", "word " * 200_000
    rows = [  # the second page was not UTF-8, so its digest is not that of the decoded text; the third comes twice
        ("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", head, "<title>T</title><p>Hi", None, 1),
        ("<urn:uuid:2>", "http://b/", "2024-01-01T00:00:00Z", head, "<p>caf\u00e9", "sha1:OWNDIGEST", 1),
        *[("<urn:uuid:3>", "http://c/", None, None, f"<p>{long}", None, 1)] * 2,
        (None,) * 7,
    ]
    responses = spark.createDataFrame(rows, schema)
    found = derivatives.derive_records(responses).collect()
    assert len(found) == 10 and len({r["record_id"] for r in found}) == 8
    of = lambda n, kind: next(r for r in found if r["refers_to"] == f"<urn:uuid:{n}>" and r["warc_type"] == kind)
    meta, text = of(1, "metadata"), of(1, "conversion")
    assert meta["related_to"] == text["record_id"] and f"conversion-record: {text['record_id']}\r\n" in meta["block"] and text["block"] == "Hi"
    assert "source-header: X: y\r\n" in meta["block"] and derivatives.digest(rows[0][4].encode()) in meta["block"]
    assert "source-payload-digest: sha1:OWNDIGEST\r\n" in of(2, "metadata")["block"] and of(2, "conversion")["source_payload_digest"] == "sha1:OWNDIGEST"
    assert of(3, "conversion")["block"] == long.strip()
    for r in found:
        assert r["block_digest"] == derivatives.digest(r["block"].encode()) and r["content_length"] == len(r["block"].encode())
        assert f"WARC-Refers-To: {r['refers_to']}\r\n" in r["header"]
    assert derivatives.derive_records(responses.limit(0)).count() == 0


def test_running_totals_do_not_depend_on_bucket_contents(spark):
    values = [(i % 7, i) for i in range(200)] + [(None, 5)] * 3
    for buckets in (1, 5, 1024):
        rows = offsets.with_offsets(spark.createDataFrame(values, "k int, v long"), "v", ["k", "v"], buckets=buckets).collect()
        end = 0
        for r in sorted(rows, key=lambda r: (r["offset"], r["v"])):
            assert r["offset"] == end and r["total"] == sum(v for _, v in values)
            end += r["v"]
