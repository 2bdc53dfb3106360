"""Rank all documents for many short queries at once, sharing the work that queries have in common.

Terms that several queries hold together are summed once per document. The sums form a graph: the
lowest nodes are single terms, each further node adds two nodes, and a query adds the few nodes that
its terms were merged into. The queries are the stated set: they are handled in blocks of bounded size,
each broadcast to one pass over the documents. A task keeps only the best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.contamination import WORD_BYTES
from pedalstats.llm.offsets import with_offsets
from pedalstats.sources.tables import read_table

#: Bytes of query text in a broadcast block (a query is never split).
BLOCK_BYTES = 1_000_000
#: Numbers held at once while documents are scored.
HELD = 8_000_000
#: Groups in which a query's best documents are first compared.
SALTS = 64
#: Weight of the text length in a score, in percent.
LENGTH_SHARE = 25


@dataclass
class SharedSums:
    """Nodes of the graph and what each query adds up."""

    leaves: list[tuple[int, int]]  #: term and how often it counts
    rounds: list[np.ndarray]  #: rows of two nodes; each round numbers its nodes after all earlier ones
    queries: list[list[int]]  #: nodes of each query


def shared_sums(queries: list[Counter]) -> SharedSums:
    """Merge terms that two or more queries have in common, round by round.

    A query lists its terms from the most to the least shared, so what queries have in common tends
    to stand side by side. Every pair of neighbours that at least two queries hold becomes a node.
    """
    held = Counter(leaf for q in queries for leaf in q.items())
    leaves = sorted(held, key=lambda leaf: (-held[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(leaves)}
    lists, rounds, size = [sorted(number[leaf] for leaf in q.items()) for q in queries], [], len(leaves)
    while True:
        pairs = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:]))
        merged: dict[tuple[int, int], int] = {}
        for nodes in lists:
            at = 0
            while at < len(nodes) - 1:
                pair = (nodes[at], nodes[at + 1])
                # The pair after this one has its turn first if more queries hold it.
                if pairs[pair] > 1 and (at + 2 == len(nodes) or pairs[pair] >= pairs[nodes[at + 1], nodes[at + 2]]):
                    nodes[at : at + 2] = [merged.setdefault(pair, size + len(merged))]
                at += 1
        if not merged:
            return SharedSums(leaves, rounds, lists)
        rounds.append(np.array(list(merged)))
        size += len(merged)


def _term_counts(piece: pa.RecordBatch, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text, term and count of every known term in a text."""
    words, starts = split_words(piece["text"], WORD_BYTES)
    terms = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(piece.num_rows), np.diff(starts))
    known = terms >= 0
    keys, counts = np.unique(rows[known] * len(vocabulary) + terms[known], return_counts=True)
    return np.diff(starts), keys // max(1, len(vocabulary)), keys % max(1, len(vocabulary)), counts


def _count(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents per known term; documents with a word come as term -1, their words as -2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.string())
        held, docs, words = np.zeros(len(known), dtype=np.int64), 0, 0
        for piece in pieces(batches):
            sizes, _, terms, _ = _term_counts(piece, known)
            held += np.bincount(terms, minlength=len(known))
            docs, words = docs + int((sizes > 0).sum()), words + int(sizes.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([some, [-1, -2]]), "n": np.concatenate([held[some], [docs, words]])})

    return run


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query, from rows of query, score and document."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def _score(block, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, sums, weights, n_docs, n_words = block.value
        known, n_queries = pa.array(terms, pa.string()), len(sums.queries)
        leaf_terms = np.array([t for t, _ in sums.leaves], dtype=np.int64)
        leaf_weights = np.array([weights[t] * times for t, times in sums.leaves], dtype=np.int64)
        n_nodes = len(sums.leaves) + sum(map(len, sums.rounds))
        added = np.concatenate([np.array(q, dtype=np.int64) for q in sums.queries])
        begins = np.concatenate([[0], np.cumsum([len(q) for q in sums.queries])])[:-1]
        step = max(1, HELD // (n_nodes + len(added) + len(known)))
        best, least = np.empty((0, 3), dtype=np.int64), np.ones(n_queries, dtype=np.int64)
        for piece in pieces(batches):
            ids = piece["doc_id"].to_numpy()
            sizes, rows, columns, counts = _term_counts(piece, known)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // max(1, n_words)
            part = 1_000_000_000 * counts // (1000 * counts + 12 * length[rows])
            for low in range(0, piece.num_rows, step):
                here = slice(*np.searchsorted(rows, [low, low + step]))
                width = min(step, piece.num_rows - low)
                by_term = np.zeros((len(known), width), dtype=np.int64)
                by_term[columns[here], rows[here] - low] = part[here]
                nodes = np.empty((n_nodes, width), dtype=np.int64)
                end = len(leaf_terms)
                nodes[:end] = by_term[leaf_terms] * leaf_weights[:, None]
                for pairs in sums.rounds:
                    nodes[end : end + len(pairs)] = nodes[pairs[:, 0]] + nodes[pairs[:, 1]]
                    end += len(pairs)
                scores = np.add.reduceat(nodes[added], begins, axis=0)
                query, doc = np.nonzero(scores >= least[:, None])
                best = _best(np.concatenate([best, np.stack([query, scores[query, doc], ids[low + doc]], axis=1)]), k)
                # A document must reach the k-th best so far.
                last = np.flatnonzero(np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) == k - 1)
                least[best[last, 0]] = best[last, 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[:, i]) for i in range(3)], ["query", "score", "doc_id"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z as a-z. Rare terms weigh more, and
    each further occurrence in a document adds less, the longer the document the less. Scores are whole
    numbers, so their order does not depend on how sums are grouped. Documents that score 0 are left
    out; ties go to the smaller ``doc_id`` (a whole number, not null). Null texts have no terms. Query
    rows equal in ``item_id`` and ``text`` count once.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("item_text")).distinct()
    sized = asked.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("key"), "*").withColumn("bytes", F.octet_length("item_text"))
    placed = with_offsets(sized, "bytes", ["key", "item_text"]).withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES))
    texts, schema = docs.select(F.col("doc_id").cast("long"), "text"), "query long, score long, doc_id long"
    name = f"item_id {asked.schema['item_id'].dataType.simpleString()}"
    out = spark.createDataFrame([], f"{name}, rank int, doc_id long, score long")
    for number in range((placed.agg(F.max("block")).first()[0] or 0) + 1):
        rows = placed.where(F.col("block") == number).select("item_id", "item_text").collect()
        words, starts = split_words(pa.array([r[1] for r in rows], pa.string()), WORD_BYTES)
        coded = words.dictionary_encode()
        terms = coded.indices.to_numpy()
        counted = [Counter(terms[a:b].tolist()) for a, b in zip(starts, starts[1:])]
        asking = [i for i, c in enumerate(counted) if c]
        if not asking:
            continue
        vocabulary = coded.dictionary.to_pylist()
        held = texts.select("text").mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)), "term long, n long")
        found = {r["term"]: r["n"] for r in held.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_words = found.get(-1, 0), found.get(-2, 0)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(vocabulary))]
        block = spark.sparkContext.broadcast((vocabulary, shared_sums([counted[i] for i in asking]), weights, n_docs, n_words))
        best = texts.mapInArrow(_score(block, k), schema)
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(q, rows[i][0]) for q, i in enumerate(asking)], f"query long, {name}")
        out = out.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each test item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
