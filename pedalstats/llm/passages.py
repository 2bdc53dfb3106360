"""Passages that stand in several texts of a corpus, wherever in a text they begin.

Every text is known by some of its pieces of ``PIECE`` words: of every ``PIECE + 1`` consecutive pieces, the one
with the smallest hash (winnowing). The choice depends on the words alone, so two texts that share
``2 * PIECE`` words in a row also share a chosen piece, whatever stands around them and however their
lines break. Chosen pieces that overlap and come from the same first text make one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.paragraphs import lines_of, repeated_paragraphs
from pedalstats.llm.repeats import smallest
from pedalstats.sources.tables import read_table

PIECE = 25
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


def piece_hashes(words: pa.Array) -> np.ndarray:
    """A hash of the ``PIECE`` words from every word on that has as many."""
    coded = words.dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    hashes = names[coded.indices.to_numpy(zero_copy_only=False)]
    mixed = np.zeros(len(words) - PIECE + 1, np.uint64)
    for step in range(PIECE):
        mixed = mixed * MIX + hashes[step : step + len(mixed)]
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def chosen_pieces(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First words of the chosen pieces of texts that begin at ``starts``; the last of these is the end."""
    if len(hashes) <= PIECE:
        return np.zeros(0, np.int64)
    least = smallest((hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), PIECE + 1)
    inside = np.arange(len(least)) + 2 * PIECE <= np.repeat(starts[1:], np.diff(starts))[: len(least)]
    at = np.unique((least[inside] & LOW).astype(np.int64))
    # Words that go round in a short circle give equal pieces close to each other; one in half a piece is enough.
    _, first = np.unique(hashes[at] + (at // (PIECE // 2)).astype(np.uint64) * MIX, return_index=True)
    return at[np.sort(first)]


def _find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        rows, places, texts = lines_of(piece)
        words, begins = split_words(texts)
        if len(words) < 2 * PIECE:
            continue
        starts = np.append(begins[np.searchsorted(rows, np.arange(piece.num_rows))], begins[-1])
        hashes = piece_hashes(words)
        at = chosen_pieces(hashes, starts)
        owner = np.searchsorted(starts, at, side="right") - 1
        lines = [places[np.searchsorted(begins, x, side="right") - 1] for x in (at, at + PIECE - 1)]
        yield pa.RecordBatch.from_arrays(
            [
                piece["doc_id"].take(pa.array(owner)), piece["key"].take(pa.array(owner)), pa.array((at - starts[owner]).astype(np.int32)),
                *(pa.array(x.astype(np.int32)) for x in lines), pa.array(hashes[at].view(np.int64)),
            ],
            ["doc_id", "key", "word", "line", "last_line", "same"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage of ``docs`` (``doc_id``, ``text``) that another text holds too, and whether it should go.

    Passages of ``2 * PIECE`` words or more are found; each end is found to within ``PIECE`` words. A-Z count as a-z.

    Returns ``doc_id``, ``line`` and ``last_line`` (from 0), ``first_word`` (its place in the text, from 0),
    ``n_words``, ``group_doc_id`` and ``group_line`` (the first text with it, where it stays) and ``removed``.
    Equal rows count as one text.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text")
    found = keyed.mapInArrow(_find_pieces, "doc_id long, key long, word int, line int, last_line int, same long")
    equal = Window.partitionBy("same")
    shared = found.select(
        "*", F.min(F.struct("doc_id", "key", "word", "line")).over(equal).alias("first"), (F.min("key").over(equal) != F.max("key").over(equal)).alias("several")
    ).where("several")
    own = Window.partitionBy("doc_id", "key").orderBy("word", "same")
    goes_on = (F.col("word") <= F.lag("word").over(own) + PIECE) & (F.col("first.key") == F.lag("first.key").over(own))
    begins = F.when(goes_on, 0).otherwise(1)
    passages = shared.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    whole = passages.groupBy("doc_id", "key", "passage").agg(
        F.min("line").alias("line"), F.max("last_line").alias("last_line"), F.min("word").alias("first_word"),
        (F.max("word") + PIECE - F.min("word")).cast("long").alias("n_words"), F.min("first").alias("first"),
    )
    return whole.select(
        "doc_id", "line", "last_line", "first_word", "n_words", F.col("first.doc_id").alias("group_doc_id"), F.col("first.line").alias("group_line"),
        (F.col("key") != F.col("first.key")).alias("removed"),
    )


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate paragraphs of all documents, and the passages that repeat within longer paragraphs.

    Whole paragraphs have no ``first_word``.
    """
    docs = read_table(spark, data_dir, "documents")
    return repeated_paragraphs(docs).withColumn("first_word", F.lit(None).cast("int")).unionByName(repeated_passages(docs))
