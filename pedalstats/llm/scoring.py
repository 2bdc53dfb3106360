"""Language-model scoring with a hidden Markov model trained on the whole corpus.

The latent states emit word classes: words share ``CLASSES`` hash classes, and within its class a
word has the share that its corpus count gives it, so every word has a probability of its own while
the model keeps a fixed size. Texts are held as word numbers; each chunk of texts has a small dictionary.
Only dictionaries are shuffled to count words, never single tokens: a word has one row per chunk.
Baum-Welch counts are summed over all partitions in each round, until the likelihood stops rising.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.llm.batches import joined_bytes, pieces, split_words
from pedalstats.llm.markov import Chain, expected, improved, likelihoods, start, unflat
from pedalstats.sources.store import new_run_dir, store
from pedalstats.sources.tables import read_table

STATES = 8
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
CHUNK_BYTES = 8_000_000
#: Training ends when a round raises the log10 likelihood by less than this for each token.
LEAST_GAIN = 1e-4
FOLDS, HELD_OUT = 7, 2
#: The token after the last word; a line feed can be no word.
END = np.uint64(xxhash.xxh64_intdigest(b"\n")).astype(np.int64)

#: One row a text; the first text of each chunk also carries the chunk's dictionary.
ENCODED = "chunk long, doc_id long, held boolean, tokens array<int>, classes binary, words array<long>, counts array<int>"


def classes(words: np.ndarray) -> np.ndarray:
    """The class of each word hash; the end token has the last one to itself."""
    return np.where(words == END, CLASSES, (words.view(np.uint64) >> np.uint64(64 - CLASS_BITS)).astype(np.int64))


def encode(docs: DataFrame) -> DataFrame:
    """Every text as word numbers of its chunk's dictionary (``tokens``) and as 16-bit word classes.

    The dictionary holds word hashes and training counts. Rows are no larger than their texts, the
    first of a chunk apart, so batches of rows stay small however many chunks a file holds.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.crc32(key) % FOLDS == HELD_OUT).alias("held"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=CHUNK_BYTES):
            words, starts = split_words(piece["text"])
            coded = words.dictionary_encode()
            hashes = [xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()]
            names = np.append(np.array(hashes, np.uint64).view(np.int64), END)
            tokens = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int32), starts[1:], len(names) - 1)
            ends = (starts + np.arange(len(starts))).astype(np.int32)
            known = ~np.repeat(piece["held"].to_numpy(zero_copy_only=False), np.diff(ends))
            counts = np.bincount(tokens[known], minlength=len(names)).astype(np.int32)
            ids = piece["doc_id"]
            chunk = xxhash.xxh64_intdigest(repr((ids[0].as_py(), ids[-1].as_py(), len(ids))).encode() + counts.tobytes() + names.tobytes())
            shown = classes(names).astype(np.uint16)[tokens]
            first = pa.array([0, *[None] * (len(ids) - 1), len(names)], pa.int32())
            columns = {
                "chunk": np.full(len(ids), chunk, np.uint64).view(np.int64), "doc_id": ids, "held": piece["held"],
                "tokens": pa.ListArray.from_arrays(ends, tokens),
                "classes": pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(2 * ends), pa.py_buffer(shown)]),
                "words": pa.ListArray.from_arrays(first, names), "counts": pa.ListArray.from_arrays(first, counts),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, ENCODED)


def train(texts: DataFrame, weights: np.ndarray) -> Chain:
    """States trained by Baum-Welch rounds over all training texts until the likelihood stops rising."""
    chain, reached = start(weights, STATES), -np.inf
    rows = texts.where(~F.col("held")).select("classes")
    while True:
        shared = texts.sparkSession.sparkContext.broadcast(chain.flat())

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # The last two places hold the log10 likelihood and the tokens.
            now, total = unflat(shared.value.astype(np.float32), STATES), np.zeros(len(shared.value) + 2)
            for piece in pieces(batches, "classes"):
                whole, starts = joined_bytes(piece["classes"])
                symbols = np.frombuffer(whole, np.uint16)
                counts, likelihood = expected(now, symbols, np.diff(starts) // 2)
                total += np.concatenate([counts, [likelihood, len(symbols)]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

        sums = rows.mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(shared.value) + 2)
        counts[sums["place"]] = sums["n"]
        chain, now = improved(counts[:-2], weights, STATES), counts[-2] / max(1.0, counts[-1])
        if now - reached < LEAST_GAIN:
            return chain
        reached = now


def score_texts(docs: DataFrame) -> DataFrame:
    """``score`` (log10 probability of the text under the model) and a count-based ``base_score`` for every row.

    Texts whose doc_id has remainder ``HELD_OUT`` in its checksum are scored but not learned from. A
    null or empty text is the end token alone. A null doc_id is learned from. Repeated rows count and
    are scored each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "scoring")
    texts = store(encode(docs), folder, "texts")
    entries = texts.where(F.col("words").isNotNull()).select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).select(
        "chunk", "place", F.col("entry.words").alias("word"), F.col("entry.counts").cast("long").alias("n")
    )
    word = Window.partitionBy("word")
    kind = F.when(F.col("word") == F.lit(int(END)), F.lit(CLASSES)).otherwise(F.shiftrightunsigned("word", 64 - CLASS_BITS).cast("int"))
    counted = store(
        entries.select(
            "chunk", "place", kind.alias("class"), F.sum("n").over(word).alias("count"),
            (F.row_number().over(word.orderBy("chunk")) == 1).alias("first"),
        ),
        folder, "counts",
    )
    new = F.when(F.col("first") & (F.col("count") > 0), F.col("count"))
    totals = counted.groupBy("class").agg(F.coalesce(F.sum(new), F.lit(0)).alias("tokens"), F.count(new).alias("kinds")).toPandas()
    tokens, kinds = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    tokens[totals["class"]], kinds[totals["class"]] = totals["tokens"], totals["kinds"]
    everything = max(1.0, tokens.sum())
    chain = train(texts, tokens / everything)
    shared = spark.sparkContext.broadcast((chain.flat(), tokens, kinds))

    def run(texts: pa.Table, dictionary: pa.Table) -> pa.Table:
        flat, tokens, kinds = shared.value
        place = dictionary["place"].to_numpy()
        count, words = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], words[place] = dictionary["count"].to_numpy(), dictionary["class"].to_numpy()
        share = np.where(words == CLASSES, 0.0, np.log10((count + 1) / (tokens[words] + kinds[words] + 1)))
        base = np.log10((count + 1) / (tokens.sum() + kinds.sum() + 1))
        lists = texts["tokens"].combine_chunks()
        ids, lengths = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "doc_id": texts["doc_id"], "held_out": texts["held"], "n_tokens": lengths,
                "n_known": np.add.reduceat((count > 0)[ids].astype(np.int64), begins),
                "train_tokens": np.full(len(lengths), int(tokens.sum())),
                "base_score": np.add.reduceat(base[ids], begins),
                "score": np.add.reduceat(share[ids], begins) + likelihoods(unflat(flat, STATES), words[ids], lengths),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = texts.select("chunk", "doc_id", "held", "tokens").groupBy("chunk")
    return scored.cogroup(counted.select("chunk", "place", "class", "count").groupBy("chunk")).applyInArrow(run, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and base scores of every document."""
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
