"""Benchmark decontamination: find the word windows of test items in documents by Wu-Manber search.

Test items are the stated query set. They are handled in blocks of bounded size: each block is
broadcast, and one pass over the documents searches all of its windows at once. A table of shifts
over pairs of words skips places where no window can end, a bucket per final pair selects the
windows that may end there, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.offsets import with_offsets
from pedalstats.sources.store import new_run_dir, store
from pedalstats.sources.tables import read_table

WINDOW = 10
#: Bytes of item text in a broadcast block (an item is never split).
BLOCK_BYTES = 4_000_000

#: Digits, letters and non-ASCII bytes make words, A-Z as a-z; all else separates them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class WindowSearch:
    """Wu-Manber tables for windows of one length, over word numbers."""

    def __init__(self, windows: dict[tuple[int, ...], set[str]], length: int, n_words: int):
        self.length, self.n_words, self.width = length, n_words + 1, min(2, length)
        self.far = length - self.width + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, list[tuple[list[int], set[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.width - 1, length):
                block = self.block(window, end)
                self.shift[block] = min(self.shift.get(block, self.far), length - 1 - end)
            self.buckets[self.block(window, length - 1)].append((list(window), items))

    def block(self, words: tuple[int, ...], end: int) -> int:
        return words[end] if self.width == 1 else words[end - 1] * self.n_words + words[end]

    def find(self, words: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence in ``words``."""
        blocks = words.copy()
        if self.width == 2:
            blocks[1:] = words[:-1] * self.n_words + words[1:]
        blocks, plain = blocks.tolist(), words.tolist()
        at, length, shift, far = self.length - 1, self.length, self.shift, self.far
        while at < len(plain):
            skip = shift.get(blocks[at], far)
            if skip:
                at += skip
                continue
            found = plain[at - length + 1 : at + 1]
            for window, items in self.buckets[blocks[at]]:
                if window == found:
                    yield at - length + 1, items
            at += 1


def _tables(names: list[str], texts: list[str], window: int) -> tuple[pa.Array, list[WindowSearch]]:
    words, starts = split_words(pa.array(texts, pa.string()), WORD_BYTES)
    coded = words.dictionary_encode()
    numbers = coded.indices.to_pylist()
    windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for name, low, high in zip(names, starts[:-1], starts[1:], strict=True):
        length = min(window, int(high - low))
        for at in range(int(low), int(high) - length + 1 if length else int(low)):
            windows[length][tuple(numbers[at : at + length])].add(name)
    return coded.dictionary, [WindowSearch(w, n, len(coded.dictionary) + 1) for n, w in sorted(windows.items())]


def _search(block, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds one block's occurrences to what earlier blocks found in each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, searches = _tables(*block.value, window)
        for piece in pieces(batches):
            words, starts = split_words(piece["text"], WORD_BYTES)
            known = pc.fill_null(pc.index_in(words, vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False)
            # A word that no window has stands between texts, so no occurrence spans two of them.
            n, gaps = piece.num_rows, starts[1:]
            line = np.insert(known.astype(np.int64), gaps, len(vocabulary))
            begins = starts[:-1] + np.arange(n)
            hits = [np.array(h or [], dtype=np.int64).tolist() for h in piece["hits"].to_pylist()]
            items = [set(x or ()) for x in piece["items"].to_pylist()]
            for search in searches:
                for at, names in search.find(line):
                    row = int(np.searchsorted(begins, at, side="right")) - 1
                    hits[row] += [at - int(begins[row]), at - int(begins[row]) + search.length]
                    items[row] |= names
            hits = [merged(h) for h in hits]
            columns = {
                "row": piece["row"],
                "text": piece["text"],
                "n_words": pa.array(np.diff(starts), pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.int64())),
                "n_hit": pa.array([sum(h[1::2]) - sum(h[::2]) for h in hits], pa.int64()),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def merged(spans: list[int]) -> list[int]:
    """Start, end, start, end ... of the union of such spans."""
    out: list[int] = []
    for low, high in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and low <= out[-1]:
            out[-1] = max(out[-1], high)
        else:
            out += [low, high]
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``n_words``, ``n_hit``, ``hits`` and ``items``.

    A window is ``window`` consecutive words of an item; a shorter item is one window. ``hits``
    lists start and end of the runs of words inside occurrences, ``items`` the sorted ids of the
    items with occurring windows. A null text or item text has no words; a null item id reads as
    an empty name. Repeated rows are searched and returned each; items with one id count once.
    Without any item word, nothing is hit.
    """
    spark = docs.sparkSession
    named = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("item_text")
    ).withColumn("bytes", F.octet_length("item_text"))
    placed = with_offsets(named, "bytes", ["item", "item_text"]).withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES))
    last = placed.agg(F.max("block")).first()[0] or 0
    found = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hits"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
    )
    folder = new_run_dir(spark, "contamination")
    for number in range(last + 1):
        if number:  # what earlier blocks found is stored, so that a lost executor costs one pass at most
            found = store(found, folder, f"block-{number}")
        rows = placed.where(F.col("block") == number).select("item", "item_text").collect()
        block = spark.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
        found = found.mapInArrow(_search(block, window), found.schema)
    return found.drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words inside benchmark windows and the items that they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
