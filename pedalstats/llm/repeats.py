"""Removal of long byte strings that occur more than once, by sorting suffixes.

A position is a repeat if its next ``LENGTH`` bytes also start elsewhere. Sorting every suffix of a
corpus would move each text hundreds of times over, so suffixes are first told apart by content:

1. Every stretch of ``LENGTH`` bytes is known by the ``GRAM`` bytes in it with the smallest hash.
   Neighbouring stretches that share this anchor form a run. Equal stretches have equal anchors, so a
   run whose anchor text occurs once holds no repeat, and a run that occurs twice as a whole is one.
2. What is left, runs with a known anchor in new surroundings, is sorted. Each suffix is its leading
   bytes and a hash of its first ``LENGTH`` bytes. Sampled splitters range-partition the suffixes,
   each bucket sorts its own by multikey quicksort, and neighbours are compared, also across the
   borders of buckets, over which equal suffixes may spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.llm.batches import joined_bytes, pieces
from pedalstats.sources.store import new_run_dir, write_parquet
from pedalstats.sources.tables import read_table

LENGTH = 400
GRAM = 256  # a power of two
LEAD = 4
#: Suffixes that one task sorts.
BUCKET = 1_500_000
MIX = 0x9E3779B97F4A7C15


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def runs(whole: bytes, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position of every run of stretches with one anchor, and the anchor's position."""
    none = np.zeros(0, np.int64)
    if len(whole) < length:
        return none, none, none
    values, factor, span = np.frombuffer(whole, np.uint8).astype(np.uint64) * np.uint64(MIX), 0x100000001B3, 1
    while span < GRAM:
        values = values[:-span] * np.uint64(factor) + values[span:]
        factor, span = factor * factor % 2**64, 2 * span
    values = (values * np.uint64(MIX)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    anchors = (smallest(values, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int64)
    for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if high - low >= length:
            inside[low : high - length + 1] = 1
    anchors = np.where(inside[:-1] == 1, anchors, -1)
    begins = np.flatnonzero(np.diff(anchors, prepend=-2))
    ends = np.append(begins[1:], len(anchors)) - 1
    full = anchors[begins] >= 0
    return begins[full], ends[full], anchors[begins[full]]


def signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def find_runs(keyed: DataFrame) -> DataFrame:
    """The runs of every text: ``key``, ``low``, ``high``, hash of the anchor's text and of the whole run's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            whole, starts = joined_bytes(piece["text"])
            low, high, anchor = runs(whole, starts)
            owner = np.searchsorted(starts, low, side="right") - 1
            h = xxhash.xxh64_intdigest
            # The place of the anchor in the run is part of the run's hash: equal runs are equal stretch by stretch.
            bodies = [h(whole[a : b + LENGTH], c - a) for a, b, c in zip(low.tolist(), high.tolist(), anchor.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    piece["key"].take(pa.array(owner)), pa.array((low - starts[owner]).astype(np.int32)), pa.array((high - starts[owner]).astype(np.int32)),
                    signed([h(whole[c : c + GRAM]) for c in anchor.tolist()]), signed(bodies),
                ],
                ["key", "low", "high", "anchor", "body"],
            )

    return keyed.select("key", "text").mapInArrow(run, "key long, low int, high int, anchor long, body long")


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes and maximal runs removed, and the hash of what is left, for spans of repeated positions."""
    kept, removed, count, at = hashlib.sha256(), 0, 0, 0
    for low, high in sorted(spans):
        if low > at or not count:
            kept.update(text[at:low])
            count, at = count + 1, low
        removed += max(0, high + LENGTH - at)
        at = max(at, high + LENGTH)
    kept.update(text[at:])
    return removed, count, kept.hexdigest()


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
SPANS = "array<struct<low:int,high:int>>"


def _results(texts: pa.Array, spans: list[list[tuple[int, int]]]) -> list[pa.Array]:
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    done = [cut(t, s) for t, s in zip(raw, spans, strict=True)]
    return [pa.array([len(t) for t in raw], pa.int64()), *(pa.array([x[i] for x in done], pa.int64()) for i in (0, 1)), pa.array([x[2] for x in done], pa.string())]


def _pairs(column: pa.Array) -> list[list[tuple[int, int]]]:
    return [[(x["low"], x["high"]) for x in row or ()] for row in column.to_pylist()]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of open runs, and of one example of each repeated run with the same anchor."""
    h = xxhash.xxh64_intdigest
    for piece in pieces(batches):
        for key, text, seek, show in zip(piece["key"].to_pylist(), piece["text"].cast(pa.binary()).to_pylist(), _pairs(piece["seek"]), _pairs(piece["show"]), strict=True):
            for spans, asks in ((seek, True), (show, False)):
                at = [p for low, high in spans for p in range(low, high + 1)]
                if at:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int.from_bytes(text[p : p + LEAD], "big", signed=True) for p in at], pa.int32()), signed([h(text[p : p + LENGTH]) for p in at]),
                            pa.array(np.full(len(at), key, np.int64)), pa.array(at, pa.int32()), pa.array(np.full(len(at), asks)),
                        ],
                        ["lead", "rest", "key", "at", "asks"],
                    )


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted order by several keys: three-way quicksort that turns to the next key only among equals."""
    order = np.arange(len(keys[0]))
    parts = [(0, len(order), 0)]
    while parts:
        low, high, level = parts.pop()
        if high - low < 2 or level == len(keys):
            continue
        here = order[low:high]
        values = keys[level][here]
        if len(here) <= 1 << 14:
            order[low:high] = here[np.lexsort([k[here] for k in keys[:level:-1]] + [values])]
            continue
        pivot = np.sort(values[:: len(values) // 64])[32]
        less, more = values < pivot, values > pivot
        same = ~less & ~more
        order[low:high] = np.concatenate([here[less], here[same], here[more]])
        a, b = low + int(less.sum()), high - int(more.sum())
        parts += [(low, a, level), (a, b, level + 1), (b, high, level)]
    return order


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the suffixes of one bucket, and the bucket's first and last suffix for its neighbours."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    lead, rest = table["lead"].to_numpy(), table["rest"].to_numpy()
    order = multikey_order([lead, rest])
    same = (np.diff(lead[order]) == 0) & (rest[order][1:] == rest[order][:-1])
    again = np.append(same, False) | np.insert(same, 0, False)
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    asks = table["asks"].to_numpy()[order]
    out = np.flatnonzero(again & asks | edge)
    found = table.take(pa.array(order[out])).append_column("again", pa.array(again[out])).append_column("edge", pa.array(edge[out]))
    yield from found.combine_chunks().to_batches()


def find_repeats(suffixes: DataFrame, count: int) -> DataFrame:
    """``key`` and ``at`` of the asking suffixes, of ``count`` in all, that equal another one."""
    buckets = max(1, -(-count // BUCKET), suffixes.sparkSession.sparkContext.defaultParallelism)
    dealt = suffixes.repartitionByRange(buckets, "lead", "rest", "key", "at")
    schema = "lead int, rest long, key long, at int, asks boolean, again boolean, edge boolean"
    found = dealt.mapInArrow(_neighbours, schema)
    borders = Window.partitionBy("lead", "rest")
    across = found.where("edge and not again").withColumn("n", F.count("*").over(borders))
    # An edge that is alone in its bucket may equal suffixes that were found again in the next bucket.
    known = found.where("edge and again").select("lead", "rest").distinct().withColumn("known", F.lit(True))
    late = across.join(known, ["lead", "rest"], "left").where("asks and (n > 1 or known)")
    return found.where("again and asks").select("key", "at").unionByName(late.select("key", "at"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``), what is removed and the hash of the bytes that stay.

    Each byte goes that a string of ``LENGTH`` bytes covers which also starts anywhere else, in this or
    another text. A null text is empty; texts shorter than ``LENGTH`` stay whole. Repeated rows are
    copies of each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, f"{folder}/{name}", compression="zstd"))

    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    # Most anchors occur once; their runs go first. Finding runs twice is cheaper than storing them all.
    often = find_runs(keyed).select("anchor").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = stored(find_runs(keyed).join(often.hint("merge"), "anchor"), "runs")
    bodies = found.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct("key", "low")).alias("example"))
    anchors = found.groupBy("anchor").agg((F.min("body") != F.max("body")).alias("open"))
    known = bodies.join(anchors, "anchor").where("n > 1 or open")
    marked = found.join(known, ["anchor", "body"]).select(
        "key", F.struct("low", "high").alias("span"), (F.col("n") > 1).alias("full"),
        (F.col("open") & (F.col("example") == F.struct("key", "low"))).alias("shown"),
    )
    lists = marked.groupBy("key").agg(
        F.collect_set(F.when(F.col("full"), F.col("span"))).alias("full"),
        F.collect_set(F.when(~F.col("full"), F.col("span"))).alias("seek"),
        F.collect_set(F.when(F.col("full") & F.col("shown"), F.col("span"))).alias("show"),
    )

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            results = _results(piece["text"], _pairs(piece["full"]))
            wanted = pa.array([bool(a or b) for a, b in zip(piece["seek"].to_pylist(), piece["show"].to_pylist(), strict=True)], pa.bool_())
            text = pa.array([t if w else None for t, w in zip(piece["text"].to_pylist(), wanted.to_pylist(), strict=True)], pa.string())
            rest = [piece[c] for c in ("key", "full", "seek", "show")]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *results, *rest, text], names)

    names = [*(x.split()[0] for x in RESULT.split(", ")), "key", "full", "seek", "show", "text"]
    joined = keyed.join(lists.hint("merge"), "key", "left")
    looked = stored(joined.mapInArrow(first, f"{RESULT}, key long, full {SPANS}, seek {SPANS}, show {SPANS}, text string"), "looked")
    suffixes = looked.where("text is not null").select("key", "text", "seek", "show").mapInArrow(_suffixes, "lead int, rest long, key long, at int, asks boolean")
    size = F.aggregate(F.concat("seek", "show"), F.lit(0).cast("long"), lambda n, x: n + x["high"] - x["low"] + 1)
    late = find_repeats(suffixes, looked.where("text is not null").agg(F.sum(size)).first()[0] or 0).groupBy("key").agg(F.collect_set("at").alias("at"))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            spans = [s + [(p, p) for p in more or ()] for s, more in zip(_pairs(piece["full"]), piece["at"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *_results(piece["text"], spans)], names[:5])

    asked = F.coalesce(F.size("seek"), F.lit(0)) > 0
    settled = looked.where(~asked).select(names[:5])
    return settled.unionByName(looked.where(asked).join(late, "key", "left").select("doc_id", "text", "full", "at").mapInArrow(second, RESULT))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
