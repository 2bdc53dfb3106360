"""Near-duplicate paragraphs across a corpus: MinHash banding, exact Jaccard similarity, components.

A paragraph is a line of ``LEAST_WORDS`` words or more. Shorter lines join: a paragraph begins at each of
them and takes the short lines after it until it has as many words, so a text wrapped into short lines
has paragraphs too, wherever a repeated passage begins in it. A heading or a short phrase alone is no
paragraph. Equal paragraphs are one class, so copies cost one candidate. ``BANDS``
bands of ``ROWS`` minima find a pair at the similarity limit with probability above 0.9998. Classes
that share a band are compared by their exact sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.components import components, link
from pedalstats.sources.store import new_run_dir, store

SHINGLE = 5
SIMILAR = 0.8
#: The fewest words of a paragraph. ``SHINGLE`` is the lowest value; then every line of five words counts.
LEAST_WORDS = 20
BANDS, ROWS = 12, 3
#: Members of one band value compared at once, and rows that one task call holds.
BLOCK, CALL = 2_000, 10_000
FACTORS = np.random.default_rng(11).integers(1, 2**63, (BANDS * ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lines_of(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row, place in its text, and text of every line."""
    split = [(x or "").split("\n") for x in piece["text"].to_pylist()]
    counts = np.array([len(x) for x in split])
    rows = np.repeat(np.arange(len(split)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts), pa.array([y for x in split for y in x], pa.string())


def shingle_hashes(words: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every line, one after the other, and where each line's begin and end."""
    coded = words.dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    hashes = names[coded.indices.to_numpy(zero_copy_only=False)] if len(names) else np.zeros(0, np.uint64)
    counts = np.diff(starts)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + starts[:-1][owner]
    mixed = np.zeros(len(owner), np.uint64)
    for step in range(SHINGLE):  # a line shorter than a shingle is one shingle
        there = first + step < starts[1:][owner]
        word = np.where(there, hashes[np.minimum(first + step, len(hashes) - 1)] if len(hashes) else 0, np.uint64(step))
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, np.concatenate([[0], np.cumsum(shingles)]).astype(np.int64)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` values per line; lines must have shingles."""
    out = np.zeros((len(starts) - 1, BANDS), np.uint64)
    for number, (factor, added) in enumerate(FACTORS):
        least = np.minimum.reduceat((hashes * factor + added) ^ (hashes >> np.uint64(31)), starts[:-1])
        out[:, number // ROWS] = (out[:, number // ROWS] ^ least) * np.uint64(0xD6E8FEB86659FD93)
    return out


def paragraph_spans(rows: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of every paragraph, from each line's text and number of words."""
    after = np.cumsum(sizes)
    long = sizes >= least
    # A paragraph of short lines ends before the next long line and within its text.
    stops = np.flatnonzero(np.append(long | (np.diff(rows, prepend=-1) != 0), True))
    first = np.flatnonzero(sizes > 0)
    last = np.searchsorted(after, after[first] - sizes[first] + least)
    whole = long[first] | (last < stops[np.searchsorted(stops, first, side="right")])
    return first[whole], np.where(long[first], first, last)[whole]


def _find_lines(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, places, texts = lines_of(piece)
            words, begins = split_words(texts)
            first, last = paragraph_spans(rows, np.diff(begins), least)
            if not len(first):
                continue
            sizes = begins[last + 1] - begins[first]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            words = words.take(pa.array(np.arange(starts[-1]) + np.repeat(begins[first] - starts[:-1], sizes)))
            hashes, bounds = shingle_hashes(words, starts)
            same = np.array([xxhash.xxh64_intdigest(hashes[a:b].tobytes()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], np.uint64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * len(first) + 1, BANDS, dtype=np.int32)), pa.array(signatures(hashes, bounds).view(np.int64).ravel()))
            at = pa.array(rows[first])
            columns = [pa.array(places[x].astype(np.int32)) for x in (first, last)]
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].take(at), piece["key"].take(at), *columns, pa.array(sizes), pa.array(same.view(np.int64)), bands],
                ["doc_id", "key", "line", "last_line", "n_words", "same", "bands"],
            )

    return run


def _find_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the wanted lines."""
    for piece in pieces(batches):
        wanted = piece["wanted"].to_pylist()
        texts = [(w["same"], "\n".join(text.split("\n")[w["line"] : w["last_line"] + 1])) for text, row in zip(piece["text"].to_pylist(), wanted, strict=True) for w in row]
        hashes, bounds = shingle_hashes(*split_words(pa.array([t for _, t in texts], pa.string())))
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in texts], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["same", "shingles"])


def link_similar(names: np.ndarray, side: np.ndarray, flat: np.ndarray, sizes: np.ndarray, root: np.ndarray) -> None:
    """Link the members of one band value that are similar enough; those already connected are not compared again.

    ``side`` tells the block of a member where two blocks meet (0 and 1); both are 2 inside one block.
    """
    bounds = np.cumsum(sizes) - sizes
    for one in range(len(names)):
        others = (root != root[one]) & ((side != side[one]) | (side[one] == 2))
        if others.any():
            shared = np.add.reduceat(np.isin(flat, flat[bounds[one] : bounds[one] + sizes[one]]).astype(np.int64), bounds)
            near = np.flatnonzero(others & (shared >= SIMILAR * (sizes + sizes[one] - shared) - 1e-9))
            link(root, np.full(len(near), one), near)


def _compare(table: pa.Table) -> pa.Table:
    """Links among the members of each band value in ``table``, as stars."""
    table = table.sort_by([(c, "ascending") for c in ("band", "value", "low", "high", "same")]).combine_chunks()
    keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("band", "value", "low", "high")])
    begins = np.flatnonzero(np.append(True, (np.diff(keys, axis=1) != 0).any(axis=0)))
    names, side = table["same"].to_numpy(), table["side"].to_numpy()
    column = table["shingles"].chunk(0)
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy()
    a, b = [], []
    for low, high in zip(begins, np.append(begins[1:], len(names)), strict=True):
        root = np.arange(high - low)
        link_similar(names[low:high], side[low:high], flat[offsets[low] : offsets[high]], np.diff(offsets[low : high + 1]), root)
        moved = np.flatnonzero(root != np.arange(high - low))
        a.append(names[low + moved])
        b.append(names[low + root[moved]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def deal(members: DataFrame, block: int = BLOCK, call: int = CALL) -> DataFrame:
    """The members of each band value (``n`` of them) in pairs of blocks, and the task call that compares each pair.

    A member comes once for every block of its band value. The calls follow the rows after that, so
    one holds about ``call`` rows even if a single band value has most members.
    """
    blocks = F.ceil(F.col("n") / block)
    rows = members.agg(F.sum(blocks)).first()[0] or 0
    mine = F.pmod(F.xxhash64("same"), blocks)
    dealt = members.select("same", "band", "value", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "same", "band", "value", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
        F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    return dealt.withColumn("call", F.pmod(F.xxhash64("band", "value", "low", "high"), F.lit(max(1, rows // call))))


def repeated_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every paragraph that has a near-duplicate, with its group and whether it should go.

    ``least_words`` is the fewest words of a paragraph, ``SHINGLE`` or more. Paragraphs of short lines can
    overlap: a line goes if a paragraph with it goes and none with it stays.

    Returns ``doc_id``, ``line`` and ``last_line`` (from 0), ``n_words``, ``group_doc_id`` and ``group_line`` (the first
    paragraph of its group, which stays) and ``removed``. A null or empty text has no paragraphs.
    Repeated rows are copies of each other; of equal rows, each but the first goes. Null doc_ids are
    first in order.
    """
    folder = new_run_dir(docs.sparkSession, "paragraphs")
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, key long, line int, last_line int, n_words long, same long, bands array<long>"
    lines = store(keyed.mapInArrow(_find_lines(max(SHINGLE, least_words)), schema), folder, "lines")
    banded = lines.groupBy("same").agg(F.first("bands").alias("bands")).select("same", F.posexplode("bands").alias("band", "value"))
    members = store(banded.withColumn("n", F.count("*").over(Window.partitionBy("band", "value"))).where("n > 1"), folder, "members")
    compared = lines.join(members.select("same").distinct(), "same", "left_semi")
    examples = compared.groupBy("same").agg(F.min(F.struct("key", "line", "last_line")).alias("example"))
    wanted = examples.select("same", "example.*").groupBy("key").agg(F.collect_list(F.struct("same", "line", "last_line")).alias("wanted"))
    one_each = keyed.join(wanted.hint("merge"), "key")
    sets = store(one_each.select("text", "wanted").mapInArrow(_find_sets, "same long, shingles array<long>"), folder, "sets").dropDuplicates(["same"])
    called = deal(members).join(sets.hint("merge"), "same")
    links = called.groupBy("call").applyInArrow(_compare, "a long, b long")
    found = components(links).withColumnRenamed("node", "same")
    grouped = lines.drop("bands").join(found, "same", "left").withColumn("group", F.coalesce("component", "same"))
    several = grouped.join(grouped.groupBy("group").count().where("count > 1").drop("count"), "group")
    # Paragraphs of a text that overlap are one place, so a group of them alone repeats nothing.
    own = Window.partitionBy("group", "doc_id", "key").orderBy("line")
    apart = F.col("line") > F.max("last_line").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(apart | (F.col("line") == F.lag("line").over(own)), F.lit(True)).cast("int")
    placed = several.withColumn("begins", begins).withColumn("place", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line", "key")).alias("first"), F.sum("begins").alias("places")).where("places > 1")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key")) & (F.col("place") == 1)
    return placed.join(firsts, "group").select(
        "doc_id", "line", "last_line", "n_words", F.col("first.doc_id").alias("group_doc_id"), F.col("first.line").alias("group_line"), (~stays).alias("removed"),
    )
