"""SimHash near-duplicates: 64-bit fingerprints linked within a few differing bits.

Equal fingerprints are one node, so a group of exact copies costs one row. The bits are cut into
parts. Two fingerprints within ``BITS`` bits differ in at most ``BITS // PARTS`` bits of some part,
and a vantage-point tree over each part deals them to shards: every fingerprint goes to its own
shard and to those that its triangle bounds overlap. Each shard compares the whole fingerprints,
and components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces, split_words
from pedalstats.llm.components import components, link
from pedalstats.llm.vantage import grow, route
from pedalstats.sources.store import new_run_dir, store
from pedalstats.sources.tables import read_table

SHINGLE = 4
BITS = 4
PARTS = 3
SEED = 42
#: Fingerprints that shape the trees (at most), and those that a shard should own.
SAMPLE, SHARD = 20_000, 4_000
#: Comparisons held in memory at once.
CELLS = 4_000_000


def fingerprints(words: pa.Array, starts: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """One fingerprint per text from its words: the majority of every bit over the shingles' hashes."""
    spaced = pc.binary_join_element_wise(words, "", " ")
    data = b"".join(pc.cast(spaced, pa.binary()).to_pylist())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False), dtype=np.int64)])
    counts = np.diff(starts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + starts[:-1][owner]
    last = np.minimum(first + shingle, starts[1:][owner])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(ends[first].tolist(), (ends[last] - 1).tolist(), strict=True)), np.uint64, len(owner))
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bounds = (np.cumsum(shingles) - shingles)[full]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), bounds)
            out[full] |= (2 * ones > shingles[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint_rows(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print`` (a long with the fingerprint's bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = fingerprints(*split_words(piece["text"]), shingle)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def part_masks(parts: int) -> list[np.uint64]:
    edges = [round(i * 64 / parts) for i in range(parts + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def linked_in_shard(table: pa.Table, bits: int) -> pa.Table:
    """Links inside one pair of shard blocks, as stars: each node with the smallest that it reaches here."""
    prints = table["print"].to_numpy().view(np.uint64)
    nodes, own, side = table["node"].to_numpy(), table["own"].to_numpy(), table["side"].to_numpy()
    order = np.argsort(nodes, kind="stable")
    prints, nodes, own, side = prints[order], nodes[order], own[order], side[order]
    root = np.arange(len(nodes))
    left, right = np.flatnonzero(own & (side != 1)), np.flatnonzero(side != 0)
    sides = [(left, right)]
    if (side == 1).any():  # two blocks: visitors of the first also meet owners of the second
        sides.append((np.flatnonzero(~own & (side == 0)), np.flatnonzero(own & (side == 1))))
    for rows, columns in sides:
        step = max(1, CELLS // max(1, len(columns)))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            for low in range(0, len(columns), CELLS):
                near = np.bitwise_count(prints[some, None] ^ prints[None, columns[low : low + CELLS]]) <= bits
                a, b = np.nonzero(near)
                link(root, some[a], columns[low + b])
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": nodes[moved], "b": nodes[root[moved]]})


def link_fingerprints(prints: DataFrame, bits: int = BITS, parts: int = PARTS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``print``, ``node``) within ``bits`` bits."""
    spark = prints.sparkSession
    total = prints.count()
    sample = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(SAMPLE).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    reach, masks = bits // parts, part_masks(parts)
    trees = [grow(sample & mask, reach, SHARD / max(1, total)) for mask in masks]
    # A shard that cannot be split further is dealt in blocks, and each pair of blocks is a task group.
    blocks = [np.array([max(1, round(leaf.share * total / (8 * SHARD))) for leaf in tree.leaves]) for tree in trees]
    shared = spark.sparkContext.broadcast((trees, blocks))  # bounded by the sample

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, blocks = shared.value
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            nodes = batch["node"].to_numpy()
            for part, (tree, mask, deals) in enumerate(zip(trees, masks, blocks, strict=True)):
                row, leaf = route(tree, values & mask, reach)
                home = np.zeros(len(values), np.int64)
                at, own = route(tree, values & mask, 0)
                home[at] = own
                ahead = leaf >= home[row]  # of two shards that overlap, the one with the higher number compares
                row, leaf = row[ahead], leaf[ahead]
                count = deals[leaf]
                block = (values[row] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % count
                copy = np.repeat(np.arange(len(row)), count)
                other = np.arange(len(copy)) - np.repeat(np.cumsum(count) - count, count)
                mine, row, leaf = block[copy], row[copy], leaf[copy]
                side = np.where(mine == other, 2, np.where(mine < other, 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), part, np.int32)), pa.array(leaf.astype(np.int32)),
                        pa.array(np.minimum(mine, other).astype(np.int32)), pa.array(np.maximum(mine, other).astype(np.int32)),
                        pa.array(side.astype(np.int8)), pa.array(leaf == home[row]), pa.array(values[row].view(np.int64)), pa.array(nodes[row]),
                    ],
                    ["part", "shard", "low", "high", "side", "own", "print", "node"],
                )

    dealt = prints.select("print", "node").mapInArrow(
        deal, "part int, shard int, low int, high int, side byte, own boolean, print long, node long"
    )
    return dealt.groupBy("part", "shard", "low", "high").applyInArrow(lambda table: linked_in_shard(table, bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (smallest reachable doc_id) of every row.

    A text with fewer words than a shingle is one shingle; a null or empty text has the fingerprint
    zero, which links like any other. Rows with one doc_id count as one document. A null doc_id
    joins no group: its ``component_id`` is null. An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    rows = store(fingerprint_rows(docs, shingle), folder, "prints")
    nodes = store(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), folder, "nodes")
    same_document = rows.join(nodes, "print").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    repeated = rows.groupBy("doc_id").agg(F.min("print").alias("p"), F.max("print").alias("q")).where("p <> q").select("doc_id")
    across = same_document.join(repeated.withColumnRenamed("doc_id", "a"), "a", "left_semi")
    found = components(link_fingerprints(nodes, bits).unionByName(across))
    groups = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """One row of ``docs`` for every group of near-duplicates: the one with the smallest doc_id; rows without doc_id stay."""
    first = near_duplicates(docs, shingle, bits).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
