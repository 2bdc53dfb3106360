"""Reproducible shuffle of a table into shards, with computable shard and slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.llm.offsets import BUCKET_ROWS, BUCKETS, with_offsets
from pedalstats.llm.permutation import permute
from pedalstats.sources.tables import read_table

SHARDS = 16
SEED = 20_240_501


def locate(row: Column, rows: Column, shards: int = SHARDS, seed: int = SEED) -> tuple[Column, Column]:
    """Shard and slot of global row number ``row`` among ``rows``: computable without the table."""
    place = permute(row, rows, F.lit(seed).cast("long"))
    return F.pmod(place, F.lit(shards)).cast("int"), F.floor(place / F.lit(shards)).cast("long")


def shard_rows(df: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal every row to a ``shard`` and a ``slot`` in it; shards differ by at most one row.

    Rows are numbered by ``keys``, whatever files hold them, and a Feistel permutation with cycle
    walking shuffles the numbers. Null keys are ordinary values. Equal rows get places of their
    own. An empty table gives no rows. Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    inner = {c: f"in_{i}" for i, c in enumerate(names)}
    rows = df.select(*(F.col(f"`{c}`").alias(a) for c, a in inner.items()), F.lit(1).alias("one"))
    buckets = max(BUCKETS, df.count() // BUCKET_ROWS)  # so that a task's share does not grow with the table
    numbered = with_offsets(rows, "one", [inner[k] for k in keys], buckets=buckets)
    shard, slot = locate(F.col("offset"), F.col("total"), shards, seed)
    placed = numbered.withColumns({"shard": shard, "slot": slot})
    return placed.select(*(F.col(a).alias(c) for c, a in inner.items()), "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
    )
    placed = shard_rows(documents, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
