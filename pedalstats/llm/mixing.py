"""Mixing sources to target weights over blocks of fixed length.

The words of each source form one long stream, cut into blocks of ``BLOCK_WORDS``. A source takes
as many slots as its target needs: whole passes over the source first, then single blocks, the last one
only as far as the target reaches. Every slot draws its output shard, so a source's counts over the
shards are multinomial while its total is its target. Slot numbers pass through a pseudorandom
permutation of the source's block numbers, one for each pass over the source: no block comes a
second time before all have come once. A shorter block at the end of a source closes each whole pass.
Blocks and slots are joined by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstats.llm.offsets import with_offsets
from pedalstats.llm.permutation import permute
from pedalstats.llm.words import WORD, word_count
from pedalstats.sources.store import new_run_dir, store
from pedalstats.sources.tables import read_table

BLOCK_WORDS = 64
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARDS = 64
SEED = 20_240_502
ROW = ["source_no", "bucket", "place"]
#: Names one text of one document and source.
TEXT = ["key", "text_crc32"]


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``size``) with its number, size and target.

    Weights repeat along the sources in code-point order, null last. All targets add up to all
    sizes. No target exceeds ``repeats`` times its source; what such a source cannot take goes to
    the others by weight. So a target is the smaller of its limit and weight x level, and the level
    is found by going through the sources in order of limit over weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1).cast("double")
    limits = numbered.withColumn("weight", weight).withColumn(
        "full_at", F.lit(float(repeats)) * F.col("source_size") / F.col("weight")
    )
    filled = F.coalesce(F.sum(F.col("source_size") * float(repeats)).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    # Sources can be full at the same level; the first of them counts, as later ones leave it out.
    fits = F.col("level") <= F.col("full_at")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.struct("full_at", "source_no"))).over(everything)
    return levels.withColumn(
        "target", F.least(F.col("weight") * F.coalesce(level, F.lit(0.0)), F.lit(float(repeats)) * F.col("source_size"))
    ).select("source", "source_no", F.col("source_size").cast("long"), "target")


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The slots of the mix: ``source_no``, ``block``, ``pass`` (0 for the first over the source), ``shard``
    and ``words``, how many words of the block the slot takes at most."""
    wanted, size = F.round("target").cast("long"), F.col("source_size")
    counted = targets.where("source_size > 0").withColumns(
        {
            "full": F.floor(size / block_words),
            "blocks": F.ceil(size / block_words),
            "passes": F.floor(wanted / size),
            "rest": wanted % size,
        }
    )
    slots = F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)
    counted = counted.withColumn("slots", slots).where("slots > 0")
    # Slots unfold in two steps, so that the largest source is spread over tasks between them.
    step = 4096
    kept = ["source_no", "full", "blocks", "passes", "rest"]
    runs = counted.select(
        *kept, "slots", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / step))).alias("run")
    ).repartition("source_no", "run")
    last = F.least(F.col("slots"), (F.col("run") + 1) * step) - 1
    unfolded = runs.select(*kept, F.explode(F.sequence(F.col("run") * step, last)).alias("slot"))
    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    key = F.xxhash64("source_no", turn, F.lit(seed))
    return unfolded.select(
        "source_no",
        F.when(at < F.col("full"), permute(at, F.greatest("full", F.lit(1)), key)).otherwise(F.col("full")).alias("block"),
        turn.alias("pass"),
        F.pmod(F.xxhash64("slot", "source_no", F.lit(seed + 1)), F.lit(shards)).cast("int").alias("shard"),
        F.when(turn < F.col("passes"), F.lit(block_words)).otherwise(F.least(F.lit(block_words), F.col("rest") - at * block_words)).alias("words"),
    )


def _placed(docs: DataFrame, targets: DataFrame) -> DataFrame:
    numbers = targets.select(F.col("source").alias("named"), "source_no", "source_size", "target")
    known = docs.join(numbers, docs["source"].eqNullSafe(F.col("named"))).drop("named")
    return with_offsets(known, "size", ["doc_id", "text_crc32"], ["source_no"])


def _taken_blocks(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """A row for each document, block and slot that takes the block: words ``low`` to ``high`` of the document."""
    first = F.floor(F.col("offset") / block_words)
    last = F.floor((F.col("offset") + F.col("size") - 1) / block_words)
    spans = placed.where("size > 0").select(*ROW, "offset", "size", F.explode(F.sequence(first, last)).alias("block"))
    low = F.greatest(F.col("block") * block_words - F.col("offset"), F.lit(0))
    high = F.least(F.col("block") * block_words + F.col("words") - F.col("offset"), F.col("size"))
    # Slots are as many as blocks, though Spark expects as few as sources: never broadcast them.
    joined = spans.join(slots.hint("merge"), ["source_no", "block"])
    return joined.select(*ROW, "pass", "shard", low.alias("low"), high.alias("high")).where("low < high")


def _text_key() -> list[Column]:
    return [F.xxhash64("doc_id", "source", "text").alias("key"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")]


def _stored_sizes(docs: DataFrame) -> DataFrame:
    """Sizes are read several times, so texts are counted once and the narrow table is stored."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *_text_key())
    return store(sized, new_run_dir(docs.sparkSession, "mix"), "sizes")


def mix_counts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document, the words that the mix takes of it (``taken``), repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are left out. A null text has
    no words and a null source is a source of its own. Repeated rows are mixed as documents of
    their own. An empty table gives no rows.
    """
    narrow = _stored_sizes(docs)
    targets = source_targets(narrow)
    placed = _placed(narrow, targets)
    taken = _taken_blocks(placed, draw_blocks(targets, block_words), block_words)
    sums = taken.groupBy(*ROW).agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    return placed.join(sums, ROW, "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_shards(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """What each output shard takes: ``shard``, ``source`` and the words of it, by the same draw as ``mix_counts``.

    A shard that draws no block of a source has no row for it.
    """
    narrow = _stored_sizes(docs)
    targets = source_targets(narrow)
    taken = _taken_blocks(_placed(narrow, targets), draw_blocks(targets, block_words, shards), block_words)
    sums = taken.groupBy("source_no", "shard").agg(F.sum(F.col("high") - F.col("low")).alias("words"))
    return sums.join(targets.select("source_no", "source"), "source_no").select("shard", "source", "words")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each document and pass that takes of it.

    A document taken whole keeps its text; of a document taken in part, the taken words stay, each
    with the white space behind it. ``n_chars``, if there, is counted anew.
    Rows equal in doc_id, source and text are mixed each, with the other columns of one of them.
    """
    narrow = _stored_sizes(docs)
    targets = source_targets(narrow)
    placed = _placed(narrow, targets)
    taken = _taken_blocks(placed, draw_blocks(targets, block_words), block_words)
    passes = taken.groupBy(*ROW, "pass").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("parts"), F.sum(F.col("high") - F.col("low")).alias("words")
    )
    wanted = passes.join(placed.select(*ROW, *TEXT, "size"), ROW).select(*TEXT, "size", "parts", "words")
    # Texts move once: copies are told apart and joined under the same partitioning.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *_text_key())
    copy = F.row_number().over(Window.partitionBy(*TEXT).orderBy("text_crc32"))
    one_each = rows.withColumn("copy", copy).where("copy = 1").drop("copy")
    pieces = F.regexp_extract_all(F.col("row.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(pieces, p["low"] + 1, p["high"] - p["low"]))), "")
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(cut)
    joined = one_each.join(wanted.hint("merge"), TEXT).withColumn("new_text", text)
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return joined.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    return mix_counts(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
