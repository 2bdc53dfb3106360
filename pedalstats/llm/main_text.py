"""Main text of web pages: a conditional random field labels the leaf blocks of each page.

Features are the ancestors of a block (tags, and the words of their classes, ids and roles) and
simple measures of its text. The field is trained on labelled pages, at most ``TRAINING_PAGES`` of
them, and broadcast; its size is fixed by ``FEATURES``. Pages are then decoded one by one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces
from pedalstats.llm.dom import Block, one_space, read_page
from pedalstats.llm.field import Field, train

FEATURES = 1 << 14
TRAINING_PAGES = 2000
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def describe(block: Block) -> np.ndarray:
    """Numbers of the features that hold for a block."""
    found = {"bias"}
    for ancestor in block.path:
        tag, *names = ancestor.split(" ")
        found.add(f"in {tag}")
        found |= {f"named {word.lower()}" for name in names for word in NAME.findall(name)}
    found.add(f"leaf {block.path[-1].split(' ')[0] if block.path else 'none'}")
    size = len(block.text)
    found |= {f"size {min(size, 2000).bit_length()}", f"linked {round(4 * min(1.0, block.linked / size))}"}
    found.add(f"ends {block.text[-1] in '.!?:;…。！？' if size else False}")
    return np.array(sorted({zlib.crc32(x.encode()) % FEATURES for x in found}))


def label(blocks: list[Block], text: str) -> list[int]:
    """1 for the blocks that make up ``text``, whose lines are main-text blocks in page order."""
    lines, out = [x for line in text.split("\n") if (x := one_space(line))], [0] * len(blocks)
    for run in SequenceMatcher(None, [b.text for b in blocks], lines, autojunk=False).get_matching_blocks():
        out[run.a : run.a + run.size] = [1] * run.size
    return out


def train_field(labelled: DataFrame) -> Field:
    """A field from pages with known main text (``html``, ``text``), of which the first by ``html`` are used."""
    rows = labelled.select("html", "text").orderBy("html", "text").limit(TRAINING_PAGES).collect()
    pages = [(read_page(r["html"]).blocks, r["text"] or "") for r in rows]
    return train([([describe(b) for b in blocks], label(blocks, text)) for blocks, text in pages], FEATURES)


def main_text(field: Field, html: str | None) -> str:
    blocks = read_page(html).blocks
    labels = field.decode([describe(b) for b in blocks])
    return "\n".join(b.text for b, main in zip(blocks, labels, strict=True) if main)


def extract_main_text(pages: DataFrame, field: Field) -> DataFrame:
    """Every row of ``pages`` with ``text`` (main text of ``html``, one line per block) and ``n_chars``.

    A page without html or without main text gets an empty text. Repeated pages stay repeated. Columns
    of the input named ``text`` or ``n_chars`` are replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(field)
    names = [c for c in pages.columns if c not in ("text", "n_chars")]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in names if c != "html")).alias("row"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = pa.array([main_text(model.value, x) for x in piece["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([piece["row"], piece["html"], texts], ["row", "html", "text"])

    schema = rows.withColumn("text", F.lit("")).schema
    done = rows.mapInArrow(run, schema)
    kept = [F.col("html") if c == "html" else F.col(f"row.`{c}`") for c in names]
    return done.select(*kept, "text", F.length("text").cast("long").alias("n_chars"))
