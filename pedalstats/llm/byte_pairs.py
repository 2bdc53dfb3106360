"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

A text falls into pieces (words with their space, numbers, signs, white space), and no token spans
two of them, so the tokens of a text are its pieces' tokens one after another. A long piece is halved
again and again. Neighbouring halves join by encoding anew a window around their border, which grows
until the tokens on both its sides can stay: token sequences in which every two neighbours encode to
themselves are the encoding of their bytes. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces
from pedalstats.sources.tables import read_table

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Parts of at most so many bytes are merged directly.
LEAF = 16
#: Pieces whose tokens are remembered within a task.
KNOWN_PIECES = 400_000
#: Bytes of text worked on at once; longer texts are split in parts of about so many characters.
PART = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines with a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encodes single pieces; ``ranks`` maps every token's bytes to its id, lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.stays = lru_cache(200_000)(lambda a, b: self.merged(self.tokens[a] + self.tokens[b]) == [a, b])

    def merged(self, data: bytes) -> list[int]:
        """Tokens by joining the neighbours of lowest rank, the first of equals, until none can join."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks, none = self.ranks, len(self.ranks)
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            for i in (at - 1, at):
                if 0 <= i < len(pairs):
                    pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts, from their encodings."""
        reach = 1
        while True:
            outer_left, outer_right = left[:-reach], right[reach:]
            middle = self.merged(b"".join(map(self.tokens.__getitem__, left[-reach:] + right[:reach])))
            if (not outer_left or self.stays(outer_left[-1], middle[0])) and (not outer_right or self.stays(middle[-1], outer_right[0])):
                return outer_left + middle + outer_right
            reach *= 2

    def halved(self, data: bytes) -> list[int]:
        if len(data) <= LEAF:
            return self.merged(data)
        middle = len(data) // 2
        return self.joined(self.halved(data[:middle]), self.halved(data[middle:]))

    def encode(self, piece: str) -> list[int]:
        data = piece.encode()
        return [self.ranks[data]] if data in self.ranks else self.halved(data)


def _parts(text: str, size: int = PART) -> Iterator[str]:
    """A text in parts that end where a piece ends: before a single space between two other characters."""
    start = 0
    while len(text) - start > 2 * size and (cut := regex.compile(r"\S(?= \S)").search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


class KnownPieces(dict):
    """Numbers of the pieces met so far; a new one is encoded when it is asked for."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.tokens, self.ends = pairs, array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.tokens.extend(self.pairs.encode(piece))
        self.ends.append(len(self.tokens))
        self[piece] = len(self.ends) - 2
        return self[piece]

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, given as lists of pieces, and where each text's tokens begin and the last end."""
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        ends = np.array(self.ends)
        begins, sizes = ends[numbers], np.diff(ends)[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(after[-1]) + np.repeat(begins - after[:-1], sizes)
        return np.array(self.tokens, dtype=np.int32)[places], after[np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)]


def _encode(ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, split = BytePairs(ranks.value), regex.compile(PATTERN).findall
        known = KnownPieces(pairs)
        for batch in pieces(batches, size=PART):
            if len(known) > KNOWN_PIECES:
                known = KnownPieces(pairs)
            texts = (text.as_py() or "" for text in batch["text"])
            if batch.num_rows == 1:  # perhaps a very long text
                parts = [known.encode([split(part)])[0] for text in texts for part in _parts(text)]
                tokens = np.concatenate(parts)
                offsets = np.array([0, len(tokens)])
            else:
                tokens, offsets = known.encode([split(text) for text in texts])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([batch["row"], lists], ["row", "tokens"])

    return run


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``tokens``, the ids of its whole ``text``.

    ``vocabulary`` is the path of a rank file that the driver can read. Null and empty texts have no
    tokens. Special tokens are ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    schema = named.select("row", F.array().cast("array<int>").alias("tokens")).schema
    return named.mapInArrow(_encode(ranks), schema)


def _decode(ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(sorted(ranks.value, key=ranks.value.get), pa.binary())
        for batch in batches:
            tokens = batch["tokens"]
            taken = known.take(tokens.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)
            lengths = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
            decoded = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(offsets.astype(np.int32)), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch["row"], tokens, decoded], ["row", "tokens", "decoded"])

    return run


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the bytes of each row's ``tokens``; no or null tokens give no bytes.

    ``vocabulary`` must number its tokens from 0 without gaps; an id beyond them is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    columns = encoded.select("row", "tokens")
    return columns.mapInArrow(_decode(ranks), columns.withColumn("decoded", F.lit(b"")).schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, the number of its tokens and digests of their ids and of the bytes they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default that of the variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "row.doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
