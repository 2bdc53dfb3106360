"""Arrow batches of texts inside tasks: pieces of bounded size, and their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 4_000_000

#: A-Z become a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string, and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    whole = data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if data is not None else b""
    return whole, (offsets - offsets[0]).astype(np.int64)


def split_words(texts: pa.Array, table: bytes = LOWER) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in one array, and where each text's words begin and the last end.

    ``table`` maps every byte before the split at ASCII white space.
    """
    whole, offsets = joined_bytes(texts)
    mapped = pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(whole.translate(table))]
    )
    trimmed = pc.ascii_trim_whitespace(mapped)
    lists = pc.ascii_split_whitespace(trimmed)
    full = pc.greater(pc.binary_length(trimmed), 0)
    counts = np.where(full.to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False), 0)
    words = pc.list_flatten(lists.filter(full))
    return words, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
