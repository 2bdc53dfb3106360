"""Derived web-archive records: metadata and plain text linked to the responses they come from.

Each response record gives one ``metadata`` and one ``conversion`` record. Both refer to the
response by its id and share its address and date. The metadata block keeps the response's header
lines and payload digest, the title, the language and the links, and names the conversion record,
whose block is the page as text.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstats.llm.batches import pieces
from pedalstats.llm.dom import read_page

SCHEMA = """source_id string, record_id string, warc_type string, refers_to string, related_to string,
 target_uri string, warc_date string, content_type string, content_length long, source_payload_digest string,
 block_digest string, header string, block string"""


def digest(data: bytes) -> str:
    """A labelled digest as archives write it: base32 of SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_name(*parts: str) -> str:
    """The same record id for the same response and type on every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def one_line(value: str) -> str:
    return " ".join(value.split())


def derive(source_id: str | None, uri: str | None, date: str | None, head: str | None, body: str | None, payload_digest: str | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    # The body is decoded, so its bytes may differ from the payload: the archive's own digest comes first.
    source_digest = payload_digest or digest((body or "").encode("utf-8", "replace"))
    source = source_id or record_name("response", uri or "", date or "", source_digest)
    page = read_page(body)
    head_lines = [x.strip() for x in (head or "").splitlines() if x.strip()]
    fields = [("source-header", x) for x in head_lines] + [("source-payload-digest", source_digest)]
    fields += [(k, one_line(v)) for k, v in (("title", page.title), ("language", page.language)) if v]
    fields += [("outlink", one_line(x)) for x in page.links]
    names = {kind: record_name(source, kind) for kind in ("metadata", "conversion")}
    fields.append(("conversion-record", names["conversion"]))
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
        "conversion": ("text/plain", "\n".join(b.text for b in page.blocks)),
    }
    out = []
    for kind, (content_type, block) in blocks.items():
        data = block.encode("utf-8", "replace")
        other = names["conversion" if kind == "metadata" else "metadata"]
        header = [
            ("WARC-Type", kind), ("WARC-Record-ID", names[kind]), ("WARC-Date", date), ("WARC-Target-URI", uri and one_line(uri)),
            ("WARC-Refers-To", source), ("WARC-Block-Digest", digest(data)),
            ("Content-Type", content_type), ("Content-Length", str(len(data))),
        ]
        out.append(
            {
                "source_id": source, "record_id": names[kind], "warc_type": kind, "refers_to": source, "related_to": other,
                "target_uri": uri, "warc_date": date, "content_type": content_type, "content_length": len(data),
                "source_payload_digest": source_digest, "block_digest": digest(data),
                "header": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header if v), "block": block,
            }
        )
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for every response.

    ``responses`` needs ``record_id``, ``target_uri``, ``warc_date`` (as archives write it),
    ``http_header``, ``body`` (decoded) and ``payload_digest`` (as the archive gives it; if null, the
    digest of the body in UTF-8 stands for it); other columns are left out. ``header``, an empty line and
    ``block`` make up the record as stored. A null field leaves out its header line, a null body is an
    empty one, and a response without an id gets one from its address, date and content. Repeated
    responses give repeated records.
    """
    schema = responses.sparkSession.createDataFrame([], SCHEMA).schema
    arrow = pa.schema([(f.name, pa.int64() if f.name == "content_length" else pa.string()) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            columns = [c.to_pylist() for c in piece.columns]
            yield pa.RecordBatch.from_pylist([x for row in zip(*columns, strict=True) for x in derive(*row)], arrow)

    fields = ["record_id", "target_uri", "warc_date", "http_header", "body", "payload_digest"]
    return responses.select(*(F.col(c).cast("string") for c in fields)).mapInArrow(run, schema)
