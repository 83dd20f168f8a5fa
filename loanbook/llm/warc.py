"""Web pages as WARC archives: sorted shards of gzip members, with revisits for repeated payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanbook.llm.shards import NewFiles, in_shards, open_file, write_shards

SHARD_BYTES = 128_000_000
FILE_BYTES = 32_000_000
DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes, level: int) -> bytes:
    """``data`` as a gzip member without a time stamp, so that equal data give equal bytes."""
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP head and leaves the payload out."""
    name = lambda key: f"<urn:uuid:{uuid.uuid5(_SPACE, f'page:{key}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "%20".join((url or "").split()) or f"urn:page:{page_id}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        head["X-Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to), "X-Refers-To-Page": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to): pages whose payload an earlier page has, with the first such page."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.where(F.col("page_id").isNotNull()).select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    marked = marked.where(F.col("size") >= least_bytes)
    first = marked.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.where("refers_to < last").select("digest", "refers_to")
    return marked.join(first, "digest").where("refers_to < page_id").select("page_id", "refers_to", F.col("digest"))


def write_warc(
    pages: DataFrame, root: str, least_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE, level: int = 4
) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) below ``root``.

    The payload is the html in UTF-8, empty for NULL. Of equal payloads of at
    least ``least_bytes`` bytes, the one with the smallest page_id is written
    as a response; the others are revisits of it, as are repeated rows of the
    page itself. Rows with a NULL page_id come first and are responses. Records
    are in page_id order; a file that has reached ``file_bytes`` is followed by
    another. Returns the manifest; no rows give no file.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    none = F.lit(None)
    marks = _first_pages(rows, least_bytes).select(
        "page_id", none.cast("string").alias("url"), none.cast("string").alias("html"), "refers_to", "digest"
    )
    both = marks.unionByName(rows.withColumns({"refers_to": none.cast("long"), "digest": none.cast("string")}))
    size = F.coalesce(F.length("html"), F.lit(0)) + 300
    dealt = in_shards(both, "page_id", size, shard_bytes, [F.col("refers_to").asc_nulls_last(), "url", "html"])

    def write(batches: Iterator[pa.RecordBatch], new: NewFiles) -> Iterator[dict]:
        out, row, part = None, {}, 0
        page, first, own = None, {}, set()
        for batch in batches:
            for at in range(batch.num_rows):
                page_id, url, html, refers_to, hexed, shard = (batch.column(i)[at].as_py() for i in range(6))
                if page_id != page:
                    page, first, own = page_id, {}, set()
                if refers_to is not None:  # announces a revisit; the page itself follows
                    first[hexed] = refers_to
                    continue
                payload = (html or "").encode()
                key = hashlib.sha1(payload).hexdigest()
                earlier = first.get(key, page_id if key in own and len(payload) >= least_bytes else None)
                own.add(key)
                if out is None:
                    out, temporary, name = new.open(shard, part)
                    row = {"shard": shard, "part": part, "temporary": temporary, "name": name, "records": 0, "items": 0, "bytes": 0}
                member = _member(_record(page_id, url, payload, earlier, date), level)
                out.write(member)
                row = row | {"records": row["records"] + 1, "items": row["items"] + len(payload), "bytes": row["bytes"] + len(member)}
                if row["bytes"] >= file_bytes:
                    out.close()
                    yield row
                    out, part = None, part + 1
        if out is not None:
            out.close()
            yield row

    return write_shards(dealt, root, ".warc.gz", write)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive; a block that misses its digest raises ValueError."""
    with gzip.open(stream) as plain:
        while line := plain.readline():
            if line.strip():
                if line.strip() != b"WARC/1.1":
                    raise ValueError("not a WARC/1.1 record")
                head = {}
                while line := plain.readline().strip():
                    key, _, value = line.decode().partition(": ")
                    head[key] = value
                block = plain.read(int(head["Content-Length"]))
                if head["WARC-Block-Digest"] != f"sha1:{digest(block)}":
                    raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                yield head, block


def read_warc(manifest: DataFrame, root: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html) of every record in the archives.

    html is NULL for revisits, whose payload is that of the page they refer to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with open_file(root, name) as stream:
                    rows, held = [], 0
                    for head, block in read_records(stream):
                        rows.append(_row(head, block))
                        held += len(block)
                        if held > 8_000_000 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kind)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    kind = to_arrow_schema(T.StructType.fromDDL(schema))
    names = manifest.select("name")
    return names.repartition(max(1, names.count())).mapInArrow(read, schema)


def _row(head: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda key: int(head[key]) if key in head else None
    return {
        "page_id": number("X-Page-ID"),
        "url": head["WARC-Target-URI"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": head["WARC-Type"],
        "refers_to": number("X-Refers-To-Page"),
        "html": payload.decode() if head["WARC-Type"] == "response" else None,
    }
