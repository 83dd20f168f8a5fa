"""Corpora as compressed files of token ids, in document order.

A file holds records of at most 2^21 ids: a length-prefixed index of the
documents that begin there (their ids and token counts, deflated) followed by a
length-prefixed block of the range coder. A document may run over several
records, but not over files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.range_coder import decode, encode
from loanbook.llm.shards import NewFiles, in_shards, open_file, write_shards
from loanbook.llm.tokens import encoder, shipped

BLOCK_IDS = 1 << 21
SHARD_CHARS = 64_000_000
SYMBOLS = 49_408
_SIZES = struct.Struct("<II")


def _index(ids: list[int | None], lengths: list[int]) -> bytes:
    table = np.array([[i is None, i or 0, n] for i, n in zip(ids, lengths)], "<i8").reshape(-1, 3)
    return zlib.compress(table.T.tobytes())


def _records(documents: Iterator[tuple[int | None, bytes]], symbols: int) -> Iterator[tuple[bytes, int, int]]:
    """(record, documents, ids) for documents given as their id and their token ids."""
    ids, lengths, tokens, held = [], [], [], 0

    def record(tokens: np.ndarray) -> tuple[bytes, int, int]:
        index, block = _index(ids, lengths), encode(tokens, symbols)
        return _SIZES.pack(len(index), len(block)) + index + block, len(ids), len(tokens)

    for doc_id, own in documents:
        ids.append(doc_id)
        lengths.append(len(own) // 4)
        tokens.append(own)
        held += len(own) // 4
        if held >= BLOCK_IDS:
            joined = np.frombuffer(b"".join(tokens), "<u4")
            while len(joined) >= BLOCK_IDS:
                yield record(joined[:BLOCK_IDS])
                ids, lengths, joined = [], [], joined[BLOCK_IDS:]
            tokens, held = [joined.tobytes()], len(joined)
    if ids or held:
        yield record(np.frombuffer(b"".join(tokens), "<u4"))


def write_token_files(
    docs: DataFrame, root: str, tokenizer: str, end_id: int = 1, shard_chars: int = SHARD_CHARS, symbols: int = SYMBOLS
) -> DataFrame:
    """Writes the token ids of ``docs`` (doc_id, text) below ``root``, in doc_id order.

    Every document ends with ``end_id``; a NULL text has no other id. Documents
    with a NULL doc_id come first. Returns the manifest, where records counts
    documents and items token ids; an empty table gives no file.
    """
    definition = shipped(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch], new: NewFiles) -> Iterator[dict]:
        encoded, shard = encoder(definition), []

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                shard[:] = batch.column("shard")[:1].to_pylist() or shard
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    yield doc_id.as_py(), encoded(text.as_py()) + end

        out, sums = None, np.zeros(3, np.int64)
        for record, count, size in _records(documents(), symbols):
            if out is None:
                out, temporary, name = new.open(shard[0], 0)
            out.write(record)
            sums += count, size, len(record)
        if out is not None:
            out.close()
            yield dict(zip(("records", "items", "bytes"), sums.tolist()), shard=shard[0], part=0, temporary=temporary, name=name)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    return write_shards(in_shards(texts, "doc_id", size, shard_chars), root, ".ids", write)


def read_documents(stream: pa.NativeFile) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, token ids) of each document of a file, in order."""
    waiting: list[tuple[int | None, int]] = []
    rest = np.zeros(0, np.uint32)
    while head := stream.read(_SIZES.size):
        index, block = _SIZES.unpack(head)
        table = np.frombuffer(zlib.decompress(stream.read(index)), "<i8").reshape(3, -1)
        waiting += [(None if none else i, n) for none, i, n in table.T.tolist()]
        rest = np.concatenate([rest, decode(stream.read(block))])
        at = done = 0
        while done < len(waiting) and at + waiting[done][1] <= len(rest):
            doc_id, size = waiting[done]
            yield doc_id, rest[at : at + size]
            at, done = at + size, done + 1
        waiting, rest = waiting[done:], rest[at:]
    if waiting:
        raise ValueError("a file of token ids ends within a document")


def read_token_files(manifest: DataFrame, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``manifest``.

    start counts the ids of all documents before it, over all files. The CRC-32
    is that of the ids as little-endian unsigned 32-bit integers.
    """
    # One row per file, so the driver's process can add up where each begins.
    files = sorted(manifest.select("shard", "part", "name", "items").collect())
    starts, before = [], 0
    for row in files:
        starts.append((row["name"], before))
        before += row["items"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for file in batch.to_pylist():
                at, rows = file["start"], []
                with open_file(root, file["name"]) as stream:
                    for doc_id, ids in read_documents(stream):
                        rows.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)

    listed = manifest.sparkSession.createDataFrame(starts, "name string, start long")
    return listed.repartition(max(1, len(starts))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
