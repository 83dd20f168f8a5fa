"""Documents as pieces of token ids, none longer than a training sequence."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.packing import pack
from loanbook.llm.shared import map_column, stored
from loanbook.llm.tokens import encoder, shipped


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the ids of each text and ``end_id``, cut at every ``capacity``.

    Only documents longer than that are cut. A NULL or empty text is the end id alone.
    The columns ``keep`` of ``docs`` follow doc_id.
    """
    definition, end = shipped(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little")

    def cut(texts: list[str | None]) -> dict:
        encoded = encoder(definition)
        made = []
        for text in texts:
            ids = encoded(text) + end
            parts = range(0, len(ids), 4 * capacity)
            made.append([(n, at // 4, min(capacity, (len(ids) - at) // 4), zlib.crc32(ids[at : at + 4 * capacity])) for n, at in enumerate(parts)])
        return {"pieces": [[dict(zip(("piece", "start", "length", "ids_crc32"), p)) for p in row] for row in made]}

    kind = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    texts = docs.select(F.col("doc_id").cast("long"), *keep, "text")
    return map_column(texts, "text", cut, kind).select("doc_id", *keep, F.inline("pieces"))


def packed(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """The pieces of all ``docs`` with their sequence and their offset in it."""
    return pack(stored(pieces(docs, tokenizer, capacity), "pieces"), ["doc_id", "piece"], capacity)


def packed_in_order(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """As ``packed``, for ``docs`` read from Parquet files: sequences follow the order of the files and of the rows in them.

    Each sequence is numbered by the place of its first piece in that order.
    """
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    rows = docs.select("doc_id", "text", file.alias("file"), F.col("_metadata.row_index").alias("row"))
    cut = stored(pieces(rows, tokenizer, capacity, keep=("file", "row")), "pieces")
    at = F.row_number().over(Window.partitionBy("file").orderBy("row", "piece")).cast("long")
    return pack(stored(cut.withColumn("at", at), "ordered-pieces"), ["doc_id", "piece"], capacity, ("file", "at")).drop("file", "row", "at")
