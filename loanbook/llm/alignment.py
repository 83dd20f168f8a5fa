"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenization is a sparse 0/1 matrix with a row for every token and a column
for every byte. Multiplying one by the transpose of the other, row by row, gives
the tokens that overlap and by how many bytes. Bytes at which tokens of both
sides end cut a text into groups; the same product over group columns gives the
tokens that share a group.

A pair of token ids that many documents hold linked is a reliable translation,
a rare one an accident of where the pieces fell. `compared` counts that over the
whole corpus and tells how far each document keeps to the usual pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.shared import map_column, stored

#: So many id pairs, the most frequent ones, go to every worker with their counts (17 bytes each); the others are joined.
COMMON_PAIRS = 1 << 18
#: A worker counts so many id pairs at a time.
COUNTED_AT_ONCE = 1 << 22
#: An encoder forgets what it knows when the parts of texts that it knows are longer together.
REMEMBERED_CHARS = 1 << 22
_NO_IDS = np.zeros(0, np.int64)
_pairs: dict[str, "TokenizerPair"] = {}


@dataclass(frozen=True)
class Csr:
    """A sparse 0/1 matrix: row i has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        """The row of each one."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @property
    def transposed(self) -> Csr:
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Csr(starts, self.rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of ``left`` times ``right``, in order.

    Row i merges those rows of ``right`` that row i of ``left`` has ones for
    (Gustavson's method); no entry that is zero is ever touched.
    """
    first = right.starts[left.columns]
    taken = right.starts[left.columns + 1] - first
    place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken - first, taken)
    merged, values = np.unique(np.repeat(left.rows, taken) * right.width + right.columns[place], return_counts=True)
    return merged // max(right.width, 1), merged % max(right.width, 1), values


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of one text: token ids and the byte after each token."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    @cached_property
    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token of a, token of b and the number of bytes that both cover."""
        a, b = (
            Csr(np.concatenate([[0], ends]), np.arange(size := int(ends[-1]) if len(ends) else 0), size)
            for ends in (self.a_ends, self.b_ends)
        )
        return product(a, b.transposed)

    @cached_property
    def groups(self) -> tuple[Csr, Csr]:
        """For each side, the group that each token lies in."""
        cuts = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        return tuple(Csr(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts)) for ends in (self.a_ends, self.b_ends))

    @property
    def shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Token of a and token of b, for all that share a group."""
        a, b = self.groups
        return product(a, b.transposed)[:2]


class Encoder:
    """Token ids of texts, part by part, as no token crosses the border of two parts; each distinct part is encoded once."""

    def __init__(self, parts: str, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]) -> None:
        self.parts, self.encode, self.spelled = re.compile(parts).findall, encode, spelled
        self.sizes = np.array(list(map(len, spelled)))
        self.known: dict[str, bytes | None] = {}
        self.held = 0

    def __call__(self, text: str) -> np.ndarray | None:
        """The ids of ``text``; None where they don't give it back."""
        own, known = self.parts(text), self.known
        if new := [p for p in set(own) if p not in known]:
            if self.held > REMEMBERED_CHARS:
                known.clear()
                self.held, new = 0, list(set(own))
            for part, ids in zip(new, self.encode(new)):
                known[part] = array("I", ids).tobytes() if b"".join(map(self.spelled.__getitem__, ids)) == part.encode() else None
                self.held += len(part)
        found = list(map(known.__getitem__, own))
        return None if None in found else np.frombuffer(b"".join(found), "u4").astype(np.int64)


class TokenizerPair:
    """A byte-level BPE (a) and a sentencepiece BPE with byte fallback (b)."""

    def __init__(self, a: str, b: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        first.encode_special_tokens = True
        letters = _byte_letters()
        a_bytes = [b""] * first.get_vocab_size()
        for token, i in first.get_vocab(with_added_tokens=False).items():
            a_bytes[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
        b_bytes = [
            bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(second.id_to_piece, range(second.get_piece_size())))
        ]
        # Byte-level tokens hold white space only before other characters; pieces hold spaces only at their start.
        self.a = Encoder(r"\s*\S+|\s+", lambda parts: [e.ids for e in first.encode_batch_fast(parts, add_special_tokens=False)], a_bytes)
        space = [second.piece_to_id("▁")]  # encoding adds it before a text, but not to an empty one
        self.b = Encoder(r" +[^ ]*", lambda parts: [ids or space for ids in second.encode([p[1:] for p in parts], num_threads=1)], b_bytes)
        #: Type that holds the number of any id pair.
        self.kind = "u4" if len(a_bytes) * len(b_bytes) < 1 << 32 else "u8"
        digits = [str(i).encode() for i in range(max(len(a_bytes), len(b_bytes)))]
        self.marked = [d + mark for mark in (b",", b"|", b";") for d in digits]

    def __call__(self, texts: list[str | None]) -> Iterator[Alignment]:
        """An alignment of each text after a space; it has no tokens where the ids don't give the text back."""
        for text in texts:
            a, b = (self.a(f" {text}"), self.b(f" {text}")) if text else (None, None)
            if a is None or b is None:
                yield Alignment(_NO_IDS, _NO_IDS, _NO_IDS, _NO_IDS)
            else:
                yield Alignment(a, self.a.sizes[a].cumsum(), b, self.b.sizes[b].cumsum())

    def group_text(self, found: Alignment) -> bytes:
        """The ids of each group, as in ``1,2|3;4|5,6``."""
        a, b = found.groups
        group = np.concatenate([a.columns, b.columns])
        order = np.argsort(group, kind="stable")
        side = (order >= len(found.a)).astype(int)
        ends = np.flatnonzero(np.diff(group[order] * 2 + side))
        mark = np.zeros(len(order), int)
        mark[ends] = 1 + side[ends]
        ids = np.concatenate([found.a, found.b])[order]
        return b"".join(map(self.marked.__getitem__, (mark * (len(self.marked) // 3) + ids).tolist()))[:-1]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


def _shipped(spark: SparkSession, a: str, b: str) -> Broadcast:
    """Both tokenizers' files, which have a fixed size, for the workers."""
    return spark.sparkContext.broadcast((Path(a).read_text(), Path(b).read_bytes()))


def _pair(files: Broadcast) -> TokenizerPair:
    """This worker's tokenizers for the shipped files; they live as long as the worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (key := files.value) not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenizerPair(*key)
    return _pairs[key]


def aligned(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The links between the tokens of each text of ``docs`` (doc_id, text), a tokenizer file ``a`` and a model ``b``.

    a_ids and b_ids hold the ids; overlaps has the positions in them of every two
    tokens that have bytes in common, with their number; shared has those of all
    that share a group. Texts that are NULL, empty or not given back by the ids have
    empty lists. Repeated rows stay; other columns go.
    """
    files = _shipped(docs.sparkSession, a, b)
    names = ("a_ids", "b_ids", "over_a", "over_b", "bytes", "shared_a", "shared_b")

    def link(texts: list[str | None]) -> dict:
        found = [(x.a, x.b, *x.overlaps, *x.shared) for x in _pair(files)(texts)]
        return {name: [row[n] for row in found] for n, name in enumerate(names)}

    zipped = lambda **parts: F.arrays_zip(*(F.col(c).alias(n) for n, c in parts.items()))
    return map_column(docs.select("doc_id", "text"), "text", link, ", ".join(f"{n} array<int>" for n in names)).select(
        "doc_id", "a_ids", "b_ids", zipped(a="over_a", b="over_b", bytes="bytes").alias("overlaps"), zipped(a="shared_a", b="shared_b").alias("shared")
    )


def compared(docs: DataFrame, a: str, b: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of each text of ``docs`` (doc_id, text) align, and how usual its links are in all of them.

    n_a, n_b, n_groups, n_links (overlapping tokens) and n_shared (tokens that share a
    group) describe the text, groups_sha256 its groups. An id pair counts once for every
    row of ``docs`` that links it: count_sum adds up the counts of the text's links, n_best
    counts those whose pair is the most frequent of its ``a`` id, ties included. Texts
    that are NULL, empty or not given back by the ids have zeros and an empty
    groups_sha256. Repeated rows stay and count each time; other columns go.
    """
    spark, files = docs.sparkSession, _shipped(docs.sparkSession, a, b)
    width, kind = len(_pair(files).b.spelled), _pair(files).kind

    def measure(texts: list[str | None]) -> dict:
        pair, rows = _pair(files), []
        for x in pair(texts):
            at_a, at_b, _ = x.overlaps
            ids, times = np.unique(x.a[at_a] * width + x.b[at_b], return_counts=True)
            in_a, in_b = (np.bincount(g.columns, minlength=g.width) for g in x.groups)
            digest = hashlib.sha256(pair.group_text(x)).hexdigest() if len(x.a) else ""
            rows.append((len(x.a), len(x.b), len(in_a), len(at_a), int(in_a @ in_b), digest, ids.astype(kind).tobytes(), times.astype("u4").tobytes()))
        return dict(zip(names, zip(*rows)))

    kinds = "n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, pairs binary, times binary"
    names = [k.split()[0] for k in kinds.split(", ")]
    measured = map_column(docs.select("doc_id", "text"), "text", measure, kinds)
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "links")

    count = lambda batches: _counted(batches, kind)
    counts = measured.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(_best_marked(counts, width), "pairs")
    common = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(pairs: list[bytes], times: list[bytes]) -> Iterator[tuple]:
        ids, counts, best = known.value
        for own, often in zip(pairs, times):
            own, often = np.frombuffer(own, kind).astype(np.int64), np.frombuffer(often, "u4").astype(np.int64)
            at = np.minimum(np.searchsorted(ids, own), max(len(ids) - 1, 0))
            found = ids[at] == own if len(ids) else np.zeros(len(own), bool)
            at, hits = at[found], often[found]
            yield int(hits @ best[at]), int(hits @ counts[at]), own[~found], often[~found]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*look_up(*(batch.column(c).to_pylist() for c in ("pairs", "times"))))) or [()] * 4
            columns = [batch.column(c) for c in kept] + [pa.array(m, k) for m, k in zip(made, (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum", "rare", "rare_times"])

    kept = ["row", "doc_id", *names[:-2]]
    more = T.StructType.fromDDL("n_best long, count_sum long, rare array<long>, rare_times array<long>")
    more = T.StructType(measured.select(*kept).schema.fields + more.fields)
    scored = stored(measured.mapInArrow(score, more), "usual-links")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
    rare = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")
    )
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rare, "row", "left").select("doc_id", *names[:-2], added("n_best", "more_best"), added("count_sum", "more"))


def _counted(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Id pairs and in how many of a task's rows each occurs, as parts that are still to be added up."""
    held: list[bytes] = []
    for batch in batches:
        held += batch.column(0).to_pylist()
        if sum(map(len, held)) > 4 * COUNTED_AT_ONCE:
            yield _counts(held, kind)
            held = []
    yield _counts(held, kind)


def _counts(held: list[bytes], kind: str) -> pa.RecordBatch:
    pairs, n = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])


def _best_marked(counts: DataFrame, width: int) -> DataFrame:
    """``counts`` with best: whether no other pair of the same first id is more frequent."""
    counts = counts.withColumn("a_id", F.floor(F.col("pair") / width))
    most = counts.groupBy("a_id").agg(F.max("n").alias("most"))  # one row for each id of a vocabulary
    return counts.join(F.broadcast(most), "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
