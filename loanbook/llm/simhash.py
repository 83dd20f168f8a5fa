"""Near-duplicate texts by 64-bit SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within the maximum bit distance are linked, and linked texts form
groups. Two fingerprints that differ in at most d bits agree on at least two of
d + 2 bit blocks, so every fingerprint is filed once under each pair of blocks.
Within a file, fingerprints are sorted by Gray rank, which puts similar ones
side by side, and a tree is laid over them: a node keeps the bits on which
everything below it agrees. Two nodes are compared as wholes: when their shared
bits already differ too often, all pairs below are pruned; when they cannot
differ too often, all are linked at once; else their children are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import components
from loanbook.llm.shared import map_column, stored
from loanbook.llm.texts import lower_words

SEED = 42
#: Files of more fingerprints than this are dealt out as pairs of parts.
PART_ROWS = 30_000
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned integer; zero for a text without words.

    A bit is set when it is set in more than half of the XXH64 values of the
    text's shingles, repeats included; fewer words than a shingle make one.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts, ends = (ends - lengths)[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        span = zip(starts[at : at + 65536], ends[at : at + 65536])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in span), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after uniting the groups of a[i] and b[i]; a label is its group's first position."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def near_groups(codes: np.ndarray, files: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first position of the group that links within its file join it to.

    ``codes`` (uint64) come sorted by file and Gray rank. Level by level, each
    node's two children are joined, after everything below them has been:
    nodes that already belong to one group need no comparison.
    """
    labels = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]]) if len(codes) else labels
    sizes = np.diff(np.r_[starts, len(codes)])
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    if not len(starts):
        return labels
    # Only files of two or more take part; each starts at a multiple of its padded size.
    height = np.ceil(np.log2(sizes)).astype(np.int64)
    order = np.argsort(-height, kind="stable")
    starts, sizes, height = starts[order], sizes[order], height[order]
    room = 1 << height
    base = np.cumsum(room) - room
    total = int(room.sum())
    slot = np.repeat(base, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    member = np.full(total, -1)
    member[slot] = np.repeat(starts, sizes) + slot - np.repeat(base, sizes)
    full = member >= 0
    # ones and zeros: the bits that are set, or clear, in everything below a node.
    ones, zeros = [np.full(total, _ALL)], [np.full(total, _ALL)]
    ones[0][full], zeros[0][full] = codes[member[full]], ~codes[member[full]]
    for _ in range(int(height[0])):
        for kept in (ones, zeros):
            below = kept[-1][: len(kept[-1]) // 2 * 2]
            kept.append(below[::2] & below[1::2])
    for level in range(1, int(height[0]) + 1):
        count = int((room[height >= level] >> level).sum())
        own = np.where(full, labels[member], len(codes))
        low, high = [own], [np.where(full, own, -1)]
        for _ in range(level - 1):
            cut = len(low[-1]) // 2 * 2
            low.append(np.minimum(low[-1][:cut:2], low[-1][1:cut:2]))
            high.append(np.maximum(high[-1][:cut:2], high[-1][1:cut:2]))
        a = np.arange(count) * 2
        b, links = a + 1, []
        for at in range(level - 1, -1, -1):
            one, zero = ones[at], zeros[at]
            # An empty node has both: it agrees and disagrees with all, and has no members.
            some = (high[at][a] >= 0) & (high[at][b] >= 0)
            same = (low[at][a] == high[at][b]) & (low[at][b] == high[at][a])
            some &= ~same
            a, b = a[some], b[some]
            differ = np.bitwise_count((one[a] & zero[b]) | (zero[a] & one[b]))
            a, b = a[differ <= distance], b[differ <= distance]
            agree = np.bitwise_count((one[a] & one[b]) | (zero[a] & zero[b]))
            near = agree >= 64 - distance
            links.append((at, a[near], b[near]))
            a, b = a[~near], b[~near]
            if not at or not len(a):
                break
            a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        for at, a, b in links:
            if len(a):
                # All of a is near all of b: tie every member below either node to the first of a.
                width = np.arange(1 << at)
                first = member[a << at]
                for node in (a, b):
                    below = member[(node << at)[:, None] + width]
                    there = below >= 0
                    labels = _joined(labels, np.repeat(first, there.sum(1)), below[there])
    return labels


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(shift, bits) of distance + 2 blocks that make up 64 bits."""
    cuts = np.linspace(0, 64, distance + 3).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _files(code: Column, distance: int) -> Column:
    """The files of a fingerprint: its bits in two of the blocks, and which two."""
    part = lambda at, bits: F.shiftrightunsigned(code, at).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    pairs = combinations(_blocks(distance), 2)
    return F.array(
        *(F.xxhash64(F.lit(n), part(*one), part(*two)) for n, (one, two) in enumerate(pairs))
    )


def _links(distance: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            rows = batch if left is None else pd.concat([left, batch])
            file = rows["file"].to_numpy() + rows["part"].to_numpy()
            # The last file may go on in the next batch.
            whole = int(np.flatnonzero(np.r_[True, file[1:] != file[:-1]])[-1]) if len(rows) else 0
            left = rows.iloc[whole:]
            if whole:
                yield linked(rows.iloc[:whole], file[:whole])
        if left is not None and len(left):
            yield linked(left, left["file"].to_numpy() + left["part"].to_numpy())

    def linked(rows: pd.DataFrame, file: np.ndarray) -> pd.DataFrame:
        codes, ids = rows["code"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        order = np.lexsort((gray_rank(codes), np.cumsum(np.r_[False, file[1:] != file[:-1]])))
        first = near_groups(codes[order], file[order], distance)
        tied = np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"a": ids[order][tied], "b": ids[order][first[tied]]})

    return run


def link_codes(codes: DataFrame, distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """(a, b): links that join every two of ``codes`` (code long, id long) within ``distance`` bits.

    Codes and ids are unique. Pairs inside a group are not listed; the links
    span it. A file that holds more than ``part_rows`` codes is cut into parts,
    and each pair of parts is searched by itself, so no task holds a whole one.
    """
    filed = codes.select("code", "id", F.explode(_files(F.col("code"), distance)).alias("file"))
    large = filed.groupBy("file").count().where(F.col("count") > part_rows)
    large = large.select("file", F.ceil(F.col("count") / part_rows).cast("long").alias("parts"))
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64(F.least(own, other), F.greatest(own, other)))
    filed = filed.join(large, "file", "left").select(
        "file", "code", "id", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))).alias("part")
    )
    dealt = filed.repartition("file", "part").sortWithinPartitions("file", "part")
    return dealt.mapInPandas(_links(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, code long, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach. NULL and wordless
    texts have the fingerprint zero and are linked like any other; rows with
    equal text share a component; a NULL doc_id gets that of its fingerprint,
    or NULL where only such rows have it. No rows give no rows.
    """
    codes = lambda texts: {"code": np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marked = stored(map_column(texts, "text", codes, "code long"), "fingerprints")
    distinct = stored(marked.groupBy("code").agg(F.min("doc_id").alias("id")), "codes")
    groups = components(link_codes(distinct.where("id IS NOT NULL"), distance))
    named = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "code").select("doc_id", "code", "component_id")
