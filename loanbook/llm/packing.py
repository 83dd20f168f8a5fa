"""Packs documents into sequences of a fixed length by patterns fitted to their length histogram.

All decisions are made on the histogram of lengths, whose size does not depend
on the corpus. Patterns of up to three coarse lengths that fill a sequence are
enumerated; non-negative least squares finds how often to repeat each so that
together they use up the histogram; the rounded counts are carried out with
exact lengths, and what is left goes where it fits best. The plan says which
lengths share a sequence, and how often. Pieces then take their places in it by
their number among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STEPS = 256  # coarse lengths in a sequence
_GROUP_PIECES = 1 << 17  # pieces numbered together


def nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that makes a @ x closest to b, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(6 * len(b)):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, abs(b).max()):
            break
        used[best] = True
        while True:
            free = np.flatnonzero(used)
            found = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if found.min() > 0:
                x[:] = 0
                x[free] = found
                break
            low = found <= 0
            gap = x[free][low] - found[low]
            step = np.min(np.divide(x[free][low], gap, out=np.zeros(len(gap)), where=gap > 0))
            x[free] += step * (found - x[free])
            used[free[(x[free] <= 1e-12) & low]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def _patterns(steps: int) -> list[tuple[int, ...]]:
    """Up to three coarse lengths, largest first, that add up to ``steps``."""
    pairs = [(steps - b, b) for b in range(1, steps // 2 + 1)]
    threes = [(steps - b - c, b, c) for c in range(1, steps // 3 + 1) for b in range(c, (steps - c) // 2 + 1)]
    return [(steps,), *pairs, *threes]


class _Stock:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = {n: int(c) for n, c in enumerate(counts) if n and c}
        self.lengths = sorted(self.counts)

    def longest(self, most: int) -> int:
        """The longest remaining length of at most ``most``, or 0."""
        at = bisect_left(self.lengths, most + 1)
        return self.lengths[at - 1] if at else 0

    def take(self, lengths: tuple[int, ...], most: int) -> int:
        """Takes pieces of these lengths, ``most`` times or as often as they last."""
        times = min([most, *(self.counts[n] // lengths.count(n) for n in set(lengths))])
        for n in lengths if times else ():
            self.counts[n] -= times
            if not self.counts[n]:
                del self.counts[n]
                self.lengths.remove(n)
        return times


def plan(counts: np.ndarray, steps: int = STEPS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, sequences): which lengths share a sequence, and in how many sequences.

    ``counts[n]`` pieces have length n; the last index is a sequence's length.
    Every piece gets a place.
    """
    full = len(counts) - 1
    stock, groups = _Stock(counts), []
    steps = min(steps, full)
    if stock.lengths and steps > 2:
        coarse = -(-np.arange(len(counts)) * steps // full)
        demand = np.bincount(coarse, weights=counts, minlength=steps + 1)[1:]
        patterns = _patterns(steps)
        uses = np.zeros((steps, len(patterns)))
        for column, pattern in enumerate(patterns):
            np.add.at(uses[:, column], np.array(pattern) - 1, 1)
        repeats = np.rint(nonnegative_fit(uses, demand)).astype(int)
        for column in np.argsort(-repeats, kind="stable"):
            left = int(repeats[column])
            while left > 0:
                chosen: tuple[int, ...] = ()
                for n in patterns[column][:-1]:
                    chosen += (stock.longest(n * full // steps),)
                # The last one fills what the exact lengths have left.
                chosen += (stock.longest(full - sum(chosen)),)
                close = sum(chosen) > full - 2 * full // steps
                if not all(chosen) or not close or not (times := stock.take(chosen, left)):
                    break
                groups.append((chosen, times))
                left -= times
    # Best fit for the rest, longest first; open sequences are kept by their free length.
    spare: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    sizes: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        free = full - sum(lengths)
        if free not in spare:
            insort(sizes, free)
        spare.setdefault(free, []).append((lengths, times))

    for lengths, times in groups:
        put(lengths, times)
    for n in reversed(list(stock.lengths)):
        left = stock.counts[n]
        while left:
            at = bisect_left(sizes, n)
            if at == len(sizes):
                each = min(full // n, left)
                put((n,) * each, left // each)
                left -= left // each * each
                continue
            lengths, times = spare[sizes[at]].pop()
            if not spare[sizes[at]]:
                del spare[sizes.pop(at)]
            each = min((full - sum(lengths)) // n, max(1, left // times))
            used = min(times, left // each)
            if times > used:
                put(lengths, times - used)
            put(lengths + (n,) * each, used)
            left -= used * each
    return [group for free in sizes for group in spare[free]]


def _spread(groups: list[tuple[tuple[int, ...], int]], parts: int = 64) -> list[tuple[tuple[int, ...], int]]:
    """The same sequences dealt evenly over consecutive ``parts``, so that all patterns advance through the pieces together."""
    found = []
    for part in range(parts):
        for n, (lengths, times) in enumerate(groups):
            phase = 37 * n % parts  # else all rare patterns would wait for the last part
            if here := (times * (part + 1) + phase) // parts - (times * part + phase) // parts:
                found.append((lengths, here))
    return found


def _places(groups: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset), sorted: where pieces of a length go from a number on."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in groups:
        offset = 0
        for n in lengths:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, key: list[str], capacity: int, order: tuple[str, str] | None = None) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each of them lies in a sequence of ``capacity``.

    ``key`` tells the pieces apart; ``length`` is from 1 to ``capacity``.
    Sequences have no gaps before their last piece. Repeated rows get places of
    their own; no pieces, no sequences. ``pieces`` is read several times and
    should be stored.

    ``order`` names two columns, a part and a position unique in it, for pieces that have
    an order of their own. Pieces of equal length are then handed out in that order,
    and a sequence is numbered by the first of its pieces.
    """
    if order:
        group, rank = F.col(order[0]), [order[1]]
    else:  # groups that do not grow with the number of pieces
        group, rank = F.pmod(F.xxhash64(*key), F.lit(pieces.count() // _GROUP_PIECES + 1)), key
    dealt = pieces.withColumn("_group", group)
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("_count")).collect():  # one row for each length
        counts[length] = count
    groups = plan(counts)
    places = _places(_spread(groups) if order else groups)
    numbers = int(counts.sum()) + 1
    firsts = places[:, 0].astype(object) * numbers + places[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((places, firsts.astype(np.int64)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        places, firsts = shared.value
        n, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(firsts, n * numbers + number, "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + number - places[at, 1], "offset": places[at, 3]})

    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*rank)) - 1
    placed = dealt.withColumn("_number", number).join(starts, ["length", "_group"])
    placed = placed.withColumn("_place", place("length", F.col("_start") + F.col("_number"))).select(*pieces.columns, "_place.sequence_id", "_place.offset")
    if not order:
        return placed
    first = F.min(F.shiftleft(F.col(order[0]), 40) + F.col(order[1])).over(Window.partitionBy("sequence_id"))
    return placed.withColumn("sequence_id", first)
