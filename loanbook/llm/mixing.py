"""Interleaves the documents of several sources so that every stretch keeps their target weights.

Each source is cut into blocks of about equal text. Its k-th block is released
at k / weight and due at (k + 1) / weight; of the released blocks, the one due
first is next. At any time each source is then less than one block away from
its target share. Weights are fractions of a period, so one period's schedule
repeats for as long as all sources last and the place of any block follows by
arithmetic. When a source ends, the others go on in their proportions: no
document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 1024
BLOCK_CHARS = 65_536
#: Sources beyond this many, smallest first, share one queue.
QUEUES = 1000


def period_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period of sum(shares) slots, earliest due block first."""
    period = sum(shares.values())
    coming = sorted((0, name, 0) for name in shares)
    heapq.heapify(coming)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in shares}
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            _, name, k = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(k + 1) * period // shares[name]), name, k))
        _, name, k = heapq.heappop(ready)
        slots[name].append(slot)
        if k + 1 < shares[name]:
            heapq.heappush(coming, ((k + 1) * period // shares[name], name, k + 1))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> dict[str, list[tuple]]:
    """For each source, its stretches (first block, first slot, blocks a period, period, slots in a period)."""
    left = {name: n for name, n in blocks.items() if n > 0}
    found: dict[str, list[tuple]] = {name: [] for name in blocks}
    done, slot = dict.fromkeys(blocks, 0), 0
    while left:
        total = sum(weights[name] for name in left)
        length = max(period, 4 * len(left))
        shares = {name: max(1, round(length * weights[name] / total)) for name in left}
        length, slots = sum(shares.values()), period_slots(shares)
        ends = [(n - 1) // shares[name] * length + slots[name][(n - 1) % shares[name]] + 1 for name, n in left.items()]
        end = min(ends)
        for name in list(left):
            found[name].append((done[name], slot, shares[name], length, slots[name]))
            used = end // length * shares[name] + bisect_left(slots[name], end % length)
            done[name] += used
            left[name] -= used
            if not left[name]:
                del left[name]
        slot += end
    return found


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """``docs`` (doc_id, text, source) with queue, block and slot; read by slot, the sources are mixed.

    ``weights`` gives the target share of each source's text; sources without
    one get the smallest weight. By default a weight is the square root of the
    source's size, so that large sources lead without crowding out the rest. A
    block holds the documents of one queue that begin in the same ``block_chars``
    of its text, read in the order of their hashes. NULL and empty source names share a queue; empty texts
    count as one character. Columns of ``docs`` named like the new ones are
    replaced. No rows give no rows.
    """
    docs = docs.drop("queue", "block", "slot")
    name = F.coalesce("source", F.lit(""))
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy(name.alias("name")).agg(F.sum(size).alias("size"))
    top = {r["name"]: r["size"] for r in sizes.orderBy(F.desc("size"), "name").limit(QUEUES).collect()}
    rest = sizes.where(~F.col("name").isin(list(top))).agg(F.sum("size")).first()[0] if len(top) == QUEUES else None
    queues = {**top, **({"\0others": rest} if rest else {})}
    if weights is None:
        weights = {q: n**0.5 for q, n in queues.items()}
    least = min(weights.values(), default=1.0)
    blocks = {q: -(-n // block_chars) for q, n in queues.items()}
    found = schedule(blocks, {q: weights.get(q, least) for q in queues}, period)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("long")
    def slot(queue: pd.Series, block: pd.Series) -> pd.Series:
        block, slot = block.to_numpy(), np.zeros(len(queue), np.int64)
        for name in queue.unique():
            own = np.flatnonzero(queue == name)
            for first, start, each, length, slots in shared.value[name]:
                late = own[block[own] >= first]
                turn, place = np.divmod(block[late] - first, each)
                slot[late] = start + turn * length + np.array(slots)[place]
        return pd.Series(slot)

    # Running sums of text: over ranges of hashes first, then within each range.
    order = F.xxhash64("doc_id")
    queue = F.when(name.isin(list(top)), name).otherwise("\0others")
    dealt = docs.withColumns({"queue": queue, "_order": order, "_range": F.shiftright(order, 56), "_size": size})
    ranges = dealt.groupBy("queue", "_range").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("queue").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("queue", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("queue", "_range").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("_size").over(before), F.lit(0))
    cut = dealt.join(F.broadcast(ranges), ["queue", "_range"]).withColumn("block", F.floor(start / block_chars))
    return cut.select(*docs.columns, "queue", "block", slot("queue", "block").alias("slot"))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` in the order of the mix, over partitions and within them."""
    own = F.struct(*docs.columns).alias("_row")
    ordered = mixed(docs.select("doc_id", "text", "source", own), weights)
    return ordered.orderBy("slot", F.xxhash64("doc_id")).select("_row.*")
