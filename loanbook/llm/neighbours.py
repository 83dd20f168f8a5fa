"""Approximate nearest neighbours by cosine, through a few random projections and a kd-tree.

Vectors are scaled to length one, where the largest cosine is the smallest
distance, and projected on a few random directions. A squared distance between
projections, divided by the true one, follows a chi-square distribution. So the
search goes through the leaves of a kd-tree over the projections, nearest
first, computes true distances, and stops once a vector as near as the worst
one found would almost surely have shown up by then.

Vectors are dealt into blocks of bounded size, each with its own tree, and so
are the queries; every block of queries meets every block of vectors once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
#: Chance that a true neighbour has shown up when the search stops, at least.
CONFIDENCE = 0.97
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
_LEAF = 32
#: Cosines that agree in so many decimal places tie; the rest is rounding.
DIGITS = 12


def chi_square(x: np.ndarray, freedom: int) -> np.ndarray:
    """Chance that a chi-square variable with an even number of degrees of freedom is at most x."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def leaves(points: np.ndarray, size: int = _LEAF) -> list[np.ndarray]:
    """The leaves of a kd-tree: rows of ``points``, halved along the widest direction until ``size`` or fewer are left."""
    found, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            found.append(part)
            continue
        own = points[part]
        along = own[:, np.ptp(own, axis=0).argmax()]
        half = len(part) // 2
        order = np.argpartition(along, half)
        parts += [part[order[:half]], part[order[half:]]]
    return found


def search(vectors: np.ndarray, queries: np.ndarray, k: int, confidence: float = CONFIDENCE, seed: int = 7) -> np.ndarray:
    """For each query, the rows of (at most) k vectors found nearest; -1 where there are fewer. All have length one."""
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], DIRECTIONS))
    points, goals = vectors @ directions, queries @ directions
    parts = leaves(points)
    low, high = (np.array([f(points[p], axis=0) for p in parts]) for f in (np.min, np.max))
    members = np.full((len(parts), max(map(len, parts))), -1)
    for row, part in zip(members, parts):
        row[: len(part)] = part
    gaps = sum(np.maximum(0, np.maximum(low[:, i] - goals[:, i : i + 1], goals[:, i : i + 1] - high[:, i])) ** 2 for i in range(DIRECTIONS))
    order = np.argsort(gaps, axis=1)
    best = np.full((len(queries), k), -1)
    near = np.full((len(queries), k), np.inf)
    active = np.arange(len(queries))
    for turn in range(len(parts)):
        leaf = order[active, turn]
        with np.errstate(divide="ignore", invalid="ignore"):
            sure = chi_square(gaps[active, leaf] / near[active, -1], DIRECTIONS) >= confidence
        active, leaf = active[~sure], leaf[~sure]
        if not len(active):
            break
        rows = members[leaf]
        away = 2 - 2 * np.einsum("qd,qnd->qn", queries[active], vectors[rows])
        away = np.concatenate([near[active], np.where(rows < 0, np.inf, np.maximum(away, 0))], axis=1)
        rows = np.concatenate([best[active], rows], axis=1)
        first = np.argsort(away, axis=1, kind="stable")[:, :k]
        near[active], best[active] = np.take_along_axis(away, first, 1), np.take_along_axis(rows, first, 1)
    return np.where(np.isinf(near), -1, best)


def _block(k: int, confidence: float):
    schema = "query_id long, vec_id long, score double"

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(queries) or not len(rows):
            return empty
        ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
        vectors, goals = (np.stack(t["vector"].to_list()).astype(float) for t in (rows, queries))
        scale = lambda v: v / np.sqrt((v * v).sum(1, keepdims=True))
        # Vectors of one direction are one to the search; of each, the k + 1 smallest ids can matter.
        distinct, group = np.unique(np.round(scale(vectors), DIGITS), axis=0, return_inverse=True)
        order = np.lexsort((ids, group.reshape(-1)))
        starts = np.searchsorted(group.reshape(-1)[order], np.arange(len(distinct) + 1))
        found = search(scale(distinct), scale(goals), k + 1, confidence)
        out = []
        for i, near in enumerate(found):
            near = near[near >= 0]
            own = [order[starts[g] : min(starts[g] + k + 1, starts[g + 1])] for g in near]
            at = np.concatenate(own) if own else np.zeros(0, np.int64)
            at = at[ids[at] != asked[i]]
            size = np.sqrt((vectors[at] ** 2).sum(1)) * np.sqrt((goals[i] ** 2).sum())
            score = (vectors[at] * goals[i]).sum(1) / size
            top = np.lexsort((ids[at], -np.round(score, DIGITS)))[:k]
            out.append(pd.DataFrame({"query_id": asked[i], "vec_id": ids[at[top]], "score": score[top]}))
        return pd.concat(out)

    return run, schema


def nearest(table: DataFrame, asked: Column, k: int = 5, confidence: float = CONFIDENCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows found nearest to each row of ``table`` (vec_id, embedding) that is ``asked``.

    score is the cosine of the original vectors; ties go to the smaller vec_id,
    and a row is not its own neighbour. Vectors that are NULL, zero or hold a
    NULL or non-finite component, and rows without a vec_id, take no part; only
    vectors of equal length are compared. No queries give no rows.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), asked.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & usable).withColumn("width", F.size("vector"))
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, parts = max(1, math.ceil(total / block_rows)), max(1, math.ceil(queries / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = ["width", "block", "part"]
    candidates = rows.select("id", "vector", "width", own(blocks).alias("block"), every(parts).alias("part"))
    goals = rows.where("asked").select("id", "vector", "width", every(blocks).alias("block"), own(parts).alias("part"))
    run, schema = _block(k, confidence)
    met = goals.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(lambda q, v: run(q, v), schema).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
