"""Quality rules, classifier, likelihood and neighbours against plain versions or held-out rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm import jobs, neighbours, quality_rules, subwords


def test_repeated_words():
    rng = random.Random(1)
    for _ in range(300):
        own = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 50))]
        runs = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        inside = {j for i in range(len(own) - 7) if runs[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(own) == len(inside)


def test_a_rule_that_is_often_wrong():
    rng = np.random.default_rng(7)

    def good_chance(votes, *asked):
        starts, weights = quality_rules.fitted(*np.unique(votes, axis=0, return_counts=True))
        asked = np.array(asked)
        return 1 / (1 + np.exp(starts + (asked == -1) @ weights[0].T + (asked == 1) @ weights[1].T).sum(1))

    fine, first = np.ones(7, int), np.array([-1, 1, 1, 1, 1, 1, 1])
    # Made-up votes: the first rule's limit lies amid ordinary texts, and some texts break the second and third rule.
    votes = np.where(rng.random((20_000, 7)) < 0.002, -1, 1)
    votes[:, 0] = rng.choice([-1, 0, 1], 20_000, p=[0.1, 0.12, 0.78])
    votes[:800, 1:3] = -1
    known = good_chance(votes, fine, first, [1, -1, -1, 1, 1, 1, 1])
    assert known[0] > 0.9 and known[1] > 0.5 and known[2] < 0.1
    often = np.where(rng.random((20_000, 7)) < [0.1, *[0.01] * 6], -1, 1)
    assert good_chance(often, fine)[0] > 0.9


def test_rules_and_classifier_on_labelled_documents(spark, data_root):
    data = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    judged = jobs.rule_judged_documents(spark, data).where("NOT base_failed").join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.97 * judged.count()
    unseen = jobs.document_quality(spark, data).where("held_out").join(labels, "doc_id")
    assert unseen.where("predicted = quality").count() >= 0.95 * unseen.count()


def test_odd_documents(odd_docs):
    judged = {r.doc_id: r for r in quality_rules.judged(odd_docs).collect()}
    assert len(judged) == odd_docs.select("doc_id").distinct().count()
    assert judged[3].n_words == 0 and not judged[3].kept and judged[7].n_repeat_words == 60_000
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = subwords.learned(odd_docs, labels)
    assert subwords.scored(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality_rules.judged(odd_docs.limit(0)).count() == 0
    assert subwords.scored(odd_docs.limit(0), subwords.learned(odd_docs, labels.limit(0))).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    vectors[:40] = vectors[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4050, [0.0] * 16), (4100, [math.nan] * 16), (None, [1.0] * 16), (4150, [1.0, None]), (4200, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, block_rows=700)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    size = np.sqrt((vectors**2).sum(1))
    hits = 0
    for i in range(0, 3000, 50):
        score = (vectors * vectors[i]).sum(1) / size / size[i]
        score[i] = -9
        hits += len(set(got[i]) & set(np.lexsort((np.arange(3000), -score))[:5].tolist()))
    assert hits >= 0.9 * 300 and got[0] == [1, 2, 3, 4, 5] and set(got) == set(range(0, 3000, 50))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_one_direction_tie(spark):
    lengths = np.random.default_rng(3).uniform(0.1, 9, 40)
    rows = [(i, (n * np.array([0.3, -1.7, 2.9])).tolist(), "clash") for i, n in enumerate(lengths)]
    table = spark.createDataFrame(rows + rows[7:8], "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5] and all(math.isclose(r.score, 1) for r in found)
