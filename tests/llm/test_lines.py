"""Repeated lines against a plain edit distance."""

import random

from pyspark.sql import functions as F

from loanbook.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, most):
    letters = list(text)
    for _ in range(rng.randint(0, most)):
        at = rng.randint(0, len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
    return "".join(letters)


def test_banded_distance(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(500):
        a = "".join(rng.choices("abé", k=rng.randint(0, 9)))
        pairs.append(sorted((a, changed(rng, a, 4)), key=len, reverse=True))
    for k in (1, 3):
        rows = spark.createDataFrame(pairs, "a string, b string").where(F.length("a") - F.length("b") <= k)
        for r in rows.withColumn("d", line_dedup.edits(F.col("a"), F.col("b"), k)).collect():
            true = distance(r.a, r.b)
            assert r.d == true if true <= k else r.d > k


def test_repeated_lines_by_comparing_all(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcd", k=rng.randint(7, 12))) for _ in range(10)]
    texts = [(i, "\n".join(changed(rng, rng.choice(lines), 3) for _ in range(rng.randint(1, 5)))) for i in range(50)]
    places = [(line, (i, n)) for i, text in texts for n, line in enumerate(text.split("\n")) if len(line) >= 6]
    first = {}
    for line, place in places:
        first.setdefault(line, place)
    for k in (1, 2):
        near = {a for a in first if any(first[b] < first[a] and distance(a, b) <= k for b in first)}
        want = {(place) for line, place in places if line in near or first[line] != place}
        got = line_dedup.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), k, 6).collect()
        assert {(r.doc_id, n) for r in got for n in r.dropped} == want


def test_odd_documents(odd_docs):
    left = line_dedup.without_repeated_lines(odd_docs)
    rows = left.collect()
    assert len(rows) == odd_docs.count() and left.columns == [*odd_docs.columns, "n_dropped"]
    assert sorted(r.text for r in rows if r.doc_id == 2) == ["", ""]
    assert all(r.text is None for r in rows if r.doc_id == 3)
    assert line_dedup.without_repeated_lines(odd_docs.limit(0)).count() == 0


def test_plan_has_no_python(odd_docs):
    plan = line_dedup.without_repeated_lines(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
