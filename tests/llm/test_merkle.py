"""Merkle proofs against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loanbook.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def plain_digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root and, for each leaf, its siblings from the bottom up as (before, after)."""
    nodes, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // fanout * fanout
            run = nodes[start : start + fanout]
            paths[i].append(("".join(run[: place - start]), "".join(run[place - start + 1 :])))
            at[i] = place // fanout
        nodes = [sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def made(spark, counts):
    rows = [(i, f"s{i % 3}", lang, None if i % 5 == 0 else i, f"text \u00e9 {i}") for i, lang in enumerate(x for lang, n in counts for x in [lang] * n)]
    return rows, spark.createDataFrame([(*r, 1, "k") for r in rows[::-1]], "doc_id long, source string, lang string, n_chars long, text string, place int, path string")


@pytest.mark.parametrize("fanout, block", [(2, 8), (2, 1024), (3, 9), (4, 4)])
def test_proofs_against_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block)
    rows, docs = made(spark, [("en", 77), (None, 1), ("\u00e9o", 8), ("de", 17), ("Z", 2), ("", 3)])
    recorded = merkle.digest(*map(F.col, COLUMNS))
    altered = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.digest(*(altered if c == "n_chars" else F.col(c) for c in COLUMNS))
    got = {r.doc_id: r for r in merkle.proven(docs, "lang", "doc_id", recorded, found, fanout).collect()}
    assert len(got) == len(rows)
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    own = {n: plain_tree([plain_digest(*r) for r in trees[n]], fanout) for n in names}
    root, upper = plain_tree([own[n][0] for n in names], fanout)
    for name, above in zip(names, upper):
        for row, path in zip(trees[name], own[name][1]):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (plain_digest(*row), own[name][0], root)
            assert [tuple(p) for p in r.path] == path + above
            assert r.verified == (r.folded_root == root) == (row[0] % 7 > 0 or row[3] is None)


def test_odd_documents(odd_docs):
    leaf = merkle.digest(F.col("doc_id"), F.col("text"))
    found = merkle.proven(odd_docs, "source", "doc_id", leaf, leaf)
    assert found.count() == odd_docs.count() == found.where("verified").count() and found.select("root").distinct().count() == 1
    again = merkle.proven(odd_docs.orderBy(F.desc("doc_id")), "source", "doc_id", leaf, leaf)
    assert again.first().root == found.first().root
    assert merkle.proven(odd_docs.limit(0), "source", "doc_id", leaf, leaf).count() == 0
    lone = merkle.proven(odd_docs.where("doc_id = 9"), "source", "doc_id", leaf, leaf).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root and lone.path == []


def test_every_row_of_a_repeated_key_gets_a_place(spark):
    rows = spark.range(4000).select(F.lit("t").alias("tree"), F.lit(1).alias("key"), F.lit("x").alias("digest"))
    found = merkle.numbered(rows.repartition(4), "key")
    assert sorted(r.place for r in found.select("place").collect()) == list(range(4000))
