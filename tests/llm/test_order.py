"""Packing wastes little and loses nothing; mixing keeps every source near its share."""

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm import mixing, packing, token_pieces


def test_plan_places_every_length():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 513, 5000), np.full(7, 300), np.ones(9, int), np.zeros(0, int), rng.lognormal(5, 1, 3000).astype(int) % 512 + 1):
        counts = np.bincount(lengths, minlength=513)
        used, sequences = np.zeros(513, int), 0
        for group, times in packing.plan(counts):
            assert sum(group) <= 512 and times > 0
            np.add.at(used, list(group), times)
            sequences += times
        assert (used == counts).all()
    assert sequences <= lengths.sum() / 512 * 1.01 + 1


def test_packed_documents(odd_docs, tokenizer):
    rows = token_pieces.packed(odd_docs, tokenizer, 512).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 512 and sum(r.piece == 0 for r in rows) == odd_docs.count()
    assert token_pieces.packed(odd_docs.limit(0), tokenizer).count() == 0


def test_schedule_stays_within_a_block_of_the_shares():
    weights = {"a": 0.5, "b": 0.31, "c": 0.14, "d": 0.05}
    for slots in (mixing.period_slots({k: round(1000 * w) for k, w in weights.items()}),):
        assert sorted(s for own in slots.values() for s in own) == list(range(1000))
        for name, own in slots.items():
            done = np.searchsorted(own, np.arange(1, 1001), "left")
            assert abs(done - weights[name] * np.arange(1, 1001)).max() < 1 + 1e-9


def test_mixed_documents(spark, odd_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("word " * 20).alias("text"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    found = mixing.mixed(docs, block_chars=1000).toPandas()
    blocks = found[["queue", "block", "slot"]].drop_duplicates()
    assert len(found) == 4000 and blocks.slot.is_unique
    assert mixing.mixed(odd_docs).count() == odd_docs.count()
    ordered = mixing.in_mixed_order(odd_docs)
    assert ordered.columns == odd_docs.columns and ordered.count() == odd_docs.count()
    assert mixing.mixed(odd_docs.limit(0)).count() == 0


def test_blocks_hold_equal_text(spark):
    length = F.when(F.col("id") % 50 == 0, 900).otherwise(F.col("id") % 90)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), length.cast("int")).alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    found = mixing.mixed(docs, block_chars=2000).toPandas()
    found["size"] = found.text.str.len() + 1
    for _, own in found.groupby("queue"):
        done = own.groupby("block")["size"].sum().cumsum()
        assert abs(done - 2000 * (done.index + 1)).max() <= 901
