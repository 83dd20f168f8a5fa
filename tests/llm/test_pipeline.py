"""The corpus pipeline's own decisions: which copies go, and that the packed sequences keep the mix."""

import corpus_pipeline
from loanbook.llm.shared import stored
from pyspark.sql import functions as F


def made_texts(spark, rows):
    """Made-up documents; each text is a run of words that no other number gives."""
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.substring(F.md5(F.concat_ws(" ", "number", i)), 1, 6)), " ")
    docs = spark.createDataFrame(rows, "doc_id long, number int, source string").withColumn("text", words)
    return docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))


def test_one_copy_of_each_text_stays(spark):
    rows = [(1, 1, "a"), (2, 1, "a"), (2, 2, "a"), (3, 3, "a"), (3, 3, "a"), (None, 4, "a"), (None, 4, "b"), (None, 5, "a"), (4, None, "a"), (5, None, "a")]
    docs = made_texts(spark, rows)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == kept.select("text").distinct().count() == docs.select("text").distinct().count()
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), "").count() == 0


def test_sequences_keep_the_mix(spark):
    rows = [(i, i, "hot" if i < 2000 else f"s{i % 3}") for i in range(5000)]
    docs = stored(made_texts(spark, rows), "made-texts")
    mixed = stored(corpus_pipeline.mixed_documents(spark, docs, ""), "made-mix")
    packed = corpus_pipeline.packed_sequences(spark, mixed, "")
    assert packed.count() == 5000
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("sum"))
    assert ends.where("end <> sum OR end > 4096").isEmpty()

    def hot_share(pieces):
        table = pieces.join(docs.select("doc_id", "source"), "doc_id").orderBy("sequence_id", "offset").toPandas()
        return (table.source == "hot").head(1500).mean()

    # The square roots of the sources' sizes: 44.7 of 44.7 + 3 * 31.6.
    assert abs(hot_share(packed) - 0.32) < 0.05
    assert hot_share(corpus_pipeline.packed_sequences(spark, stored(docs.orderBy("doc_id"), "unmixed"), "")) > 0.9
