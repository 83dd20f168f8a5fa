"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the one before it kept and the
folder of the delivered tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import jobs, line_dedup, mixing, simhash, subwords, token_pieces, tokens
from loanbook.llm.shared import stored


def good_documents(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drops documents that the classifier, taught by ``labels.quality``, gives less than 0.3."""
    scored = subwords.scored(docs, jobs.quality_model(spark, data), keep=True)
    return scored.where("score >= 0.3").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Takes out lines that an earlier document has, and documents of which nothing is left."""
    left = line_dedup.without_repeated_lines(docs).where("n_dropped = 0 OR text <> ''")
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", chars).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Rows are told apart by a hash of their id and text, so another text under the
    same id stays, and so does one of several copies without an id.
    """
    row = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_row"))
    groups = groups.agg(F.first("component_id").alias("_kept"), F.count("*").alias("_times")).where("_kept <> _row OR _times > 1")
    found = docs.withColumn("_row", row).join(groups, "_row", "left")
    repeated = found.where("_kept = _row").dropDuplicates(["_row"])
    return found.where("_kept IS NULL").unionByName(repeated).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Puts the documents in an order that keeps every source at its target weight."""
    return mixing.in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 4096, numbered in the order in which ``docs`` is stored."""
    return token_pieces.packed_in_order(docs, tokens.tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("line de-duplication", new_lines),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Applies all stages to the documents in ``data``; what each keeps is stored before the next begins."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data)
