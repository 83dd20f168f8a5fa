"""The corpus jobs over the delivered tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import alignment, line_dedup, mixing, neighbours, ngram_filter, quality_rules, simhash, subwords, token_files, token_pieces, tokens, url_filter, warc
from loanbook.llm.shared import fold
from loanbook.sources.store import new_table_root

#: Addresses decided by rule, whatever the learned filter says.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(spark.read.parquet(f"{data}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back from them."""
    root = new_table_root(spark, "warc")
    manifest = warc.write_warc(spark.read.parquet(f"{data}/pages.parquet"), root)
    return warc.read_warc(manifest, root).drop("url", "html")


def token_id_files(spark: SparkSession, data: str) -> DataFrame:
    """Each document's place, length and checksum in the compressed token files, read back from them."""
    root = new_table_root(spark, "tokens")
    manifest = token_files.write_token_files(spark.read.parquet(f"{data}/documents.parquet"), root, tokens.tokenizer_path())
    return token_files.read_token_files(manifest, root)


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """All documents as token pieces, packed into training sequences of 4096 tokens."""
    return token_pieces.packed(spark.read.parquet(f"{data}/documents.parquet"), tokens.tokenizer_path())


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Each document's slot in a reading order that keeps every source at its target weight."""
    return mixing.mixed(spark.read.parquet(f"{data}/documents.parquet")).drop("text")


def rule_judged_documents(spark: SparkSession, data: str) -> DataFrame:
    """Each document's text measures and whether the weighted quality rules keep it."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    return quality_rules.judged(docs)


def quality_model(spark: SparkSession, data: str, docs: DataFrame | None = None, folds: int | None = None) -> subwords.Model:
    """The classifier of ``labels.quality``; with ``folds``, it never learns from fold 0."""
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    if folds:
        labels = labels.where(fold(F.col("doc_id"), folds) != 0)
    return subwords.learned(docs if docs is not None else spark.read.parquet(f"{data}/documents.parquet"), labels)


def document_quality(spark: SparkSession, data: str, least: float = 0.3) -> DataFrame:
    """Each document's chance of being marked as good; a fifth of the labels is held out to judge it by."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    found = subwords.scored(docs, quality_model(spark, data, docs, folds=5))
    held_out = fold(F.col("doc_id"), 5) == 0
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """All documents without the lines that an earlier document already has."""
    return line_dedup.without_repeated_lines(spark.read.parquet(f"{data}/documents.parquet"))


def document_likelihood(spark: SparkSession, data: str) -> DataFrame:
    """Each document's log10 probability by a model of nine tenths of the corpus; the rest is held out."""
    held_out = fold(F.col("doc_id"), 10) == 0
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    model, vocabulary = ngram_filter.learned(docs.where(~F.col("held_out")))
    return ngram_filter.scored(docs, model, vocabulary).withColumn("train_tokens", F.lit(model.total).cast("long"))


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return neighbours.nearest(spark.read.parquet(f"{data}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def token_alignment(spark: SparkSession, data: str) -> DataFrame:
    """How the tokens of a byte-level and a piece-based vocabulary align in each document, and how usual that is."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    return alignment.compared(docs, tokens.tokenizer_path("byte_bpe_50k.json"), tokens.tokenizer_path("piece_bpe_32k.model"))


def judged_urls(spark: SparkSession, data: str) -> DataFrame:
    """Whether to take each page, by the rules for its host and path or by the learned filter."""
    return url_filter.judged(spark.read.parquet(f"{data}/pages.parquet"), "page_id", url_filter.learned(url_filter.examples(spark)), URL_RULES)
