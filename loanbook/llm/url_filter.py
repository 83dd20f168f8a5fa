"""Which web addresses to take pages from: written rules first, a learned filter for the rest.

The filter is a logistic regression on the hashed character n-grams of an
address's host and path, learned from a small table of labelled addresses. All of it
runs in Spark's own expressions and models, row by row without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import url_examples

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _features(addresses: DataFrame) -> DataFrame:
    """``addresses`` (host, path and others) with features: the hashed n-grams of characters that occur, all digits alike."""
    found = addresses.withColumn("letters", F.split(F.translate(F.concat(F.lit("."), "host", "path"), "123456789", "0" * 9), ""))
    for n in GRAMS:
        found = NGram(n=n, inputCol="letters", outputCol=f"grams_{n}").transform(found)
    found = found.withColumn("grams", F.concat(*(f"grams_{n}" for n in GRAMS))).drop("letters", *(f"grams_{n}" for n in GRAMS))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(found).drop("grams")


def examples(spark: SparkSession) -> DataFrame:
    """(url, unwanted): the table of labelled addresses that comes with the library."""
    kinds = [F.struct(F.split(F.lit(" ".join(url_examples.addresses(words))), " ").alias("urls"), F.lit(unwanted).alias("unwanted")) for words, unwanted in ((url_examples.UNWANTED, True), (url_examples.WANTED, False))]
    return spark.range(1).select(F.inline(F.array(*kinds))).select(F.explode("urls").alias("url"), "unwanted")


def learned(labelled: DataFrame, strength: float = 0.001) -> LogisticRegressionModel:
    """A filter that learns from ``labelled`` (url, unwanted); rows without a label count for nothing."""
    known = labelled.where("unwanted IS NOT NULL").select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("unwanted").cast("double").alias("label"))
    return LogisticRegression(regParam=strength, standardization=False).fit(_features(known))


def judged(pages: DataFrame, key: str, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = (), least: float = 0.5) -> DataFrame:
    """(key, host, path, rule, verdict, score) for the url of each of ``pages``.

    ``rules`` are pairs of a verdict and a host with the start of a path, such as
    ``("block", "example.org/forum/")``. A rule holds for its host and all hosts below
    it; the longest that fits decides. Without one, rule is NULL and the verdict is
    ``block`` where score, the learned chance that the address is unwanted, is ``least``
    or more, else ``allow``. A NULL url, or one without ``://``, has an empty host and
    path. Repeated rows stay; other columns go.
    """
    addresses = pages.select(key, F.coalesce("url", F.lit("")).alias("url")).select(key, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        name, start = text.partition("/")[0], text[text.index("/") :]
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    score = vector_to_array("probability")[1]
    found = model.transform(_features(addresses)).withColumn("score", score)
    return found.select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("score") >= least, "block").otherwise("allow")).alias("verdict"), "score")
