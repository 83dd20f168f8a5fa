"""Text classification by supervised subword embeddings.

A text is the average of the vectors of its words, their character
n-grams and repeated words, which are found by hashing. A softmax layer on that average gives the
chance of each label. Vectors and layer are learned together by stochastic
gradient descent. With two labels only the difference between the layer's two
columns counts, so a trained model comes down to one number for each hash
bucket, and a text's score to the mean of its features' numbers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import map_column
from loanbook.llm.texts import words

BUCKETS = 1 << 17
#: Labelled documents to learn from, at most; they are chosen by the hashes of their ids.
SAMPLE_DOCS = 3_000
#: The last bucket is kept for repeated words.
ECHO = BUCKETS - 1
_REMEMBERED = 400_000


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its character 3-grams, with marks for its ends.

    Case is kept: it tells shouting from prose.
    """
    marked = b"<" + word + b">"
    if marked.isascii():
        grams = [marked[i : i + 3] for i in range(len(word))]
    else:
        letters = marked.decode()
        grams = [letters[i : i + 3].encode() for i in range(len(letters) - 2)]
    return [zlib.crc32(g) % ECHO for g in (marked, *grams)]


def echoes(own: list[bytes]) -> int:
    """How many words equal the one before: word 2-grams of that form share the bucket ``ECHO``."""
    return sum(map(bytes.__eq__, own, own[1:]))


def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's features and how often each occurs."""
    sums: Counter[int] = Counter()
    for word, times in Counter(own := words(text)).items():
        for bucket in features(word):
            sums[bucket] += times
    if again := echoes(own):
        sums[ECHO] += again
    return np.fromiter(sums, np.int64, len(sums)), np.fromiter(sums.values(), float, len(sums))


@dataclass(frozen=True)
class Model:
    """Log-odds of label 1: ``bias`` plus the mean of the features' ``values``."""

    values: np.ndarray
    bias: float

    def chance(self, total: float, count: float) -> float:
        odds = self.bias + (total / count if count else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 5.0, seed: int = 1
) -> Model:
    """Learns from texts given as ``counted`` gives them; with a single label, every text gets its share."""
    share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
    bias = np.array([0.0, np.log(share / (1 - share))])
    random = np.random.default_rng(seed)
    vectors, layer = random.normal(0, 0.1, (BUCKETS, size)), random.normal(0, 0.1, (size, 2))
    examples = [(b, n / n.sum()) for b, n in examples]
    steps = epochs * len(examples)
    for step, i in enumerate(i for _ in range(epochs) for i in random.permutation(len(examples))):
        buckets, weights = examples[i]
        pace = rate * (1 - step / steps)
        hidden = weights @ vectors[buckets]
        scores = hidden @ layer + bias
        chance = np.exp(scores - scores.max())
        error = chance / chance.sum()
        error[labels[i]] -= 1
        vectors[buckets] -= pace * weights[:, None] * (layer @ error)
        layer -= pace * 0.1 * np.outer(hidden, error)
        bias -= pace * 0.01 * error
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def learned(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_DOCS) -> Model:
    """A model of ``labelled`` (doc_id, label 0 or 1) over ``docs`` (doc_id, text).

    At most ``sample`` labelled documents, the first by the hashes of their ids,
    are reduced to packed feature counts on the executors and learned from. Rows
    without a label count for nothing.
    """
    chosen = labelled.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def reduced(texts: list[str | None]) -> dict:
        found = [counted(t) for t in texts]
        return {"buckets": [b.astype("i4").tobytes() for b, _ in found], "counts": [n.astype("f4").tobytes() for _, n in found]}

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_column(texts, "text", reduced, "buckets binary, counts binary").collect()
    rows.sort(key=lambda r: r["doc_id"])
    examples = [(np.frombuffer(r["buckets"], "i4"), np.frombuffer(r["counts"], "f4")) for r in rows if r["buckets"]]
    return train(examples, np.array([int(r["label"]) for r in rows if r["buckets"]], np.int64))


def scored(docs: DataFrame, model: Model, keep: bool = False) -> DataFrame:
    """``docs`` with score, the chance of label 1, in place of text or, with ``keep``, beside it.

    Wordless and NULL texts get the share of label 1 that training started from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[bytes, tuple[float, int]] = {}

    def score(texts: list[str | None]) -> dict:
        model, found = shared.value, []
        for text in texts:
            own = words(text)
            if new := [w for w in set(own) if w not in known]:
                if len(known) > _REMEMBERED:
                    known.clear()
                    new = list(set(own))
                for word in new:
                    buckets = features(word)
                    known[word] = float(model.values[buckets].sum()), len(buckets)
            sums, counts = zip(*map(known.__getitem__, own)) if own else ((), ())
            again = echoes(own)
            found.append(model.chance(sum(sums) + again * model.values[ECHO], sum(counts) + again))
        return {"score": found}

    return map_column(docs, "text", score, "score double", keep)
