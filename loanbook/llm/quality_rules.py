"""Text quality by weak supervision: rules vote, and their accuracies are learned from how they agree.

Each rule calls a text good or bad, or abstains. Nobody labels anything:
expectation-maximisation fits how often each rule says "bad" of good texts and
of several kinds of bad ones, and the share of each, to the votes of the whole
corpus. A text's chance of being good then weighs every vote by what it has proved to be
worth, where a plain filter would demand that all rules pass.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import map_column, stored
from loanbook.llm.texts import words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_loud_words long, n_echo_words long"
)
#: Rule: when it says "bad", and when it says "good"; otherwise it abstains.
RULES = {
    "length": ("n_words < 20", "n_words BETWEEN 50 AND 100000"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 3.5 * n_words AND 9 * n_words"),
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "shouting": ("n_loud_words > 0.4 * n_words", "n_loud_words < 0.15 * n_words"),
    "stammering": ("n_echo_words > 0.2 * n_words", "n_echo_words < 0.05 * n_words"),
}


def repeated_words(own: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words (a power of two) found twice or more, the first one included."""
    if len(own) <= window:
        return 0
    codes = dict(zip(set(own), count()))
    runs = np.fromiter(map(codes.__getitem__, own), np.int64, len(own))
    size = 1
    while size < window:  # number the runs of twice the size by their halves
        runs = np.unique(runs[:-size] * (int(runs.max()) + 1) + runs[size:], return_inverse=True)[1]
        size *= 2
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.bincount(again, minlength=len(own) + 1) - np.bincount(again + window, minlength=len(own) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measured(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; all zero without words."""
    own = words(text)
    if not own:
        return (0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0, 0)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (
        len(own),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(own),
        len(lines),
        sum(map(bytes.isupper, own)),
        sum(map(bytes.__eq__, own, own[1:])),
    )


def votes() -> Column:
    """An array with each rule's vote: 1 for good, -1 for bad, 0 for none."""
    return F.array(*(F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for bad, good in RULES.values()))


def fitted(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each kind of bad text against a good one before any vote, and what each rule's "bad" and "good" add.

    ``patterns`` holds the distinct votes (one row each, one column per rule),
    ``counts`` how many texts cast them. There is a kind of bad text for each
    rule, which that rule nearly always catches; how the others vote on it is
    learned. Texts that only one rule calls bad could be of its kind or good
    ones that it gets wrong. Its abstentions tell: a limit that cuts through
    ordinary texts leaves many in doubt too, while broken texts lie far beyond.
    So a rule is expected to be wrong about as often as it abstains on good
    texts, which weighs as much as the votes do. A few imagined votes keep every
    chance above zero, also without any text.
    """
    bad, good, doubt = ((patterns == vote).astype(float) for vote in (-1, 1, 0))
    rules = patterns.shape[1]
    own, total = np.eye(rules, dtype=bool), counts.sum()
    expected = (counts @ doubt + 0.01) / (total + 10)
    wrong, share = expected, np.r_[0.8, np.full(rules, 0.2 / rules)]
    caught = np.where(own, 0.98, np.maximum(0.05, wrong))
    for _ in range(rounds):
        starts = np.log(share[1:] / share[0])
        weights = np.array([np.log(caught / wrong), np.log((1 - caught) / (1 - wrong))])
        odds = np.exp(np.clip(starts + bad @ weights[0].T + good @ weights[1].T, -50, 50))
        fine = counts / (1 + odds.sum(1))
        poor = odds * fine[:, None]
        share = np.r_[fine.sum() + 8, poor.sum(0) + 2 / rules] / (total + 10)
        expected = (fine @ doubt + 0.01) / (fine.sum() + 10)
        wrong = (fine @ bad + (total + 10) * expected) / (fine @ (bad + good) + total + 10)
        caught = np.where(own, 0.98, (poor.T @ bad + 10 * wrong) / (poor.T @ (bad + good) + 10))
    return np.log(share[1:] / share[0]), np.array([np.log(caught / wrong), np.log((1 - caught) / (1 - wrong))])


def judged(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with the measures, good (the chance of being good) and kept in place of text.

    base_failed marks texts of fewer than 20 words or with more than 30 % of
    words in repeated runs; they are never kept. Others are kept when their
    chance of being good is at least ``least``. NULL texts have no words.
    """
    found = lambda texts: dict(zip((m.split()[0] for m in MEASURES.split(", ")), zip(*map(measured, texts))))
    known = stored(map_column(docs, "text", found, MEASURES), "measures")
    # At most three to the power of the rules' number rows, for any corpus.
    seen = known.groupBy(votes().alias("votes")).count().collect()
    patterns = np.array([r["votes"] for r in seen], int).reshape(-1, len(RULES))
    starts, weights = fitted(patterns, np.array([r["count"] for r in seen], float))
    odds = F.lit(0.0)
    for kind, start in enumerate(starts):
        against = F.lit(float(start))
        for i in range(len(RULES)):
            vote = F.col("_votes")[i]
            against += F.when(vote == -1, float(weights[0, kind, i])).when(vote == 1, float(weights[1, kind, i])).otherwise(0.0)
        odds += F.exp(against)
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    marked = known.withColumn("_votes", votes()).withColumns({"good": 1 / (1 + odds), "base_failed": failed})
    return marked.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least)).drop("_votes")
