"""Learns from labelled documents which words and word beginnings mark toxic text.

Words and beginnings that are far more frequent in toxic than in other labelled
documents become the features of a logistic regression.  Every word then has
one weight, the sum over its features, so a text is scored in a single pass and
in any language that has labels.

The sample learned from has about SAMPLE documents, an equal share for every
language, chosen by hashed ids; a language with fewer labelled documents gives
all of them.  Null and empty texts hold no words.  Without toxic labels every
weight is zero.  Writing without blanks between words is matched only from the
beginning of each run of letters.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import stored

SAMPLE = 8_000
#: Letters of the word beginnings that can have a weight of their own.
BEGINNINGS = (4, 5, 6, 7)
#: Features kept, at most, and the toxic documents that must have one.
FEATURES = 500
LEAST_TOXIC = 3
#: Natural logarithm of how much more frequent a feature is in toxic documents, at least.
LEAST_RATIO = 1.5
PENALTY = 0.1
#: Words whose weights a worker remembers.
MEMORY = 200_000

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word's beginnings, and the whole word with a blank behind it."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


class WordWeights:
    """Log-odds that a text is toxic: a constant, and weights of features."""

    def __init__(self, constant: float = 0.0, weights: dict[str, float] | None = None):
        self.constant, self.weights, self.known = constant, weights or {}, {}

    def log_odds(self, text: str | None) -> float:
        if not self.weights:
            return self.constant
        words = LETTERS.findall((text or "").lower())
        if len(self.known) > MEMORY:
            self.known.clear()
        known, total = self.known, 0.0
        for word in words:
            weight = known.get(word)
            if weight is None:
                known[word] = weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
            total += weight
        return self.constant + total / scale(len(words))


def scale(n_words: int) -> float:
    """What counts are divided by, so that long texts need more toxic words than short ones."""
    return (n_words + 10) ** 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, text and ``toxic`` of about ``sample`` documents, spread over the languages."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = stored(docs.select("doc_id", lang.alias("lang")).distinct().join(known, "doc_id"), "toxicity-labels")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("n")), "toxicity-languages")
    share = sample / max(sizes.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labelled.join(sizes, "lang").where(place * F.col("n") < share * 1_000_000)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return stored(docs.select("doc_id", "text").join(stored(chosen, "toxicity-ids"), "doc_id"), "toxicity-sample")


def telling_features(sample: DataFrame) -> list[str]:
    """The features that set toxic documents apart most clearly."""

    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([
            list({f for word in set(LETTERS.findall((text or "").lower())) for f in word_features(word)}) for text in texts
        ], dtype=object)

    n = sample.agg(F.expr("count_if(toxic = 1)").alias("toxic"), F.expr("count_if(toxic = 0)").alias("other")).first()
    if not n.toxic or not n.other:
        return []
    counts = sample.select("toxic", F.explode(distinct("text")).alias("feature")).groupBy("feature").agg(
        F.expr("count_if(toxic = 1)").alias("k"), F.expr("count_if(toxic = 0)").alias("others")
    )
    ratio = F.expr(f"ln((k + 0.5D) / {n.toxic + 1}) - ln((others + 0.5D) / {n.other + 1})")
    found = counts.where(f"k >= {LEAST_TOXIC}").withColumn("ratio", ratio).where(f"ratio > {LEAST_RATIO}")
    best = found.orderBy((F.col("ratio") * F.sqrt("k")).desc(), "feature").limit(FEATURES)
    return [row.feature for row in best.collect()]


def fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Constant and weights of a logistic regression with a quadratic penalty, by Newton's method."""
    rows = np.column_stack([np.ones(len(counts)), counts])
    weights = np.zeros(rows.shape[1])
    penalty = np.append(1e-6, np.full(len(weights) - 1, PENALTY))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curvature, rows.T @ (p - toxic) + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> WordWeights:
    """Weights from ``docs`` (doc_id, text, and ``lang`` if known) and ``labels`` (doc_id, toxic 0 or 1)."""
    chosen = labelled_sample(docs, labels, sample)
    features = telling_features(chosen)
    if not features:
        return WordWeights()
    place = {feature: i for i, feature in enumerate(features)}

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            words = LETTERS.findall((text or "").lower())
            row = np.zeros(len(place), np.float32)
            for word, n in Counter(words).items():
                for feature in word_features(word):
                    if feature in place:
                        row[place[feature]] += n
            rows.append((row / scale(len(words))).astype(np.float32).tobytes())
        return pd.Series(rows, dtype=object)

    found = chosen.select("doc_id", counted("text").alias("counts"), "toxic").collect()
    rows = sorted((r.doc_id, bytes(r.counts), r.toxic) for r in found)
    counts = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(len(rows), -1)
    constant, *weights = fit(counts, np.array([r[2] for r in rows])).tolist()
    return WordWeights(constant, dict(zip(features, weights)))
