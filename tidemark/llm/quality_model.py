"""A quality classifier: logistic regression on hashed word n-grams.

Features are the words, the word pairs, and the words' capitals, digits and
punctuation, each hashed to one of 2^18 places; how often a pair repeats is a
feature too.  Weights are learned with follow-the-regularised-leader updates
on a bounded sample of labelled documents and applied to every text as a
sparse dot product.

Null and empty texts have only the constant feature and get its score; rows
without a label are scored but never learned from.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import load_documents, remainder
from tidemark.session import read_table

PLACES = 1 << 18
#: Labelled documents learned from, at most: those with the smallest hashed ids.
SAMPLE = 8_000
PASSES = 3
#: Score from which a document counts as good.
THRESHOLD = 0.3

LOWER = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
SHAPE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"A" * 26 + b"0" * 9)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values (of length one together) of a text's features."""
    raw = (text or "").encode("utf-8", "replace")
    words = np.fromiter(map(zlib.crc32, raw.split()), np.uint32)
    shapes = np.fromiter((zlib.crc32(s[:4]) for s in raw.translate(SHAPE, LOWER).split()), np.uint32)
    pairs = words[:-1] * np.uint32(0x9E3779B1) ^ words[1:]
    _, repeats = np.unique(pairs, return_counts=True)
    repeated = np.minimum(repeats[repeats > 1], 16).astype(np.uint32) * np.uint32(0x85EBCA6B)
    hashed = np.concatenate([words, pairs, shapes + np.uint32(7), np.repeat(repeated, repeats[repeats > 1])])
    places, counts = np.unique((hashed ^ (hashed >> np.uint32(15))) % np.uint32(PLACES - 1) + 1, return_counts=True)
    values = np.log1p(counts).astype(np.float32)
    values /= max(np.sqrt(np.square(values).sum()), 1e-9)
    return np.append(places, 0).astype(np.int32), np.append(values, 1).astype(np.float32)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01
) -> np.ndarray:
    """Weights after PASSES of follow-the-regularised-leader updates over (places, values, label) rows."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(places):
        zi, ni = z[places], n[places]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(PASSES):
        for places, values, label in rows:
            w = weights(places)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            grown = n[places] + gradient**2
            z[places] += gradient - (np.sqrt(grown) - np.sqrt(n[places])) / alpha * w
            n[places] = grown
    return weights(np.arange(PLACES)).astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit weights on at most ``sample`` labelled documents (``labels``: doc_id, label 0 or 1)."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    @F.pandas_udf("places binary, weights binary")
    def featured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in features(t)] for t in texts], columns=["places", "weights"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", featured("text").alias("f")
    )
    found = [
        (r.doc_id, np.frombuffer(r.places, np.int32), np.frombuffer(r.weights, np.float32), r.label)
        for r in rows.select("doc_id", "label", "f.*").collect()
    ]
    # A fixed order that has nothing to do with how ids were given out.
    found.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), r[0], r[1].tobytes()))
    return fit([r[1:] for r in found])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the probability that the text's label is 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        sums = np.array([shared.value[places] @ values for places, values in map(features, texts)], np.float64)
        return pd.Series(1 / (1 + np.exp(-sums)))

    return docs.select("doc_id", probability("text").alias("score"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs = load_documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = learn(docs, labels.where(remainder("doc_id", 5) != 0))
    return score(docs, weights).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
