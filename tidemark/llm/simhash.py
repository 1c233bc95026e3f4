"""Near-duplicate documents by SimHash fingerprints, found through anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their upper or their lower half.  The anchors of a half are the words of
a covering code: the perfect Hamming code on 31 bits, with the last bit free, so
every half lies within one bit (the covering radius) of an anchor, its home.  A
fingerprint is replicated to all anchors within two bits (radius plus
threshold), 17 at most, and meets every close partner at the partner's home.

Equal fingerprints are compared once, however many documents share them, so a
large group of copies is a single point.  Null and empty texts have the
fingerprint zero and are linked like any other; repeated rows fall together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.documents import load_documents, numbered, stored
from tidemark.session import cut_lineage

#: Words per shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MOST_BITS = 3
#: Stands for a null id.
LAST_ID = (1 << 63) - 1


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    last = ends[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(">i8")[0])


def fingerprints(text: str, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return hashed(F.col(text))


def _halves(points: DataFrame) -> DataFrame:
    """Each fingerprint twice: by its lower and upper 32 bits, with the Hamming syndrome of 31 of them."""
    halves = points.select("fp", F.expr("posexplode(array(fp & 4294967295L, shiftrightunsigned(fp, 32))) AS (half, v)"))
    parities = (
        f"((bit_count(v & {sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1)}L) & 1) << {j})" for j in range(5)
    )
    flipped = halves.withColumn("syndrome", F.expr(" | ".join(parities)))
    return flipped.withColumn("home", F.expr("IF(syndrome = 0, v, v ^ shiftleft(1L, syndrome - 1))"))


def close_pairs(points: DataFrame) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints (column ``fp``) that differ in at most MOST_BITS bits."""
    halves = _halves(points)
    # Anchors two flips away: the flipped places i and j satisfy i XOR j = syndrome.
    two_flips = (
        "transform(filter(sequence(1, 31), i -> syndrome > 0 AND (i ^ syndrome) > i),"
        " i -> v ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ syndrome) - 1))"
    )
    visits = halves.select(
        F.col("fp").alias("a"), "half", F.expr(f"explode(concat(array(home, home ^ 2147483648L), {two_flips})) AS anchor")
    )
    homes = halves.select(F.col("fp").alias("b"), "half", F.col("home").alias("anchor"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    return visits.join(homes, ["half", "anchor"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fp, component_id: the smallest doc_id reachable over close fingerprints."""
    hashed = cut_lineage(docs.select("doc_id", fingerprints("text").alias("fp")))
    points = hashed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_pairs(points))
    named = points.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return hashed.join(named.join(firsts, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(load_documents(spark, base_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document of every near-duplicate group, with all its columns."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("whole")
    # Null ids come last here: a group keeps a document that can be named, if it has one.
    rows = numbered(docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), whole))
    groups = near_duplicate_groups(rows.select(F.struct("doc_id", "row_no").alias("doc_id"), "whole.text"))
    dropped = stored(groups.where("doc_id != component_id").select("doc_id.*"), "near-duplicates")
    return rows.join(dropped, ["doc_id", "row_no"], "left_anti").select("whole.*")
