"""Finds benchmark items inside documents, with DataFrame functions only.

An item's sketch is the smallest of its shingle hashes (bottom-k MinHash).
Items are partitioned by size, and each size class keeps just enough hashes
that a document holding the asked share of an item must hold one of them:
missing at most ``(1 - share) * n`` shingles, it cannot miss one more than that.
Candidates are then verified by exact shingle containment, however long the
document is.

Items of fewer than five words have no shingles and are found as whole word
sequences.  Null and empty texts match nothing.  Repeated items are reported
each under its own id.  An empty table or benchmark gives no matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import load_documents, stored
from tidemark.llm.shingles import WIDTH, shingle_rows, shingle_sets, verify_containment, word_lists
from tidemark.session import read_table

LEAST_SHARE = 0.8
#: Words of an item whose presence makes a document unfit; one or two words stand in ordinary text, too.
TELLING_WORDS = 3


def item_sketches(benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """item_id, its distinct ``shingles`` in hash order, and its ``sketch``."""
    items = shingle_sets(benchmark, "item_id")
    size_class = F.floor(F.log2(F.size("shingles")))
    most_missing = F.floor(F.lit(1 - least) * F.pow(F.lit(2), size_class + 1))
    return items.withColumn(
        "sketch", F.slice("shingles", F.lit(1), F.least(F.size("shingles"), most_missing + 1).cast("int"))
    )


def find_short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, containment) of the items with fewer words than a shingle; None if the benchmark has none."""
    items = word_lists(benchmark, "item_id").where(f"size(w) BETWEEN 1 AND {WIDTH - 1}")
    items = stored(items.select("item_id", F.size("w").alias("n"), F.xxhash64("w").alias("words")), "short-items")
    lengths = sorted(row.n for row in items.select("n").distinct().collect())
    if not lengths:
        return None
    sequences = (
        f"IF(size(w) >= {n}, transform(sequence(1, size(w) - {n - 1}), i -> xxhash64(slice(w, i, {n}))), array())"
        for n in lengths
    )
    held = word_lists(docs).select("doc_id", F.explode(F.expr(f"array_distinct(concat({', '.join(sequences)}))")).alias("words"))
    return held.join(items, "words").select("doc_id", "item_id", F.lit(1.0).alias("containment")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, containment) for every item of which a document holds ``least`` or more."""
    items = stored(item_sketches(benchmark, least), "benchmark-sketches")
    docs = docs.select("doc_id", "text")
    pairs = (
        shingle_rows(docs)
        .join(items.select("item_id", F.explode("sketch").alias("shingle")), "shingle")
        .select("doc_id", "item_id")
        .distinct()
    )
    pairs = stored(pairs, "leak-candidates")
    found = verify_containment(pairs, docs, items, "item_id", least)
    short = find_short_items(docs, benchmark)
    return found.union(short) if short is not None else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item of TELLING_WORDS words or more, with all their columns."""
    telling = word_lists(benchmark, "item_id").where(f"size(w) >= {TELLING_WORDS}").select("item_id")
    items = benchmark.join(telling, "item_id", "left_semi")
    leaking = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaking, "doc_id", "left_anti").select(
        *(F.col(f"`{name}`") for name in docs.columns)
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(load_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
