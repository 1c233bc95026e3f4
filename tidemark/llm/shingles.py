"""Word shingles as hashes, built from SQL functions only, and exact containment checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words per shingle.
WIDTH = 5


#: Consecutive shingles per window.
WINDOW = 4
MEMBERS = [f"s{k}" for k in range(WINDOW)]


def word_lists(docs: DataFrame, as_id: str = "doc_id") -> DataFrame:
    """The id and the words ``w`` of every text: runs of letters and digits in lower case, none in null texts."""
    words = r"array_remove(split(lower(coalesce(text, '')), '[^\\p{L}\\p{N}]+'), '')"
    # Inlining the words as a row of their own keeps Spark from splitting a text once per use.
    return docs.select(as_id, F.expr(f"inline(array(struct({words} AS w)))"))


def shingle_windows(docs: DataFrame) -> DataFrame:
    """doc_id and the hashes ``s0`` to ``s3`` of four consecutive shingles, for every fourth shingle of a text.

    Punctuation and line breaks are no part of words and do not hide a copied passage.  Null texts and texts of fewer
    than five words have no shingles; a last window's missing members are null.
    """
    split = word_lists(docs).where(f"size(w) >= {WIDTH}")
    starts = f"sequence(1, size(w) - {WIDTH - 1}, {WINDOW})"
    cut = split.select("doc_id", F.expr(f"explode(transform({starts}, i -> slice(w, i, {WINDOW + WIDTH - 1}))) AS c"))
    hashes = (
        f"CASE WHEN size(c) >= {k + WIDTH} THEN xxhash64({', '.join(f'get(c, {k + i})' for i in range(WIDTH))}) END AS s{k}"
        for k in range(WINDOW)
    )
    return cut.selectExpr("doc_id", *hashes)


def shingle_rows(docs: DataFrame, as_id: str = "doc_id") -> DataFrame:
    """One row per shingle: the document's id and the hash ``shingle``."""
    return shingle_windows(docs).select(
        F.col("doc_id").alias(as_id), F.explode(F.array(*MEMBERS)).alias("shingle")
    ).where("shingle IS NOT NULL")


def shingle_sets(items: DataFrame, item_id: str) -> DataFrame:
    """Per (short) item its distinct ``shingles`` in hash order."""
    rows = shingle_rows(items.select(F.col(item_id).alias("doc_id"), "text"), item_id)
    return rows.groupBy(item_id).agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))


def verify_containment(
    pairs: DataFrame, docs: DataFrame, items: DataFrame, item_id: str, least: float
) -> DataFrame:
    """Keep candidate (doc_id, item) pairs whose document holds ``least`` of the item's distinct shingles.

    Only the shingles of candidate documents are made; ``items`` has the
    item's id and its distinct ``shingles``.
    """
    held = shingle_rows(docs.join(pairs.select("doc_id").distinct(), "doc_id"))
    wanted = items.select(item_id, F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.join(wanted, "shingle").groupBy("doc_id", item_id, "n").agg(F.count_distinct("shingle").alias("k"))
    return (
        shared.where(F.col("k") >= least * F.col("n"))
        .join(pairs, ["doc_id", item_id], "left_semi")
        .select("doc_id", item_id, (F.col("k") / F.col("n")).alias("containment"))
    )
