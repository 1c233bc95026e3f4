"""Turns a folder's ``documents`` into training data: filter, deduplicate, decontaminate, encode.

Each stage reads what its predecessor kept, so an interrupted run can go on
from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, pieces, quality_rules, simhash, suffix_dedup, toxicity
from tidemark.llm.documents import bound_batches
from tidemark.session import read_table, work_dir


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    bound_batches(spark)
    return quality_rules.keep_good(docs, toxic=toxicity.learn(docs, read_table(spark, base_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    bound_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without byte strings that already stand in an earlier place."""
    bound_batches(spark)
    cleaned = suffix_dedup.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every remaining document."""
    bound_batches(spark)
    return pieces.encoded_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("decontaminate", decontaminate),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the table between them."""
    docs = read_table(spark, base_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
