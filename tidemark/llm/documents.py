"""Helpers shared by the document operators: words, and running Python over Arrow batches."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import read_table, work_dir

#: A word: a run of characters other than the ASCII blanks.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")

#: Words whose encoding a Python worker still remembers after a task.
REMEMBERED = 100_000

#: Rows of text that a worker gets at once; Spark's own number can mean hundreds of megabytes.
BATCH_ROWS = 1_000

#: Characters of text handed to a batch function at once, unless one text is longer.
BATCH_CHARS = 4_000_000


def load_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a derived table to the shared work folder and read it back.

    It is computed once, survives lost executors, and Spark knows its size when
    it plans a join with it: small tables are broadcast, larger ones are not.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_no`` that, with a non-null ``doc_id``, names each row: 0 where the id occurs once.

    Rows that share an id are written out with their numbers, so that every later use sees the same ones.
    """
    shared = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("row_no", F.lit(0).cast("bigint"))
    again = docs.join(shared, "doc_id").withColumn("row_no", F.monotonically_increasing_id() + 1)
    alone = docs.join(shared, "doc_id", "left_anti").withColumn("row_no", F.lit(0).cast("bigint"))
    return alone.unionByName(stored(again, "shared-id-rows"))


def in_portions(columns: dict[str, list], weigh: str, most: int = BATCH_CHARS) -> Iterator[dict[str, list]]:
    """Cut a batch into runs of rows whose ``weigh`` column stays near ``most`` characters."""
    start, held = 0, 0
    values = columns[weigh]
    for i, value in enumerate(values):
        held += len(value or "")
        if held >= most or i + 1 == len(values):
            yield {k: v[start : i + 1] for k, v in columns.items()}
            start, held = i + 1, 0


def map_texts(
    docs: DataFrame, per_portion: Callable[[dict[str, list]], dict[str, list]], schema: str, weigh: str = "text",
    most: int = BATCH_CHARS,
) -> DataFrame:
    """Apply a function of column lists to bounded portions of ``docs``.

    ``per_portion`` gets a dict of equally long lists and returns another; ``most`` is the characters in a portion.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for portion in in_portions(batch.to_pydict(), weigh, most):
                    out = per_portion(portion)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out[f.name], type=f.type) for f in target], schema=target
                    )
        release_memory()

    return docs.mapInArrow(run, schema)


def release_memory() -> None:
    """Hand free memory back to the system: Python workers live on after a task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def first_words(known: dict, most: int = REMEMBERED) -> dict:
    """The words met first, which hold most of the frequent ones."""
    kept = dict(islice(known.items(), most))
    known.clear()
    release_memory()
    return kept


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers of this session get BATCH_ROWS rows at once, if they would get more."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def remainder(column: str, divisor: int):
    """crc32 of the column's text, modulo ``divisor``: a reproducible split of the documents."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
