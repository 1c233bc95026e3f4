"""Streams of newly landed files: their lines, or only the folders they landed in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidemark.sources.landing import _lines_of_files, folders_of

#: Columns of Spark's reader for whole files.
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _new_files(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    """Oldest files first, each once, however old it is next to the newest.

    Spark looks up a micro-batch's files with one task for each file, which takes longer
    than reading small ones.  It does so by the session's settings of that moment, so the
    session is set to use one task for each core at most, and stays so.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger))) if max_files_per_trigger else reader


def landing_folders_stream(
    spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming (source_prefix, hour_path) of newly landed files, from their paths alone."""
    reader = _new_files(spark, max_files_per_trigger).format("binaryFile").schema(FILE_COLUMNS)
    return folders_of(reader.load(f"{landing_root.rstrip('/')}/*/*/*").select("path"))


def landing_lines_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of files landing under ``<root>/<prefix>/<day>/<HH>/``.

    Files are picked up oldest first (by modification time) and each is
    processed once, however old it is next to the newest; the file list is kept in the query's checkpoint.
    """
    files = _new_files(spark, max_files_per_trigger).text(f"{landing_root.rstrip('/')}/*/*/*", wholetext=True)
    return _lines_of_files(files.select("value", F.col("_metadata.file_path").alias("file_path")))
