"""Jobs over the landing area itself: arrival, late files, copies, empty hours."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import hour_span, hour_start, micros_between
from tidemark.operators.changes import change_rows
from tidemark.operators.records import is_valid_event, parse_envelope, split_glued_json
from tidemark.operators.snapshot import live_rows
from tidemark.plans.common import FIRST_HOUR, LAST_HOUR, load_lines, spread
from tidemark.session import cut_lineage, read_table
from tidemark.sources.config import load_specs, spec_frame

FILE_ID = ("source_prefix", "hour_path", "file_name")

log = logging.getLogger(__name__)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files").select(
        "file_path", *FILE_ID, "n_bytes", "landed_at"
    )


def hours_touched_by_late_files(spark: SparkSession, base_dir: str, grace_minutes: int = 75) -> DataFrame:
    """Hour folders that received files after their first processing (hour start + grace)."""
    files = _files(spark, base_dir)
    deadline = hour_start(F.col("hour_path")) + F.expr(f"INTERVAL {int(grace_minutes)} MINUTES")
    late = files.where(F.col("landed_at") > deadline)
    return late.groupBy("source_prefix", "hour_path").agg(
        F.count(F.lit(1)).alias("n_late_files"), F.min("landed_at").alias("first_late_at")
    )


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from the end of each file's hour to its arrival, per source prefix."""
    files = _files(spark, base_dir)
    hour_end = hour_start(F.col("hour_path")) + F.expr("INTERVAL 1 HOUR")
    lag_us = micros_between(hour_end, F.col("landed_at"))
    lags = files.select("source_prefix", lag_us.alias("lag_us"))
    return lags.groupBy("source_prefix").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.floor(F.min("lag_us") / F.lit(1_000_000)).cast("bigint").alias("min_lag_s"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
        (F.avg("lag_us") / F.lit(1_000_000.0)).alias("mean_lag_s"),
    )


def duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty files whose lines repeat an earlier file of the same source.

    Files are grouped by a content fingerprint (line count and two
    order-sensitive hash sums), each candidate is paired only with its
    group's original, and the pair is confirmed line by line, so a hash
    collision can never report a false copy.
    """
    files = _files(spark, base_dir)
    lines = load_lines(spark, base_dir)
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("bigint")
    prints = lines.groupBy(*FILE_ID).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    prints = prints.join(files.select(*FILE_ID, "file_path", "landed_at"), list(FILE_ID))
    fp = ["source_prefix", "n_lines", "h1", "h2"]
    originals = prints.groupBy(*fp).agg(
        F.min(F.struct("landed_at", "file_path")).alias("orig"), F.count(F.lit(1)).alias("n_in_group")
    ).where(F.col("n_in_group") > 1)
    candidates = prints.join(originals, fp).where(F.col("file_path") != F.col("orig.file_path")).select(
        *FILE_ID, "file_path", "n_lines", F.col("orig.file_path").alias("original_path")
    )
    orig_lines = lines.join(
        files.select(*FILE_ID, F.col("file_path").alias("original_path")), list(FILE_ID)
    ).select("original_path", "line_no", F.col("line").alias("orig_line"))
    pairs = candidates.join(lines, list(FILE_ID)).join(orig_lines, ["original_path", "line_no"])
    confirmed = pairs.groupBy("file_path", "original_path", "n_lines").agg(
        F.count_if(F.col("line") == F.col("orig_line")).alias("n_equal")
    )
    return confirmed.where(F.col("n_equal") == F.col("n_lines")).select("file_path", "original_path", "n_lines")


def folder_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed folder: files (empty ones included), lines and records."""
    files = _files(spark, base_dir)
    lines = load_lines(spark, base_dir)
    n_files = files.groupBy("source_prefix", "hour_path").agg(F.count(F.lit(1)).alias("n_files"))
    n_lines = lines.groupBy("source_prefix", "hour_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line").rlike(r"\S")).alias("n_nonblank")
    )
    return n_files.join(n_lines, ["source_prefix", "hour_path"], "full")


def skip_empty_hour(
    spark: SparkSession, base_dir: str, first_hour: str = FIRST_HOUR, last_hour: str = LAST_HOUR
) -> DataFrame:
    """For every source and hour of the span: missing, empty or present.

    Logs a warning for each missing or empty hour.
    """
    specs = load_specs(spark, base_dir)
    grid = spark.createDataFrame(
        [(s.name, s.prefix, h) for s in specs for h in hour_span(first_hour, last_hour)],
        "source_name string, source_prefix string, hour_path string",
    )
    inv = folder_inventory(spark, base_dir)
    joined = grid.join(inv, ["source_prefix", "hour_path"], "left")
    n_files = F.coalesce("n_files", F.lit(0)).cast("bigint")
    status = (
        F.when(n_files == 0, "missing")
        .when(F.coalesce("n_nonblank", F.lit(0)) == 0, "empty")
        .otherwise("present")
    )
    hours = cut_lineage(joined.select(
        "source_name", "hour_path", status.alias("status"), n_files.alias("n_files"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    ))
    # At most one row per configured source and hour of the span.
    for r in hours.where("status <> 'present'").orderBy("source_name", "hour_path").toLocalIterator():
        log.warning("%s hour folder of %s at %s; skipped", r.status, r.source_name, r.hour_path)
    return hours


def reconcile_log_to_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: files, lines, records, valid events, rejects, log rows and live keys."""
    specs = load_specs(spark, base_dir)
    files = _files(spark, base_dir).groupBy("source_prefix").agg(F.count(F.lit(1)).alias("n_files"))
    lines = load_lines(spark, base_dir)
    n_lines = lines.groupBy("source_prefix").agg(F.count(F.lit(1)).alias("n_lines"))
    events = cut_lineage(parse_envelope(split_glued_json(spread(lines))))
    valid = F.col("parsed") & is_valid_event()
    rec_counts = events.groupBy("source_prefix").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(valid).alias("n_valid")
    )
    rows = change_rows(events, specs)
    log_counts = rows.groupBy("source_name").agg(F.count(F.lit(1)).alias("n_log_rows"))
    live_counts = live_rows(rows).groupBy("source_name").agg(F.count(F.lit(1)).alias("n_live"))
    cfg = spec_frame(spark, specs).select("source_name", "source_prefix")
    out = (
        cfg.join(files, "source_prefix", "left")
        .join(n_lines, "source_prefix", "left")
        .join(rec_counts, "source_prefix", "left")
        .join(log_counts, "source_name", "left")
        .join(live_counts, "source_name", "left")
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "source_name", z("n_files"), z("n_lines"), z("n_records"), z("n_valid"),
        (F.coalesce("n_records", F.lit(0)) - F.coalesce("n_valid", F.lit(0))).cast("bigint").alias("n_rejects"),
        z("n_log_rows"), z("n_live"),
    )
