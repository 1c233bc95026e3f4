"""Approximate summaries that stay cheap on a very large log.

* distinct keys per folder: HyperLogLog++ (``approx_count_distinct``);
* heavy keys: per-key counts combined map-side, then a share threshold
  (memory per task stays bounded because aggregation spills);
* lateness quantiles: Greenwald-Khanna sketches (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import micros_between, op_ts_timestamp
from tidemark.plans.common import load_changes
from tidemark.session import cut_lineage, read_table



def approx_distinct_keys_by_hour(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys changed per source and landing hour."""
    rows = load_changes(spark, base_dir).rows
    return rows.groupBy("source_name", "hour_path").agg(
        F.approx_count_distinct(F.to_json("key"), rsd).alias("n_keys_approx")
    )


def approx_heavy_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their source's change rows."""
    rows = load_changes(spark, base_dir).rows
    counts = cut_lineage(rows.groupBy("source_name", "key").agg(F.count(F.lit(1)).alias("est_count")))
    totals = counts.groupBy("source_name").agg(F.sum("est_count").alias("n_total"))
    heavy = counts.join(F.broadcast(totals), "source_name").where(F.col("est_count") >= share * F.col("n_total"))
    return heavy.select("source_name", "key", "est_count")


def approx_lateness_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p50, p95 and p99 of the delay from change time to file arrival, per source.

    The file table has one row per landed file; adaptive execution turns the
    join into a broadcast only when the measured file table is small.
    """
    rows = load_changes(spark, base_dir).rows
    files = read_table(spark, base_dir, "landed_files").select("source_prefix", "hour_path", "file_name", "landed_at")
    with_arrival = rows.join(files, ["source_prefix", "hour_path", "file_name"])
    delay = micros_between(op_ts_timestamp(F.col("op_ts")), F.col("landed_at")) / F.lit(1_000_000.0)
    delays = with_arrival.select("source_name", delay.alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    out = delays.groupBy("source_name").agg(q.alias("q"))
    return out.select("source_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
