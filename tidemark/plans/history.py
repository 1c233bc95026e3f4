"""Per-key history jobs: ranks, audit order, type-2 history and anomalies.

Version numbers come from ``ordinal_within_group`` (range-partitioned, so a
hot key is spread over many tasks).  Relations between consecutive versions
are then equi-joins on (key, version), whose join key is unique per row, so
no task receives a whole key either.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.json_text import json_object_text
from tidemark.functions.ordering import (
    POSITION_COLUMNS,
    hour_span,
    key_text,
    key_token,
    newest_first_sort,
    newest_order,
    oldest_first_sort,
)
from tidemark.operators.sequence import ordinal_within_group
from tidemark.plans.changes import key_change_updates
from tidemark.plans.common import FIRST_HOUR, LAST_HOUR, load_changes
from tidemark.session import cut_lineage

POSITION = list(POSITION_COLUMNS)


def _group_token() -> F.Column:
    """Exact, NULL-aware text of (source, key) used to group versions."""
    return key_token(F.struct(F.col("source_name"), F.col("key")))


def rank_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change row numbered newest first within its key."""
    rows = load_changes(spark, base_dir).rows.select("source_name", *POSITION, "key", "op_type", "op_ts")
    ranked = ordinal_within_group(rows, _group_token(), newest_first_sort(), "version_rank")
    return ranked.select(
        "source_name", *POSITION, "key", "op_type", "op_ts", F.col("version_rank").cast("int")
    )


def sort_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit listing: key text ascending, newest first; ``hist_pos`` within the source."""
    rows = load_changes(spark, base_dir).rows.select(
        "source_name", *POSITION, key_text(F.col("key")).alias("key_text"), "op_type", "op_ts"
    )
    order = [F.col("key_text").asc(), *newest_first_sort()]
    placed = ordinal_within_group(rows, F.col("source_name"), order, "hist_pos")
    return placed.select("source_name", *POSITION, "key_text", "op_type", "op_ts", "hist_pos")


def _versions_oldest_first(rows: DataFrame) -> DataFrame:
    return ordinal_within_group(rows, _group_token(), oldest_first_sort(), "version")


def scd2_history(spark: SparkSession, base_dir: str, source: str = "site") -> DataFrame:
    """Type-2 history of a source: each insert/update version with its validity interval."""
    ch = load_changes(spark, base_dir, sources=[source])
    rows = ch.rows.where(F.col("op_ts").isNotNull()).select("source_name", *POSITION, "key", "op_type", "op_ts", "row")
    versioned = _versions_oldest_first(rows).withColumn("_k", _group_token())
    nxt = versioned.select(
        F.col("_k"), (F.col("version") - 1).alias("version"), F.col("op_ts").alias("valid_to")
    )
    joined = versioned.join(nxt, ["_k", "version"], "left")
    keys = [k for k in ch.specs[0].key_columns] if ch.specs else []
    return joined.where(F.col("op_type") != "D").select(
        *[F.col("key")[i].alias(k) for i, k in enumerate(keys)],
        F.col("version").cast("int").alias("version"),
        F.col("op_ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        json_object_text(F.col("row")).alias("row_json"),
    )


def resurrected_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys deleted and later brought back by an insert or update."""
    rows = cut_lineage(load_changes(spark, base_dir).rows.select("source_name", *POSITION, "key", "op_type", "op_ts"))
    per_key = rows.groupBy("source_name", "key").agg(
        F.count_if(F.col("op_type") == "D").alias("n_deletes"),
        F.min(F.when(F.col("op_type") == "D", newest_order())).alias("first_d"),
        F.max(F.when(F.col("op_type") != "D", newest_order())).alias("last_iu"),
        F.max_by("op_type", newest_order()).alias("newest_op"),
    )
    candidates = per_key.where(F.col("first_d") < F.col("last_iu"))
    versioned = _versions_oldest_first(
        rows.join(candidates.select("source_name", "key"), ["source_name", "key"], "left_semi")
    ).withColumn("_k", _group_token())
    prev = versioned.select("_k", (F.col("version") + 1).alias("version"), F.col("op_type").alias("prev_op"))
    revivals = (
        versioned.join(prev, ["_k", "version"])
        .where((F.col("prev_op") == "D") & (F.col("op_type") != "D"))
        .groupBy("source_name", "key")
        .agg(F.count(F.lit(1)).alias("n_revivals"))
    )
    out = candidates.join(revivals, ["source_name", "key"], "left")
    return out.select(
        "source_name", "key", "n_deletes",
        F.coalesce("n_revivals", F.lit(0)).cast("bigint").alias("n_revivals"),
        (F.col("newest_op") != "D").alias("live"),
    )


def orphan_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes of keys with no older insert or update."""
    rows = cut_lineage(load_changes(spark, base_dir).rows.select("source_name", *POSITION, "key", "op_type", "op_ts"))
    first_iu = rows.where(F.col("op_type") != "D").groupBy("source_name", "key").agg(
        F.min(newest_order()).alias("first_iu")
    )
    deletes = rows.where(F.col("op_type") == "D").withColumn("o", newest_order())
    joined = deletes.join(first_iu, ["source_name", "key"], "left")
    orphan = joined.where(F.col("first_iu").isNull() | (F.col("first_iu") > F.col("o")))
    return orphan.select("source_name", *POSITION, "key", "op_ts")


def update_without_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose oldest change row is an update."""
    rows = load_changes(spark, base_dir).rows
    oldest = rows.groupBy("source_name", "key").agg(
        F.min_by(F.struct("op_type", "op_ts", "has_before"), newest_order()).alias("o")
    )
    return oldest.where(F.col("o.op_type") == "U").select(
        "source_name", "key", F.col("o.op_ts").alias("first_op_ts"), F.col("o.has_before").alias("had_before")
    )


def tie_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with several change rows at the same op_ts, and the winning position."""
    rows = load_changes(spark, base_dir).rows.where(F.col("op_ts").isNotNull())
    # Two rows are the same when op_type and their non-NULL cells agree (absent equals NULL).
    sorted_content = F.to_json(F.struct(
        F.col("op_type"), F.array_sort(F.map_entries(F.map_filter("row", lambda k, v: v.isNotNull())))
    ))
    groups = rows.groupBy("source_name", "key", "op_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(sorted_content).alias("n_distinct"),
        F.max(F.struct(*[F.col(c) for c in POSITION])).alias("w"),
    )
    return groups.where(F.col("n_rows") > 1).select(
        "source_name", "key", "op_ts", "n_rows", "n_distinct",
        F.col("w.hour_path").alias("win_hour_path"), F.col("w.file_name").alias("win_file_name"),
        F.col("w.line_no").alias("win_line_no"), F.col("w.rec_pos").alias("win_rec_pos"),
    )


def out_of_order_losers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows that landed after a newer change of their key had landed.

    The newest order is first reduced per (key, hour folder); a running
    maximum over earlier folders (at most one row per key and hour) tells
    whether a newer row had landed before.
    """
    rows = load_changes(spark, base_dir).rows.select("source_name", *POSITION, "key", "op_type", "op_ts")
    rows = cut_lineage(rows).withColumn("o", newest_order())
    per_hour = rows.groupBy("source_name", "key", "hour_path").agg(F.max("o").alias("hour_max"))
    w = Window.partitionBy("source_name", "key").orderBy("hour_path")
    before = per_hour.select(
        "source_name", "key", "hour_path",
        F.max("hour_max").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_max"),
        F.max("hour_max").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("key_max"),
    )
    joined = rows.join(before, ["source_name", "key", "hour_path"])
    losers = joined.where(F.col("earlier_max") > F.col("o"))
    newest_ts = F.when(F.col("key_max.has_ts"), F.col("key_max.ts"))
    return losers.select("source_name", *POSITION, "key", "op_type", "op_ts", newest_ts.alias("newest_op_ts"))


def key_change_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow primary-key changes from each original key to the key it finally became.

    Each old key keeps its newest outgoing edge, so every key has at most one
    successor; all walks advance together, one join per hop, until none is
    active.  Lineage is cut every few hops.
    """
    updates = cut_lineage(key_change_updates(spark, base_dir).where(
        F.forall("old_key", lambda x: x.isNotNull()) & F.forall("new_key", lambda x: x.isNotNull())
    ))
    edges = updates.groupBy("source_name", "old_key").agg(
        F.max_by("new_key", newest_order()).alias("next_key")
    )
    edges = cut_lineage(edges)
    # A superseded change made its key a new key too, so all of them count here.
    targets = updates.select("source_name", F.col("new_key").alias("old_key")).distinct()
    starts = edges.join(targets, ["source_name", "old_key"], "left_anti")
    walk = starts.select(
        "source_name",
        F.col("old_key").alias("start_key"),
        F.col("next_key").alias("cur"),
        F.lit(1).alias("n_hops"),
        F.array(F.to_json("old_key")).alias("seen"),
    )
    done = None
    step = edges.select("source_name", F.col("old_key").alias("cur"), F.col("next_key").alias("nxt"))
    for hop in count():
        stopped = F.array_contains("seen", F.to_json("cur")) | F.col("nxt").isNull()
        joined = walk.join(step, ["source_name", "cur"], "left")
        finished = joined.where(stopped).select("source_name", "start_key", F.col("cur").alias("final_key"), "n_hops")
        done = finished if done is None else done.unionByName(finished)
        walk = joined.where(~stopped).select(
            "source_name", "start_key", F.col("nxt").alias("cur"), (F.col("n_hops") + 1).alias("n_hops"),
            F.array_append("seen", F.to_json("cur")).alias("seen"),
        )
        if hop % 4 == 3:
            walk = cut_lineage(walk)
            done = cut_lineage(done)
        if walk.isEmpty():
            break
    return done.select("source_name", "start_key", "final_key", F.col("n_hops").cast("int"))


def _versions_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = load_changes(spark, base_dir).rows
    return rows.groupBy("source_name", "key").agg(F.count(F.lit(1)).alias("n_versions"))


def hot_keys_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k keys with the most change rows per source (top-k is kept per task first)."""
    counts = _versions_per_key(spark, base_dir).withColumn("key_text", key_text(F.col("key")))
    w = Window.partitionBy("source_name").orderBy(F.col("n_versions").desc(), F.col("key_text").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("source_name", F.col("rank").cast("int"), "key", "n_versions")


def versions_per_key_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys per power-of-two bucket of history length, per source."""
    counts = _versions_per_key(spark, base_dir)
    bucket = (F.length(F.bin("n_versions")) - 1).cast("int")
    return counts.groupBy("source_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_versions").cast("bigint").alias("n_rows")
    )


def hourly_volume_outliers(
    spark: SparkSession, base_dir: str, first_hour: str = FIRST_HOUR, last_hour: str = LAST_HOUR, sigmas: float = 3.0
) -> DataFrame:
    """Landing hours whose change volume is more than ``sigmas`` deviations above normal."""
    ch = load_changes(spark, base_dir)
    per_hour = ch.rows.groupBy("source_name", "hour_path").agg(F.count(F.lit(1)).alias("n"))
    hours = hour_span(first_hour, last_hour)
    grid = spark.createDataFrame(
        [(s.name, h) for s in ch.specs for h in hours], "source_name string, hour_path string"
    )
    full = grid.join(per_hour, ["source_name", "hour_path"], "left").select(
        "source_name", "hour_path", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    # Per-source statistics over the small (source x hour) grid; sources without rows drop out.
    w = Window.partitionBy("source_name")
    stats = (
        full.withColumn("mean", F.avg("n").over(w))
        .withColumn("std", F.stddev_pop("n").over(w))
        .withColumn("total", F.sum("n").over(w))
    )
    out = stats.where((F.col("total") > 0) & (F.col("n") > F.col("mean") + sigmas * F.col("std")))
    return out.select("source_name", "hour_path", "n", ((F.col("n") - F.col("mean")) / F.col("std")).alias("z"))
