"""Event- and change-row-level jobs: images, value text, columns and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import hour_start, micros_between, op_hour_start, op_ts_timestamp
from tidemark.functions.validation import fits_declared_type
from tidemark.operators.changes import empty_map, POSITION, image_cells, overlay, row_cells, valid_events
from tidemark.operators.snapshot import cells, discover_columns
from tidemark.plans.common import load_changes, load_events
from tidemark.session import cut_lineage, read_table
from tidemark.sources.config import key_columns_of, load_specs, source_name_of


def _valid(spark: SparkSession, base_dir: str, keep_record: bool = False) -> DataFrame:
    specs = load_specs(spark, base_dir)
    return valid_events(load_events(spark, base_dir, keep_record=keep_record), specs)


def _declared(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        read_table(spark, base_dir, "source_columns")
        .select("source_name", "column_name", "declared_type", "ordinal")
        .dropDuplicates(["source_name", "column_name"])
    )


def insert_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every insert's after image."""
    valid = _valid(spark, base_dir).where(F.col("op_type") == "I")
    return image_cells(valid, "after")


def delete_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every delete's before image (the tombstone)."""
    valid = _valid(spark, base_dir).where(F.col("op_type") == "D")
    return image_cells(valid, "before")


def overlay_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every update's merged row: after wins, even when null."""
    valid = _valid(spark, base_dir).where(F.col("op_type") == "U")
    merged = valid.select("source_name", *POSITION, "op_ts", overlay(F.col("before"), F.col("after")).alias("row"))
    return row_cells(merged)


def stringify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value text of every column of both images of every valid event."""
    valid = _valid(spark, base_dir)
    images = valid.select(
        "source_name",
        *POSITION,
        F.explode(
            F.array(
                F.struct(F.lit("before").alias("image"), F.coalesce("before", empty_map()).alias("m")),
                F.struct(F.lit("after").alias("image"), F.coalesce("after", empty_map()).alias("m")),
            )
        ).alias("img"),
    )
    return images.select(
        "source_name", *POSITION, F.col("img.image").alias("image"),
        F.explode(F.col("img.m")).alias("column_name", "value"),
    )


def _with_envelope_entries(image: str) -> F.Column:
    img = F.map_filter(F.coalesce(F.col(image), empty_map()), lambda k, _v: ~k.isin("op_ts", "op_type"))
    envelope = F.create_map(F.lit("op_ts"), F.col("op_ts"), F.lit("op_type"), F.col("op_type"))
    return F.map_concat(img, envelope)


def struct_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update images as maps that also carry op_ts and op_type entries."""
    valid = _valid(spark, base_dir).where(F.col("op_type") == "U")
    return valid.select(
        "source_name", *POSITION,
        _with_envelope_entries("before").alias("before_map"),
        _with_envelope_entries("after").alias("after_map"),
    )


def map_to_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload columns discovered from all images, with counts, first hour and declaration."""
    valid = _valid(spark, base_dir)
    names = valid.select(
        "source_name", "hour_path",
        F.explode(F.array_distinct(F.concat(
            F.map_keys(F.coalesce("before", empty_map())), F.map_keys(F.coalesce("after", empty_map()))
        ))).alias("column_name"),
    )
    found = names.groupBy("source_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("hour_path").alias("first_hour")
    )
    declared = F.broadcast(_declared(spark, base_dir).select("source_name", "column_name", F.lit(True).alias("d")))
    return found.join(declared, ["source_name", "column_name"], "left").select(
        "source_name", "column_name", "n_events", "first_hour", F.coalesce("d", F.lit(False)).alias("declared")
    )


def union_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log of all sources in cells form, missing columns NULL."""
    keep = ("source_name", *POSITION, "op_type", "op_ts")
    rows = cut_lineage(load_changes(spark, base_dir).rows.select(*keep, "row"))
    return cells(rows, discover_columns(rows), keep=keep)


def null_key_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows with a missing or NULL key part, per source and op_type."""
    rows = load_changes(spark, base_dir).rows
    some_null = F.exists("key", lambda x: x.isNull())
    all_null = F.forall("key", lambda x: x.isNull())
    return (
        rows.where(some_null)
        .groupBy("source_name", "op_type")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(all_null).alias("n_all_null"))
    )


def key_change_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates whose before and after images carry different keys."""
    specs = load_specs(spark, base_dir)
    valid = valid_events(load_events(spark, base_dir), specs).where(F.col("op_type") == "U")
    keys = key_columns_of(F.col("source_name"), specs)
    both = valid.where(
        F.forall(keys, lambda k: F.coalesce(F.map_contains_key("before", k), F.lit(False)))
        & F.forall(keys, lambda k: F.coalesce(F.map_contains_key("after", k), F.lit(False)))
    )
    with_keys = both.select(
        "source_name", *POSITION, "op_ts",
        F.transform(keys, lambda k: F.col("before")[k]).alias("old_key"),
        F.transform(keys, lambda k: F.col("after")[k]).alias("new_key"),
    )
    return with_keys.where(F.to_json("old_key") != F.to_json("new_key"))


def column_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each column is present in, and actually changed by, updates."""
    valid = _valid(spark, base_dir).where(
        (F.col("op_type") == "U") & F.col("before").isNotNull() & F.col("after").isNotNull()
    )
    cols = valid.select("source_name", "before", F.explode("after").alias("column_name", "a"))
    changed = ~F.col("a").eqNullSafe(F.col("before")[F.col("column_name")])
    return cols.groupBy("source_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_present"), F.count_if(changed).alias("n_changed")
    )


def table_field_by_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope table names per source folder (reported, never used for routing)."""
    specs = load_specs(spark, base_dir)
    events = load_events(spark, base_dir).withColumn("source_name", source_name_of(F.col("source_prefix"), specs))
    parsed = events.where(F.col("parsed") & F.col("source_name").isNotNull())
    return parsed.groupBy("source_name", "table_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("hour_path").alias("first_hour")
    )


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared columns against the columns events actually carry."""
    valid = _valid(spark, base_dir)
    names = valid.select(
        "source_name", "op_ts",
        F.explode(F.array_distinct(F.concat(
            F.map_keys(F.coalesce("before", empty_map())), F.map_keys(F.coalesce("after", empty_map()))
        ))).alias("column_name"),
    )
    seen = names.groupBy("source_name", "column_name").agg(
        F.min("op_ts").alias("first_op_ts"), F.max("op_ts").alias("last_op_ts"), F.lit(True).alias("s")
    )
    declared = _declared(spark, base_dir).select("source_name", "column_name", F.lit(True).alias("d"))
    both = declared.join(seen, ["source_name", "column_name"], "full")
    status = (
        F.when(F.col("d") & F.col("s"), "declared_and_seen")
        .when(F.col("d"), "declared_unseen")
        .otherwise("undeclared_seen")
    )
    return both.select("source_name", "column_name", status.alias("status"), "first_op_ts", "last_op_ts")


def validate_declared_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count image values that do not fit their column's declared type."""
    valid = _valid(spark, base_dir)
    values = valid.select(
        "source_name",
        F.explode(F.concat(
            F.map_entries(F.coalesce("before", empty_map())), F.map_entries(F.coalesce("after", empty_map()))
        )).alias("e"),
    ).select("source_name", F.col("e.key").alias("column_name"), F.col("e.value").alias("value"))
    declared = _declared(spark, base_dir)
    checked = values.where(F.col("value").isNotNull()).join(
        F.broadcast(declared.select("source_name", "column_name", "declared_type")),
        ["source_name", "column_name"],
    )
    counts = checked.groupBy("source_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(~fits_declared_type(F.col("value"), F.col("declared_type"))).alias("n_invalid"),
    )
    return declared.join(counts, ["source_name", "column_name"], "left").select(
        "source_name", "column_name", "declared_type",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
    )


def capture_lag_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from commit time (op_ts) to capture time (current_ts), per source."""
    valid = _valid(spark, base_dir)
    lag = micros_between(op_ts_timestamp(F.col("op_ts")), op_ts_timestamp(F.col("current_ts")))
    lags = valid.select("source_name", lag.alias("lag_us")).where(F.col("lag_us").isNotNull())
    return lags.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag_us").alias("min_lag_us"),
        F.max("lag_us").alias("max_lag_us"),
        (F.avg("lag_us") / F.lit(1_000_000.0)).alias("mean_lag_s"),
    )


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of landing lateness in whole hours, per source."""
    valid = _valid(spark, base_dir)
    late = F.timestamp_diff("HOUR", op_hour_start(F.col("op_ts")), hour_start(F.col("hour_path"))).cast("int")
    rows = valid.select("source_name", late.alias("lateness_h")).where(F.col("lateness_h").isNotNull())
    return rows.groupBy("source_name", "lateness_h").agg(F.count(F.lit(1)).alias("n"))


def change_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates, deletes and distinct keys per source and event-time hour."""
    rows = load_changes(spark, base_dir).rows.where(F.col("op_ts").isNotNull())
    return rows.groupBy("source_name", F.substring("op_ts", 1, 13).alias("op_hour")).agg(
        F.count_if(F.col("op_type") == "I").alias("n_insert"),
        F.count_if(F.col("op_type") == "U").alias("n_update"),
        F.count_if(F.col("op_type") == "D").alias("n_delete"),
        F.count_distinct(F.to_json("key")).alias("n_keys"),
    )


def dedupe_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows kept and copies removed when identical records are logged once."""
    valid = _valid(spark, base_dir, keep_record=True)
    per_text = valid.groupBy("source_name", "op_type", "record").agg(F.count(F.lit(1)).alias("c"))
    return per_text.groupBy("source_name", "op_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("c") - 1).cast("bigint").alias("n_removed")
    )


def sample_events(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent, reproducible ``fraction`` sample of valid events per source.

    The choice hashes the event's identity with a seed, so a recomputed
    partition (after an executor loss) picks the same events.
    """
    valid = _valid(spark, base_dir)
    h = F.xxhash64(F.lit(seed), "source_name", *POSITION)
    u = (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)
    return valid.where(u < fraction).select("source_name", *POSITION, "op_type", "op_ts")
