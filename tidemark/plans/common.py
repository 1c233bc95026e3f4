"""Loading helpers shared by the report jobs.

Every job starts from the landing tables of a folder: ``landed_lines`` (one
row per text line of a landed file), ``landed_files`` (one row per file),
``cdc_sources`` and ``source_columns`` (configuration).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import change_rows
from tidemark.operators.records import parse_envelope, split_glued_json
from tidemark.session import read_table
from tidemark.sources.config import SourceSpec, load_specs

LINE_COLUMNS = ("source_prefix", "hour_path", "file_name", "line_no", "line")

#: Hour span of the landing area (first and last hour folder).
FIRST_HOUR = "2026-03-02/00"
LAST_HOUR = "2026-03-08/23"

#: Text that one task parses.  Sorting its change rows takes several times as much memory.
PART_BYTES = 32 << 20


def spread(lines: DataFrame) -> DataFrame:
    """Deal lines into parts of about ``PART_BYTES`` at most, as many for each core, before heavy parsing.

    Stored lines are compressed, and a row group is read by a single task.  So the
    splits of a large table may unpack to gigabytes each, or leave most cores idle.
    """
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    cores = lines.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, math.ceil(size / (PART_BYTES * cores)))
    # Hash on the line identity: deterministic without the local sort a
    # round-robin repartition needs.
    return lines.repartition(parts, "source_prefix", "hour_path", "file_name", "line_no")


def load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_lines").select(*LINE_COLUMNS)


def load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_glued_json(spread(load_lines(spark, base_dir)))


def load_events(spark: SparkSession, base_dir: str, keep_record: bool = False) -> DataFrame:
    return parse_envelope(load_records(spark, base_dir), keep_record=keep_record)


@dataclass
class Changes:
    specs: list[SourceSpec]
    events: DataFrame
    rows: DataFrame


def load_changes(
    spark: SparkSession, base_dir: str, overlay_mode: str = "record", sources: list[str] | None = None
) -> Changes:
    """Change rows of all (or the named) sources; a source filter reaches the scan."""
    specs = load_specs(spark, base_dir)
    if sources is not None:
        specs = [s for s in specs if s.name in set(sources)]
        lines = load_lines(spark, base_dir).where(F.col("source_prefix").isin([s.prefix for s in specs]))
        events = parse_envelope(split_glued_json(spread(lines)))
    else:
        events = load_events(spark, base_dir)
    return Changes(specs, events, change_rows(events, specs, overlay_mode))
