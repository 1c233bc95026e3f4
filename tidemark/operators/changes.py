"""Envelopes -> change rows.

A change row is a valid event's payload as ``map<column, value text>`` plus
``op_type`` and ``op_ts``:

* insert (``I``): the ``after`` image;
* delete (``D``): the ``before`` image, a tombstone;
* update (``U``): ``before`` overlaid by ``after``.  With ``overlay="record"``
  every column present in ``after`` wins, even when its value is null, and
  omitted columns keep their ``before`` value.  With ``overlay="batch"`` an
  update's ``after`` counts as holding every column seen in any ``after``
  image of its hour folder, so columns it omits become NULL.

The folder (``source_prefix``) decides the source; the envelope's ``table``
value does not.  All steps are narrow except the per-folder column set of the
batch overlay, which is a small pre-aggregated table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage
from tidemark.sources.config import SourceSpec, key_map_sql, source_map_sql

POSITION = ("hour_path", "file_name", "line_no", "rec_pos")

# The row expressions are SQL text: one call to the JVM builds each step,
# instead of one call per function node (plans are built once per hour).
_EMPTY = "CAST(map() AS map<string,string>)"
_BEFORE = f"coalesce(before, {_EMPTY})"
_AFTER = f"coalesce(after, {_EMPTY})"
_RECORD_OVERLAY = f"map_concat(map_filter({_BEFORE}, (k, v) -> NOT map_contains_key({_AFTER}, k)), {_AFTER})"
_COLUMNS = "coalesce(after_columns, CAST(array() AS array<string>))"
_BATCH_OVERLAY = (
    f"map_concat(map_filter({_BEFORE}, (k, v) -> NOT array_contains({_COLUMNS}, k)), "
    f"map_from_arrays({_COLUMNS}, transform({_COLUMNS}, c -> {_AFTER}[c])))"
)


def empty_map() -> Column:
    """An empty map<string,string> literal."""
    return F.expr(_EMPTY)


def valid_events(events: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Valid events of configured sources, with ``source_name``."""
    named = events.selectExpr("*", f"{source_map_sql(specs)}[source_prefix] AS source_name")
    return named.where("parsed AND coalesce(op_type IN ('I', 'U', 'D'), false) AND source_name IS NOT NULL")


def overlay(before: Column, after: Column) -> Column:
    """``before`` overlaid by ``after``; after wins even for null values."""
    b = F.coalesce(before, empty_map())
    a = F.coalesce(after, empty_map())
    return F.map_concat(F.map_filter(b, lambda k, _v: ~F.map_contains_key(a, k)), a)



def after_columns_by_folder(valid: DataFrame) -> DataFrame:
    """(source_name, hour_path, after_columns): names in any after image of the folder."""
    names = valid.select(
        "source_name", "hour_path", F.explode(F.map_keys(F.col("after"))).alias("column_name")
    ).distinct()
    return names.groupBy("source_name", "hour_path").agg(
        F.array_sort(F.collect_list("column_name")).alias("after_columns")
    )


def change_rows(
    events: DataFrame, specs: Sequence[SourceSpec], overlay_mode: str = "record"
) -> DataFrame:
    """Change rows of all valid events.

    Output: ``source_name, source_prefix, hour_path, file_name, line_no,
    rec_pos, op_type, op_ts, row (map), key (array), has_before, current_ts``.
    """
    valid = valid_events(events, specs)
    if overlay_mode == "record":
        update_row = _RECORD_OVERLAY
    elif overlay_mode == "batch":
        # Both the folders' column names and the rows read the parsed events.
        valid = cut_lineage(valid)
        # One row per folder; adaptive execution broadcasts it when measured small.
        folders = after_columns_by_folder(valid)
        valid = valid.join(folders, ["source_name", "hour_path"], "left")
        update_row = _BATCH_OVERLAY
    else:
        raise ValueError(f"overlay_mode must be 'record' or 'batch', not {overlay_mode!r}")
    row = f"CASE WHEN op_type = 'I' THEN {_AFTER} WHEN op_type = 'D' THEN {_BEFORE} ELSE {update_row} END"
    with_row = valid.selectExpr(
        "source_name", "source_prefix", *POSITION, "op_type", "op_ts", f"{row} AS row",
        "before IS NOT NULL AS has_before", "current_ts",
    )
    return with_row.selectExpr("*", f"transform({key_map_sql(specs)}[source_name], k -> row[k]) AS key")


def image_cells(valid: DataFrame, image: str) -> DataFrame:
    """One row per column present in the given image of each event."""
    return valid.select(
        "source_name",
        *POSITION,
        "op_ts",
        F.explode(F.col(image)).alias("column_name", "value"),
    )


def row_cells(changes: DataFrame) -> DataFrame:
    """One row per column present in each change row."""
    return changes.select(
        "source_name", *POSITION, "op_ts", F.explode(F.col("row")).alias("column_name", "value")
    )
