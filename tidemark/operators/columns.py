"""Generic column-shape operators for change data.

* ``stringify_columns``: every column as a string, names and NULLs kept, as
  the change log stores them;
* ``struct_to_map``: a struct column (an image read with a schema) as a
  name-to-text map, optionally with extra entries such as ``op_ts``;
* ``map_to_columns``: a map column widened into one string column per name,
  the names discovered from the data (schema-sized, collected) or given;
* ``drop_change_columns``: the snapshot's payload only, without change and
  bookkeeping columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Columns that describe a change or its position, never payload.
CHANGE_AND_BOOKKEEPING = (
    "op_type", "op_ts", "batch_hour", "hour_path", "file_name", "line_no", "rec_pos",
    "_file_name", "_line_no", "_rec_pos", "_rank", "version_rank",
)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and NULLs."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def struct_to_map(df: DataFrame, struct_col: str, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace ``struct_col`` by a ``map<string,string>`` of its fields (plus ``extra`` entries).

    Extra entries win over fields of the same name.
    """
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{struct_col} is {dtype.simpleString()}, not a struct")
    extra = dict(extra or {})
    pairs: list[Column] = []
    for field in dtype.fields:
        if field.name in extra:
            continue
        pairs += [F.lit(field.name), F.col(struct_col)[field.name].cast("string")]
    for name, value in extra.items():
        pairs += [F.lit(name), value.cast("string")]
    as_map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return df.withColumn(struct_col, as_map)


def map_to_columns(df: DataFrame, map_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Widen ``map_col`` into one string column per key (NULL where a row lacks it).

    Without ``columns`` the keys of all rows are discovered (not just the
    first row's): a distinct over the keys, one row per column of the result.
    """
    if columns is None:
        found = df.select(F.explode(F.map_keys(map_col)).alias("k")).distinct().collect()
        columns = sorted(r.k for r in found)
    rest = [F.col(f"`{c}`") for c in df.columns if c != map_col]
    return df.select(*rest, *[F.col(map_col)[c].alias(c) for c in columns])


def drop_change_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep payload columns only."""
    drop = set(CHANGE_AND_BOOKKEEPING) | set(extra)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])
