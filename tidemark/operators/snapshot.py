"""Change rows -> newest row per key -> live rows -> snapshot.

The newest row per key is found with ``max_by`` over the newest-order struct:
a grouped aggregate that Spark pre-aggregates in every map task, so a key
holding a large share of all rows is reduced to one candidate per task
before the shuffle.  Deletes are dropped only after ranking, so a newer
insert or update revives a key and an older late insert does not.

Snapshot columns are the names that appear in any change row of the source.
They are schema-sized, so they are collected to the driver
and turned into literal arrays; the cells form then needs no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import newest_order
from tidemark.session import cut_lineage

LATEST_FIELDS = ("op_type", "op_ts", "row", "hour_path", "file_name", "line_no", "rec_pos", "has_before")


def latest_per_key(changes: DataFrame, group: Sequence[str] = ("source_name", "key")) -> DataFrame:
    """One row per key: the newest change row's fields and ``n_versions``."""
    payload = F.struct(*[F.col(c) for c in LATEST_FIELDS])
    agg = changes.groupBy(*group).agg(F.max_by(payload, newest_order()).alias("_w"), F.count(F.lit(1)).alias("n_versions"))
    fields = [c for c in LATEST_FIELDS if c not in group]
    return agg.select(*group, *[F.col("_w")[c].alias(c) for c in fields], "n_versions")


def latest_and_names(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest row of every key, and (source_name, column_name) for all names in any change row.

    Both come from one checkpointed pass over the changes.  Each row counts once for
    its key and once for its set of names; sets are pre-aggregated per task, so no
    key gathers names.  Tasks sort what they aggregate, so the part that counts for
    the names carries nothing else.
    """
    names = F.array_sort(F.map_keys("row"))
    fields = {"key": F.col("key"), "version": F.struct("op_type", "row"), "age": newest_order()}
    for_key = F.struct(*[c.alias(n) for n, c in fields.items()], F.when(F.lit(False), names).alias("names"))
    for_names = F.struct(*[F.when(F.lit(False), c).alias(n) for n, c in fields.items()], names.alias("names"))
    twice = changes.select("source_name", F.inline(F.array(for_key, for_names)))
    of_key = F.col("names").isNull()
    found = cut_lineage(
        twice.groupBy("source_name", "key", "names").agg(F.max_by("version", "age").alias("newest"))
    )
    latest = found.where(of_key).select("source_name", "key", "newest.*")
    return latest, found.select("source_name", F.explode("names").alias("column_name")).distinct()


def live_rows(changes: DataFrame) -> DataFrame:
    """Newest row per key, keys whose newest row is a delete removed."""
    return latest_per_key(changes).where(F.col("op_type") != "D")


def discover_columns(changes: DataFrame) -> dict[str, list[str]]:
    """Per source, the sorted names appearing in any change row (collected)."""
    names = (
        changes.select("source_name", F.explode(F.map_keys(F.col("row"))).alias("column_name"))
        .distinct()
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in names:
        out.setdefault(r.source_name, []).append(r.column_name)
    return {k: sorted(v) for k, v in out.items()}


def columns_literal(columns: Mapping[str, Sequence[str]]):
    """Literal ``map<source_name, array<column_name>>``."""
    if not columns:
        return F.create_map().cast("map<string,array<string>>")
    pairs = []
    for source, cols in sorted(columns.items()):
        pairs += [F.lit(source), F.array(*[F.lit(c) for c in cols]).cast("array<string>")]
    return F.create_map(*pairs)


def cells(rows: DataFrame, columns: Mapping[str, Sequence[str]], keep: Sequence[str] = ("source_name", "key")) -> DataFrame:
    """One row per (row, column of its source): ``column_name`` and ``value`` (NULL if absent)."""
    exploded = rows.select(
        *keep, "row", F.explode(columns_literal(columns)[F.col("source_name")]).alias("column_name")
    )
    return exploded.select(*keep, "column_name", F.col("row")[F.col("column_name")].alias("value"))


def snapshot_cells(changes: DataFrame, columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Cells of every source's snapshot: ``source_name, key, column_name, value``.

    Without given ``columns`` they are found in the same pass as the newest rows,
    so the input is parsed once.
    """
    if columns is not None:
        return cells(live_rows(changes), columns)
    latest, names = latest_and_names(changes)
    # One row per source with the names of its columns: as small as the schema, so it is broadcast.
    listed = F.broadcast(names.groupBy("source_name").agg(F.array_sort(F.collect_list("column_name")).alias("columns")))
    live = latest.where(F.col("op_type") != "D").join(listed, "source_name")
    exploded = live.select("source_name", "key", "row", F.explode("columns").alias("column_name"))
    return exploded.select("source_name", "key", "column_name", F.col("row")[F.col("column_name")].alias("value"))


def wide_snapshot(changes: DataFrame, source: str, declared: Sequence[str] = ()) -> DataFrame:
    """One source's snapshot as a wide table of strings, one column per name.

    Columns are the declared ones present in the data, in declaration order,
    then undeclared ones sorted.
    """
    latest, names = latest_and_names(changes.where(F.col("source_name") == source))
    found = [r.column_name for r in names.collect()]
    columns = order_columns(found, declared)
    live = latest.where(F.col("op_type") != "D")
    return live.select(*[F.col("row")[c].alias(c) for c in columns])


def order_columns(found: Sequence[str], declared: Sequence[str]) -> list[str]:
    """Declared columns in declaration order, then undeclared ones sorted."""
    seen = set(found)
    return [c for c in declared if c in seen] + sorted(c for c in found if c not in set(declared))
