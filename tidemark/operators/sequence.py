"""Ordinal of each row within its group, without putting a group in one task.

A window ``row_number() over (partition by key ...)`` sends all rows of a key
to one task, so a key holding a third of the data would be processed by a
single core.  Here the frame is range-partitioned and sorted on (group,
order): the range boundaries are sampled over the full sort key, so a hot
group is cut into runs over many partitions.  A row's number is its distance
from the start of its run, plus the rows the group has in earlier partitions.
The starts are a stored table of one row per run: with few groups Spark
broadcasts it, and the full rows are shuffled once only.  The earlier rows come
from the first and last run of every partition, one small row per partition.
The sorted frame is checkpointed, so all steps see the same runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage, stored

_PART = "_part"
_GROUP = "_group"
_PLACE = "_place"
_BEFORE = "_before"
_START = "_start"


def _carries(edges: list) -> list[tuple[int, str, int]]:
    """(partition, group, rows before it) for partitions whose first group began earlier."""
    carries, before, prev = [], 0, None
    for e in sorted(edges, key=lambda r: r.part):
        if prev is not None and e.first == prev.last:
            before = prev.n_last + (before if prev.first == prev.last else 0)
            carries.append((e.part, e.first, before))
        else:
            before = 0
        prev = e
    return carries


def ordinal_within_group(
    df: DataFrame, group: Column, order: Sequence[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1-based place of each row within ``group`` in ``order``.

    ``group`` must be a string column without nulls (for instance a JSON token
    of a key); ``order`` are sort expressions that break all ties within a group.
    """
    sort = [F.col(_GROUP), *order]
    # Kept while it is sorted: finding the range boundaries reads all rows once more.
    keyed = df.withColumn(_GROUP, group).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = keyed.repartitionByRange(num_partitions, *sort) if num_partitions else keyed.repartitionByRange(*sort)
    placed = ranged.sortWithinPartitions(*sort).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_PLACE)
    )
    placed = cut_lineage(placed)
    keyed.unpersist()

    runs = stored(
        placed.groupBy(_PART, _GROUP).agg(F.min(_PLACE).alias(_START), F.count(F.lit(1)).alias("n")), "runs"
    )
    edges = runs.groupBy(F.col(_PART).alias("part")).agg(
        F.min_by(_GROUP, _START).alias("first"), F.max_by(_GROUP, _START).alias("last"),
        F.max_by("n", _START).alias("n_last"),
    )
    carries = df.sparkSession.createDataFrame(
        _carries(edges.collect()), f"{_PART} int, {_GROUP} string, {_BEFORE} bigint"
    )
    run = [_PART, _GROUP]
    started = placed.join(runs.select(*run, _START), run).join(F.broadcast(carries), run, "left")
    number = F.col(_PLACE) - F.col(_START) + 1 + F.coalesce(_BEFORE, F.lit(0))
    return started.withColumn(name, number).drop(*run, _PLACE, _START, _BEFORE)
