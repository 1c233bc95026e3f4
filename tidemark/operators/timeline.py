"""Values over time: intervals of equal state, lookups by overlapping time, and the newest earlier row.

Times are texts compared as text; an interval ends before its ``valid_to``, and
NULL means that it never ends.  No step gives all rows of a key to one task:
neighbours are found by their number within the key, and earlier rows by
stretches of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import key_token
from tidemark.operators.sequence import ordinal_within_group
from tidemark.session import cut_lineage


def _beside(df: DataFrame, by: Sequence[str], value: Column, name: str, step: int) -> DataFrame:
    """Add ``value`` of the row ``step`` places later in ``valid_from`` order of its group (NULL beyond the ends)."""
    group = key_token(F.struct(*by))
    placed = ordinal_within_group(df, group, [F.col("valid_from")], "_n").withColumn("_g", group)
    other = placed.select("_g", (F.col("_n") - step).alias("_n"), value.alias(name))
    return placed.join(other, ["_g", "_n"], "left").drop("_g", "_n")


def state_intervals(states: DataFrame, by: Sequence[str]) -> DataFrame:
    """The longest intervals in which a group's ``state`` stays the same.

    ``states`` has the columns ``by``, ``valid_from`` (unique within the group) and
    ``state``, which holds until the group's next row.  NULL is a state like any other.
    """
    before = _beside(states, by, F.struct("state"), "_before", -1)
    changed = before.where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state")))
    after = _beside(changed.drop("_before"), by, F.col("valid_from"), "valid_to", 1)
    return after.select(*by, "valid_from", "valid_to", "state")


def look_up_over_time(intervals: DataFrame, code: str, history: DataFrame, value: str) -> DataFrame:
    """Cut ``intervals`` where the ``value`` behind their ``code`` changes, and add it.

    ``history`` has ``code``, ``valid_from``, ``valid_to`` and ``value``; where it says
    nothing about a code, the value is NULL.  Adaptive execution splits a code
    that very many intervals use.
    """
    first = history.groupBy("code").agg(F.min("valid_from").alias("_end"))
    unknown = first.select("code", F.lit("").alias("_start"), "_end", F.lit(None).cast("string").alias(value))
    known = history.select("code", F.col("valid_from").alias("_start"), F.col("valid_to").alias("_end"), value)
    whole = known.unionByName(unknown)
    overlap = (
        (F.col(code) == F.col("code"))
        & (F.col("valid_to").isNull() | (F.col("_start") < F.col("valid_to")))
        & (F.col("_end").isNull() | (F.col("_end") > F.col("valid_from")))
    )
    kept = [c for c in intervals.columns if c not in ("valid_from", "valid_to")]
    return intervals.join(whole, overlap, "left").select(
        *kept, F.greatest("valid_from", "_start").alias("valid_from"), F.least("valid_to", "_end").alias("valid_to"), value
    )


def newest_before(asks: DataFrame, rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each ``ask`` with ``found``: the newest of its group's ``rows`` that is older than it, NULL if none is.

    Both frames have the columns ``by``, ``at`` (any ordered value) and ``stretch``
    (coarser than ``at`` and in the same order); ``asks`` has ``ask`` and ``rows`` has
    ``found``, both structs.  Only one stretch of a group comes into a task whole; of the
    group's other stretches just the newest row does.
    """
    both = cut_lineage(
        rows.select(*by, "at", "stretch", "found").unionByName(asks.select(*by, "at", "stretch", "ask"), True)
    )
    # An ask stands before a row of the same time, which may be its own.
    inside = Window.partitionBy(*by, "stretch").orderBy("at", F.col("ask").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("_near", F.last("found", ignorenulls=True).over(inside)).where("ask IS NOT NULL")
    newest = both.groupBy(*by, "stretch").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.col("at"))).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    far = newest.select(*by, "stretch", F.last("_n", ignorenulls=True).over(earlier).alias("_far"))
    return near.join(far, [*by, "stretch"]).select(*by, "ask", F.coalesce("_near", "_far").alias("found"))
