"""Version order, keys and hour arithmetic as column expressions.

*Newest* means the highest ``op_ts`` in string order, an absent ``op_ts``
lowest, and equal ``op_ts`` decided by the later input position (hour
folder, file name, line number, place in the line).  The order is a struct,
so ``max``/``max_by`` find the newest row with partial aggregation before any
shuffle, which keeps a hot key from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Input position columns, in order of significance.
POSITION_COLUMNS = ("hour_path", "file_name", "line_no", "rec_pos")


def newest_order(prefix: str = "") -> Column:
    """Sort key for the newest rule; larger is newer."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        c("op_ts").isNotNull().alias("has_ts"),
        F.coalesce(c("op_ts"), F.lit("")).alias("ts"),
        *[c(p).alias(p) for p in POSITION_COLUMNS],
    )


def newest_first_sort(prefix: str = "") -> list[Column]:
    """Sort expressions for newest first (descending newest order)."""
    return [
        F.col(prefix + "op_ts").desc_nulls_last(),
        *[F.col(prefix + p).desc() for p in POSITION_COLUMNS],
    ]


def oldest_first_sort(prefix: str = "") -> list[Column]:
    """Sort expressions for oldest first, the reverse of the newest rule."""
    return [
        F.col(prefix + "op_ts").asc_nulls_first(),
        *[F.col(prefix + p).asc() for p in POSITION_COLUMNS],
    ]



def key_text(key: Column) -> Column:
    """Key values joined with ``|``; NULL parts become empty text."""
    return F.array_join(F.transform(key, lambda x: F.coalesce(x, F.lit(""))), "|")


def key_token(key: Column) -> Column:
    """An exact, NULL-aware string for a key (array or struct), for grouping in pandas steps."""
    return F.to_json(key)


def hour_start(hour_path: Column) -> Column:
    """``yyyy-MM-dd/HH`` -> start of the hour as a time-zone-free timestamp."""
    return F.to_timestamp_ntz(hour_path, F.lit("yyyy-MM-dd/HH"))


def batch_hour(hour_path: Column) -> Column:
    """``yyyy-MM-dd/HH`` -> ``yyyy-MM-dd-HH``, the log's partition value."""
    return F.regexp_replace(hour_path, "/", "-")


def op_ts_timestamp(op_ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` (or with ``T``) as a time-zone-free timestamp; NULL if off-format."""
    return op_ts.try_cast("timestamp_ntz")


def op_hour_start(op_ts: Column) -> Column:
    """Start of the hour of an ``op_ts`` text (time-zone-free), NULL if off-format."""
    return F.concat(F.substring(op_ts, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (time-zone-free timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hour_span(first: str, last: str) -> list[str]:
    """All ``yyyy-MM-dd/HH`` hours from ``first`` to ``last`` inclusive (driver-side)."""
    from datetime import datetime, timedelta

    fmt = "%Y-%m-%d/%H"
    t, end = datetime.strptime(first, fmt), datetime.strptime(last, fmt)
    out = []
    while t <= end:
        out.append(t.strftime(fmt))
        t += timedelta(hours=1)
    return out
