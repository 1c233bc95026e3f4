"""Lines -> records -> envelopes.

``split_glued_json`` turns each landed line into its records, keeping the
exact text; ``parse_envelope`` reads the change envelope of each record.
Both are narrow transformations: no shuffle, JVM expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_text import image_sql, keep_long_numbers_sql, may_hold_double_sql, record_array

LINE_ID = ("source_prefix", "hour_path", "file_name", "line_no")
RECORD_ID = (*LINE_ID, "rec_pos")
VALID_OPS = ("I", "U", "D")


def split_glued_json(lines: DataFrame) -> DataFrame:
    """One row per record: line identity, ``rec_pos`` (1-based) and ``record``.

    ``lines`` has ``source_prefix, hour_path, file_name, line_no, line``.
    Empty lines give no rows; text inside records is never altered.
    """
    exploded = lines.select(*LINE_ID, F.posexplode(record_array(F.col("line"))).alias("pos", "record"))
    return exploded.selectExpr(*LINE_ID, "CAST(pos + 1 AS INT) AS rec_pos", "record")


def parse_envelope(records: DataFrame, keep_record: bool = False) -> DataFrame:
    """Parse each record's envelope.

    Adds ``parsed`` (record is a JSON object), ``table_name``, ``op_type``,
    ``op_ts`` and ``before``/``after`` as ``map<string,string>`` of value texts.
    ``current_ts`` is kept for lag reports.  Other envelope keys are ignored.
    """
    keep = ["record"] if keep_record else []
    flag = may_hold_double_sql("record")
    text = f"CASE WHEN {flag} THEN {keep_long_numbers_sql('record')} ELSE record END"
    # In brackets, text behind the object makes the whole record unparseable.
    whole = (
        f"CASE WHEN startswith(record, '{{') AND endswith(record, '}}') THEN try_parse_json(concat('[', {text}, ']')) END"
    )
    # The parse sits inside a generator so that filters on envelope fields
    # cannot be pushed below it and re-parse the record for every predicate.
    with_v = records.selectExpr(
        *RECORD_ID, *keep, f"inline(array(struct({whole} AS _v, {flag} AS _dbl)))"
    )
    return with_v.selectExpr(
        *RECORD_ID,
        *keep,
        "_v IS NOT NULL AND try_variant_get(_v, '$[1]', 'variant') IS NULL AS parsed",
        "try_variant_get(_v, '$[0].table', 'string') AS table_name",
        "CASE WHEN try_variant_get(_v, '$[1]', 'variant') IS NULL THEN try_variant_get(_v, '$[0].op_type', 'string') END AS op_type",
        "try_variant_get(_v, '$[0].op_ts', 'string') AS op_ts",
        "try_variant_get(_v, '$[0].current_ts', 'string') AS current_ts",
        f"{image_sql('_v', '$[0].before', '_dbl')} AS before",
        f"{image_sql('_v', '$[0].after', '_dbl')} AS after",
    )


def is_valid_event(op_type_col=None):
    """Predicate: the record is an event whose op_type is exactly I, U or D."""
    c = F.col("op_type") if op_type_col is None else op_type_col
    return F.coalesce(c.isin(*VALID_OPS), F.lit(False))


def route_by_op(events: DataFrame) -> DataFrame:
    """Add ``route``: I, U or D for valid events, ``reject`` for everything else."""
    return events.withColumn(
        "route", F.when(F.col("parsed") & is_valid_event(), F.col("op_type")).otherwise(F.lit("reject"))
    )


def quarantine_rejects(events: DataFrame) -> DataFrame:
    """Rows that are not valid events, with ``reason`` (``unparseable`` or ``unknown_op``).

    ``events`` must have been parsed with ``keep_record=True``.
    """
    rejects = events.where(~(F.col("parsed") & is_valid_event()))
    return rejects.select(
        *RECORD_ID,
        "record",
        F.when(F.col("parsed"), F.lit("unknown_op")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def count_by_op(events: DataFrame) -> DataFrame:
    """Records per folder and exact op_type text (``#unparsed`` for non-objects)."""
    label = F.when(F.col("parsed"), F.col("op_type")).otherwise(F.lit("#unparsed"))
    return events.groupBy("source_prefix", "hour_path", label.alias("op_type")).agg(
        F.count(F.lit(1)).alias("n")
    )
