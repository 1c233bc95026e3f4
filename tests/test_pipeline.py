"""Hour ingestion, replay, storage and streaming on small hand-made landing folders.

All events below are made up for the tests.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import change_rows
from tidemark.operators.records import parse_envelope, split_glued_json
from tidemark.operators.snapshot import snapshot_cells
from tidemark.sources.config import SourceSpec

# A made-up hour: omitted vs explicit null, update without insert, insert after
# delete, late older event, equal op_ts, key change, braces in strings, an
# unknown op and a cut-off record.
GOLDEN_LINES = [
    '{"table":"t","op_type":"I","op_ts":"01","after":{"ID":1,"NAME":"a","CITY":"x"}}',
    '{"table":"t","op_type":"U","op_ts":"02","before":{"ID":1,"NAME":"a","CITY":"x"},"after":{"ID":1,"NAME":"b"}}',
    '{"table":"t","op_type":"U","op_ts":"02","before":{"ID":2,"NAME":"c","CITY":"y"},"after":{"ID":2,"NAME":"c","CITY":null}}',
    '{"table":"t","op_type":"I","op_ts":"03","after":{"ID":3,"NAME":"d","CITY":"x"}}',
    '{"table":"t","op_type":"D","op_ts":"04","before":{"ID":3}}',
    '{"table":"t","op_type":"D","op_ts":"05","before":{"ID":4}}',
    '{"table":"t","op_type":"I","op_ts":"06","after":{"ID":4,"NAME":"back","CITY":"x"}}',
    '{"table":"t","op_type":"U","op_ts":"08","after":{"ID":5,"NAME":"new","CITY":"x"}}',
    '{"table":"t","op_type":"I","op_ts":"07","after":{"ID":5,"NAME":"old","CITY":"x"}}',
    '{"table":"t","op_type":"I","op_ts":"09","after":{"ID":6,"NAME":"first","CITY":"x"}}',
    '{"table":"t","op_type":"I","op_ts":"09","after":{"ID":6,"NAME":"second","CITY":"x"}}',
    '{"table":"t","op_type":"I","op_ts":"10","after":{"ID":7,"NAME":"e","CITY":"x"}}',
    '{"table":"t","op_type":"U","op_ts":"11","before":{"ID":7,"NAME":"e","CITY":"x"},"after":{"ID":8,"NAME":"e","CITY":"x"}}',
    '{"op_type":"I","after":{"ID":9,"NAME":"p}}q}{r","CITY":"x"},"op_ts":"12","table":"t"}',
    '{"table":"t","op_type":"T","op_ts":"13"}',
    '{"table":"t","op_type":"I","op_ts":"14","after":{"ID":',
]

GOLDEN_SNAPSHOT = {
    ("1", "b", "x"), ("2", "c", None), ("4", "back", "x"), ("5", "new", "x"),
    ("6", "second", "x"), ("7", "e", "x"), ("8", "e", "x"), ("9", "p}}q}{r", "x"),
}

SPEC = SourceSpec("t", "feed-t", ("ID",), "golden_db.t_raw")


def _write(root: str, hour: str, name: str, lines: list[str], mtime: float | None = None) -> None:
    folder = os.path.join(root, SPEC.prefix, hour)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(lines) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_golden_hour_records_and_batch_overlay(spark):
    lines = spark.createDataFrame(
        [("feed-t", "2024-01-01/00", "f", 1, "".join(GOLDEN_LINES))],
        "source_prefix string, hour_path string, file_name string, line_no int, line string",
    )
    records = split_glued_json(lines)
    assert records.count() == 16
    assert records.where(F.col("rec_pos") == 14).first().record == GOLDEN_LINES[13]
    events = parse_envelope(records)
    cells = snapshot_cells(change_rows(events, [SPEC], "batch"))
    got = {(r.key[0], r.column_name): r.value for r in cells.collect()}
    assert got[("1", "CITY")] is None and got[("1", "NAME")] == "b"
    record_cells = {(r.key[0], r.column_name): r.value for r in snapshot_cells(change_rows(events, [SPEC])).collect()}
    assert record_cells[("1", "CITY")] == "x"


def test_number_text_is_rendered_per_value(spark):
    # Made-up records: numbers with exponents, trailing zeros and look-alike strings.
    lines = spark.createDataFrame(
        [("feed-t", "2024-01-01/00", "f", 1,
          '{"op_type":"I","op_ts":"1","after":{"ID":1e5,"A":1.5E-7,"B":"1.0E5","C":12.50,"D":1.0,"E":-2.5e3,'
          '"F":{"z":1,"y":2.0},"G":"2.0","H":true,"I":null}}')],
        "source_prefix string, hour_path string, file_name string, line_no int, line string",
    )
    after = parse_envelope(split_glued_json(lines)).first().after
    assert after == {"ID": "100000", "A": "0.00000015", "B": "1.0E5", "C": "12.5", "D": "1", "E": "-2500",
                     "F": '{"y":2,"z":1}', "G": "2.0", "H": "true", "I": None}
