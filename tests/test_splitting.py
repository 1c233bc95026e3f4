"""Record boundaries and parsing on lines made up for the test."""

import pytest
from pyspark.sql import functions as F

from tests.model import split_records
from tidemark.functions.validation import fits_declared_type
from tidemark.operators.records import parse_envelope, split_glued_json

LINES = [
    '{"a":1}{', '{"a":1}{"', '{"a":1}{}', '{"a":1}{"$t":1}', '{"a":"}{"}{"b":"\\"}{\\""}', ' {"a":1} {"b":{"c":{}}} ',
    '{"a":"cut off }{', '{"a":"x\\', "", "   ", '{"a":1}\n{"b":2}\n',
]


def frame(spark, lines):
    rows = [("p", "2026-03-02/00", "f", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_prefix string, hour_path string, file_name string, line_no int, line string")


def test_records_end_at_their_own_braces(spark):
    got = {}
    for r in split_glued_json(frame(spark, LINES)).orderBy("line_no", "rec_pos").collect():
        got.setdefault(r.line_no, []).append(r.record)
    assert got == {i: split_records(line) for i, line in enumerate(LINES) if split_records(line)}


@pytest.mark.parametrize("record, parsed", [
    ('{"op_type":"I"}', True), ("123", False), ('"text"', False), ('{"a":1} more', False), ('{"a":1},{"b":2}', False),
    ("[1]", False), ('{"a":', False), ("{}", True),
])
def test_only_whole_objects_are_events(spark, record, parsed):
    records = frame(spark, [record]).withColumnRenamed("line", "record").withColumn("rec_pos", F.lit(1))
    assert parse_envelope(records).first().parsed is parsed


def test_a_final_line_feed_fits_no_declared_type(spark):
    rows = [("12\n", "bigint"), ("12\n", "decimal(5,2)"), ("2026-01-01 00:00:00\n", "timestamp"), ("12", "bigint")]
    found = spark.createDataFrame(rows, "v string, t string").select(fits_declared_type(F.col("v"), F.col("t"))).collect()
    assert [r[0] for r in found] == [False, False, False, True]
