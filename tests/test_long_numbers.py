"""Numbers of any length keep their digits; the records are made up for the test."""

from tidemark.operators.records import parse_envelope

LONG = "1234567890123456789012345678901234567890"


def images(spark, texts):
    rows = [("p", "h", "f", 1, i, text) for i, text in enumerate(texts)]
    schema = "source_prefix string, hour_path string, file_name string, line_no int, rec_pos int, record string"
    return [row.after for row in parse_envelope(spark.createDataFrame(rows, schema)).orderBy("rec_pos").collect()]


def test_long_numbers_keep_their_digits(spark):
    decimal = "12345678901234567890.1234567890123456789012"
    text = (
        '{"op_type":"I","after":{"A":%s,"B":-%s,"C":%s000,"D":%s.000,"E":"x: %s, \\"%s","F":{"b":[%s,1],"a":"%s"},"G":1.50,'
        '"H":"%s","I":1e3}}' % (LONG, decimal, decimal, LONG, LONG, LONG, LONG, LONG, LONG)
    )
    broken = '{"op_type":"I","after":{"A":0%s}}' % LONG
    found, none = images(spark, [text, broken])
    assert none is None
    assert found == {
        "A": LONG, "B": "-" + decimal, "C": decimal, "D": LONG, "E": f'x: {LONG}, "{LONG}',
        "F": '{"a":"%s","b":[%s,1]}' % (LONG, LONG), "G": "1.5", "H": LONG, "I": "1000",
    }
