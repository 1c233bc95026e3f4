"""Generic column-shape operators on small hand-built rows (with NULLs and odd names)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators.columns import drop_change_columns, map_to_columns, struct_to_map, stringify_columns


def test_stringify_keeps_names_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, Decimal("12.50"), True, None), (None, None, None, "x")],
        "ID bigint, AMT decimal(9,2), FLG boolean, `A.B` string",
    )
    out = stringify_columns(df)
    assert out.columns == ["ID", "AMT", "FLG", "A.B"]
    assert all(t == "string" for _, t in out.dtypes)
    assert [tuple(r) for r in out.collect()] == [("1", "12.50", "true", None), (None, None, None, "x")]


def test_struct_to_map_with_change_entries(spark):
    df = spark.createDataFrame([((1, None), "ts1", "U")], "img struct<ID:int,NM:string>, op_ts string, op_type string")
    out = struct_to_map(df, "img", {"op_ts": F.col("op_ts"), "op_type": F.col("op_type")})
    assert out.first().img == {"ID": "1", "NM": None, "op_ts": "ts1", "op_type": "U"}


def test_map_to_columns_discovers_all_rows(spark):
    df = spark.createDataFrame([(1, {"A": "x"}), (2, {"B": None, "C": "z"}), (3, {})], "n int, m map<string,string>")
    out = map_to_columns(df, "m")
    assert out.columns == ["n", "A", "B", "C"]
    assert [tuple(r) for r in out.orderBy("n").collect()] == [(1, "x", None, None), (2, None, None, "z"), (3, None, None, None)]


def test_drop_change_columns(spark):
    df = spark.createDataFrame([("1", "I", "t", "2026-03-02-00", "x")], "ID string, op_type string, op_ts string, batch_hour string, N string")
    assert drop_change_columns(df).columns == ["ID", "N"]
