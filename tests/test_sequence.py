"""ordinal_within_group against a brute-force numbering, with one very hot group."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.sequence import ordinal_within_group


def test_hot_group_spans_partitions(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randrange(10**6), i) for i in range(6000)]
    rows += [(f"k{rnd.randrange(300)}", rnd.randrange(10**6), 6000 + i) for i in range(3000)]
    rows += [(None, rnd.randrange(10**6), 9000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    out = ordinal_within_group(
        df, F.coalesce(F.col("g"), F.lit("\u0000null")), [F.col("v").desc(), F.col("id").desc()], "n", num_partitions=16
    )
    got = {r.id: r.n for r in out.collect()}
    by_group = defaultdict(list)
    for g, v, i in rows:
        by_group[g].append((v, i))
    want = {}
    for items in by_group.values():
        for n, (_, i) in enumerate(sorted(items, reverse=True), start=1):
            want[i] = n
    assert got == want
    parts = df.repartitionByRange(16, "g", F.col("v").desc()).where("g = 'hot'").rdd.glom().map(len).collect()
    assert sum(1 for p in parts if p) > 1


def test_few_groups_are_numbered_without_a_second_shuffle(spark):
    df = spark.range(1000).selectExpr("CAST(id % 3 AS STRING) AS g", "id")
    plan = ordinal_within_group(df, F.col("g"), [F.col("id")], "n")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
