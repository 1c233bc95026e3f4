"""Physical plan checks: JVM-only hot path, one parse per record, pruning and pushdown."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import change_rows
from tidemark.operators.snapshot import latest_and_names, latest_per_key
from tidemark.plans import approx, changes, common, history, landing
from tidemark.plans.common import load_changes, load_events, spread
from tidemark.sources.config import load_specs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_path_has_no_python_and_parses_once(spark, small_dir):
    specs = load_specs(spark, small_dir)
    rows = change_rows(load_events(spark, small_dir), specs)
    plan = _plan(latest_per_key(rows).where("op_type <> 'D'"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("parseJson") == 1
    assert plan.count("Exchange hashpartitioning(source_name") == 1


def test_parts_to_parse_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(common, "PART_BYTES", 10_000)
    # 250 kB of text, all of it in the first of many splits.
    lines = spark.range(0, 4000, 1, 16).where("id < 250").selectExpr(
        "'feed' AS source_prefix", "'2024-01-01/00' AS hour_path", "'a.json' AS file_name", "CAST(id AS INT) AS line_no",
        "repeat('x', 1000) AS line",
    )
    sizes = [r["count"] for r in spread(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 250 and max(sizes) < 30


def test_source_filter_reaches_the_scan(spark, small_dir):
    rows = load_changes(spark, small_dir, sources=["site"]).rows
    plan = _plan(rows)
    assert "PushedFilters: [IsNotNull(source_prefix), In(source_prefix" in plan or (
        "PushedFilters: [IsNotNull(source_prefix), EqualTo(source_prefix" in plan
    )


def test_file_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(landing.file_arrival_lag(spark, small_dir))
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "n_bytes" not in read and "file_name" not in read and "landed_at" in read


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(history.hot_keys_top_k(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [
    
     landing.reconcile_log_to_landing,
    history.orphan_deletes, history.out_of_order_losers, approx.approx_heavy_keys, changes.union_changes,
    history.resurrected_keys, history.key_change_chains,
])
def test_reports_parse_their_input_once(spark, small_dir, job, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def counted(self, *args, **kwargs):
        kept.append(self)
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", counted)
    # One kept frame parses the input, and everything else reads what was kept.
    assert _plan(job(spark, small_dir)).count("parseJson") == 0
    assert sum("parseJson" in _plan(frame) for frame in kept) == 1


def test_finding_column_names_copies_no_rows(spark, small_dir, monkeypatch):
    kept = []
    monkeypatch.setattr("tidemark.operators.snapshot.cut_lineage", lambda frame: kept.append(frame) or frame)
    latest_and_names(load_changes(spark, small_dir).rows)
    doubled = next(x for x in _plan(kept[0]).splitlines() if "Generate" in x and "map_keys(row" in x)
    # What stands in these brackets goes into both copies of a change row.
    assert re.findall(r"(\w+)#", re.search(r"\), \[([^]]*)\], ", doubled)[1]) == ["source_name"]


def test_version_numbers_need_no_python(spark, small_dir):
    for job in (history.rank_versions, history.sort_history):
        assert not any(node in _plan(job(spark, small_dir)) for node in PYTHON_NODES)
