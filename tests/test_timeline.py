"""Jobs over time against the pure-Python model."""

from __future__ import annotations

import pytest

from tests import model
from tidemark.operators.timeline import state_intervals
from tidemark.plans import timeline

LOOKUPS = {"store_fmt": ("STORE_FMT_CD", "FMT_DESC"), "sales_area": ("SALES_AREA_ID", "AREA_NM"),
           "site_status": ("SITE_STAT_CD", "STAT_DESC")}


@pytest.fixture(scope="module")
def events(small_dir):
    return model.events(model.records(model.read_rows(small_dir, "landed_lines")))


@pytest.fixture(scope="module")
def sources(small_dir):
    return model.sources(small_dir)


def test_equal_neighbours_merge_and_null_is_a_state(spark):
    rows = [("a", "1", "x"), ("a", "2", "x"), ("a", "3", None), ("a", "4", None), ("a", "5", "x"), ("b", "2", None)]
    got = state_intervals(spark.createDataFrame(rows, "k string, valid_from string, state string"), ["k"])
    assert {tuple(r) for r in got.collect()} == {
        ("a", "1", "3", "x"), ("a", "3", "5", None), ("a", "5", None, "x"), ("b", "2", None, None)
    }


def _site_view(latest):
    """Site key -> name and descriptions, from the newest row of every key."""
    live = {k: r["row"] for k, r in latest.items() if r["op_type"] != "D"}
    out = {}
    for (source, key), row in live.items():
        if source == "site":
            found = [live.get((s, (row.get(code),)), {}).get(text) if row.get(code) is not None else None
                     for s, (code, text) in LOOKUPS.items()]
            out[key] = (row.get("SITE_NM"), *found)
    return out


def test_site_dimension_history(spark, small_dir, events, sources):
    rows = [r for r in model.change_rows(events, sources)
            if r["op_ts"] is not None and r["source_name"] in ("site", *LOOKUPS)]
    latest, shown, want = {}, {}, set()
    by_time = {}
    for r in rows:
        by_time.setdefault(r["op_ts"], []).append(r)
    for at in sorted(by_time):
        for key, r in model.latest(by_time[at]).items():
            latest[key] = r
        view = _site_view(latest)
        for key, (start, values) in list(shown.items()):
            if view.get(key) != values:
                want.add((*key, start, at, *values))
                del shown[key]
        for key, values in view.items():
            shown.setdefault(key, (at, values))
    want |= {(*key, start, None, *values) for key, (start, values) in shown.items()}
    got = [tuple(r) for r in timeline.site_dimension_history(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_lost_change_gaps(spark, small_dir, events, sources):
    def place(e):
        return e["hour_path"], e["file_name"], e["line_no"], e["rec_pos"]

    once = {}
    for e in sorted((e for e in events if e["op_ts"] is not None), key=place):
        once.setdefault((e["source_prefix"], e["record"]), e)
    rows = model.change_rows(list(once.values()), sources)
    per_key = {}
    for r in rows:
        per_key.setdefault((r["source_name"], r["key"]), []).append(r)
    images = {(e["source_prefix"], *place(e)): e["before"] for e in once.values()}
    keys = {s["source_name"]: s["keys"] for s in sources}
    want = set()
    for r in rows:
        before = images[(r["source_prefix"], *place(r))]
        if r["op_type"] == "I" or before is None or any(k not in before for k in keys[r["source_name"]]):
            continue
        key = tuple(before[k] for k in keys[r["source_name"]])
        older = [o for o in per_key.get((r["source_name"], key), []) if model.newest_key(o) < model.newest_key(r)]
        if older:
            last = max(older, key=model.newest_key)
            differing = tuple(sorted(c for c in before if c in last["row"] and before[c] != last["row"][c]))
            if differing or last["op_type"] == "D":
                want.add((r["source_name"], *place(r), key, r["op_ts"], last["op_ts"], last["op_type"] == "D", differing))
    got = [(*r[:5], tuple(r.key), *r[6:9], tuple(r.differing)) for r in timeline.lost_change_gaps(spark, small_dir).collect()]
    assert want and len(got) == len(want) and set(got) == want
