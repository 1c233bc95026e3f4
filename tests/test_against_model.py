"""Spark jobs against the pure-Python model on the smallest landing tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import model
from tidemark.plans import changes, history

POS = ("hour_path", "file_name", "line_no", "rec_pos")


@pytest.fixture(scope="module")
def m(small_dir):
    lines = model.read_rows(small_dir, "landed_lines")
    recs = model.records(lines)
    evs = model.events(recs)
    srcs = model.sources(small_dir)
    rows = model.change_rows(evs, srcs)
    return {"lines": lines, "recs": recs, "evs": evs, "srcs": srcs, "rows": rows}


def _key(k):
    return tuple(k) if k is not None else None


def test_records_rebuild_lines(m):
    """Records appear in order in their line, separated only by white space."""
    by_line = defaultdict(list)
    for r in m["recs"]:
        by_line[(r["source_prefix"], r["hour_path"], r["file_name"], r["line_no"])].append(r["record"])
    for ln in m["lines"]:
        line = ln["line"]
        at = 0
        for rec in by_line.get((ln["source_prefix"], ln["hour_path"], ln["file_name"], ln["line_no"]), []):
            found = line.index(rec, at)
            assert line[at:found].strip() == ""
            at = found + len(rec)
        assert line[at:].strip() == ""


def test_union_changes_is_the_log(spark, small_dir, m):
    got = Counter(
        (r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos, r.op_type, r.op_ts, r.column_name, r.value)
        for r in changes.union_changes(spark, small_dir).collect()
    )
    cols = model.columns(m["rows"])
    want = Counter()
    for r in m["rows"]:
        for c in cols[r["source_name"]]:
            want[(r["source_name"], *[r[p] for p in POS], r["op_type"], r["op_ts"], c, r["row"].get(c))] += 1
    assert got == want


def test_rank_versions(spark, small_dir, m):
    per_key = defaultdict(list)
    for r in m["rows"]:
        per_key[(r["source_name"], r["key"])].append(r)
    want = {}
    for k, rs in per_key.items():
        for i, r in enumerate(sorted(rs, key=model.newest_key, reverse=True), start=1):
            want[(r["source_name"], *[r[p] for p in POS])] = i
    got = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos): r.version_rank
           for r in history.rank_versions(spark, small_dir).collect()}
    assert got == want


def test_sort_history(spark, small_dir, m):
    per_source = defaultdict(list)
    for r in m["rows"]:
        per_source[r["source_name"]].append(r)
    want = {}
    for s, rs in per_source.items():
        def kt(r):
            return "|".join("" if x is None else x for x in r["key"])
        ordered = sorted(rs, key=model.newest_key, reverse=True)
        ordered = sorted(ordered, key=lambda r: kt(r).encode("utf-8"))
        for i, r in enumerate(ordered, start=1):
            want[(s, *[r[p] for p in POS])] = i
    got = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos): r.hist_pos
           for r in history.sort_history(spark, small_dir).collect()}
    assert got == want


def test_scd2_history(spark, small_dir, m):
    site = [r for r in m["rows"] if r["source_name"] == "site" and r["op_ts"] is not None]
    per_key = defaultdict(list)
    for r in site:
        per_key[r["key"]].append(r)
    want = {}
    for k, rs in per_key.items():
        rs = sorted(rs, key=model.newest_key)
        for i, r in enumerate(rs, start=1):
            if r["op_type"] == "D":
                continue
            nxt = rs[i]["op_ts"] if i < len(rs) else None
            want[(k[0], k[1], i)] = (r["op_ts"], nxt, nxt is None)
    got = {(r.SITE_TYP_CD, r.SITE_NBR, r.version): (r.valid_from, r.valid_to, r.is_current)
           for r in history.scd2_history(spark, small_dir).collect()}
    assert got == want


def test_resurrected_and_orphans(spark, small_dir, m):
    per_key = defaultdict(list)
    for r in m["rows"]:
        per_key[(r["source_name"], r["key"])].append(r)
    want_res, want_orph = {}, set()
    for k, rs in per_key.items():
        rs = sorted(rs, key=model.newest_key)
        ops = [r["op_type"] for r in rs]
        seen_d = False
        revived = False
        for o in ops:
            if o == "D":
                seen_d = True
            elif seen_d:
                revived = True
        if revived:
            n_rev = sum(1 for a, b in zip(ops, ops[1:]) if a == "D" and b != "D")
            want_res[k] = (ops.count("D"), n_rev, ops[-1] != "D")
        had_iu = False
        for r in rs:
            if r["op_type"] == "D" and not had_iu:
                want_orph.add((r["source_name"], *[r[p] for p in POS]))
            if r["op_type"] != "D":
                had_iu = True
    got = {(r.source_name, _key(r.key)): (r.n_deletes, r.n_revivals, r.live)
           for r in history.resurrected_keys(spark, small_dir).collect()}
    assert got == want_res
    got_o = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos)
             for r in history.orphan_deletes(spark, small_dir).collect()}
    assert got_o == want_orph


def test_out_of_order_losers(spark, small_dir, m):
    per_key = defaultdict(list)
    for r in m["rows"]:
        per_key[(r["source_name"], r["key"])].append(r)
    want = set()
    for k, rs in per_key.items():
        for r in rs:
            if any(model.newest_key(s) > model.newest_key(r) and s["hour_path"] < r["hour_path"] for s in rs):
                want.add((r["source_name"], *[r[p] for p in POS]))
    got = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos)
           for r in history.out_of_order_losers(spark, small_dir).collect()}
    assert got == want
