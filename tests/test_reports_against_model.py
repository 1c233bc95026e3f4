"""Report jobs against the pure-Python model on the smallest landing tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests import model
from tidemark.plans import approx, changes, history, landing

POS = ("hour_path", "file_name", "line_no", "rec_pos")


@pytest.fixture(scope="module")
def m(small_dir):
    lines = model.read_rows(small_dir, "landed_lines")
    evs = model.events(model.records(lines))
    srcs = model.sources(small_dir)
    by_prefix = {s["source_prefix"]: s for s in srcs}
    valid = [dict(e, source_name=by_prefix[e["source_prefix"]]["source_name"]) for e in evs
             if e["parsed"] and e["op_type"] in ("I", "U", "D") and e["source_prefix"] in by_prefix]
    return {"lines": lines, "evs": evs, "srcs": srcs, "valid": valid, "rows": model.change_rows(evs, srcs),
            "files": model.read_rows(small_dir, "landed_files"),
            "declared": model.read_rows(small_dir, "source_columns")}


def _pos(r):
    return tuple(r[p] for p in POS)


def _key(k):
    return tuple(k) if k is not None else None


def test_images(spark, small_dir, m):
    for fn, op, img in ((changes.insert_image, "I", "after"), (changes.delete_image, "D", "before")):
        want = Counter()
        for e in m["valid"]:
            if e["op_type"] == op:
                for c, v in (e[img] or {}).items():
                    want[(e["source_name"], *_pos(e), e["op_ts"], c, v)] += 1
        got = Counter(tuple(r) for r in fn(spark, small_dir).collect())
        assert got == want
    want = Counter()
    for e in m["valid"]:
        if e["op_type"] == "U":
            for c, v in {**(e["before"] or {}), **(e["after"] or {})}.items():
                want[(e["source_name"], *_pos(e), e["op_ts"], c, v)] += 1
    assert Counter(tuple(r) for r in changes.overlay_update(spark, small_dir).collect()) == want


def test_stringify_and_struct_to_map(spark, small_dir, m):
    want = Counter()
    for e in m["valid"]:
        for img in ("before", "after"):
            for c, v in (e[img] or {}).items():
                want[(e["source_name"], *_pos(e), img, c, v)] += 1
    assert Counter(tuple(r) for r in changes.stringify_columns(spark, small_dir).collect()) == want
    got = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos): (r.before_map, r.after_map)
           for r in changes.struct_to_map(spark, small_dir).collect()}
    for e in m["valid"]:
        if e["op_type"] != "U":
            continue
        b, a = got[(e["source_name"], *_pos(e))]
        env = {"op_ts": e["op_ts"], "op_type": "U"}
        assert b == {**(e["before"] or {}), **env}
        assert a == {**(e["after"] or {}), **env}


def test_map_to_columns_and_drift(spark, small_dir, m):
    declared = {(d["source_name"], d["column_name"]) for d in m["declared"]}
    stats = {}
    for e in m["valid"]:
        for c in set(e["before"] or {}) | set(e["after"] or {}):
            k = (e["source_name"], c)
            n, h, lo, hi = stats.get(k, (0, None, None, None))
            ts = e["op_ts"]
            stats[k] = (n + 1, min(h, e["hour_path"]) if h else e["hour_path"],
                        lo if ts is None else (min(lo, ts) if lo else ts), hi if ts is None else (max(hi, ts) if hi else ts))
    got = {(r.source_name, r.column_name): (r.n_events, r.first_hour, r.declared)
           for r in changes.map_to_columns(spark, small_dir).collect()}
    assert got == {k: (v[0], v[1], k in declared) for k, v in stats.items()}
    drift = {(r.source_name, r.column_name): (r.status, r.first_op_ts, r.last_op_ts)
             for r in changes.schema_drift_report(spark, small_dir).collect()}
    for k in declared | set(stats):
        status = ("declared_and_seen" if k in declared and k in stats else
                  "declared_unseen" if k in declared else "undeclared_seen")
        assert drift[k] == (status, *(stats[k][2:] if k in stats else (None, None)))
    assert len(drift) == len(declared | set(stats))


def test_key_level_reports(spark, small_dir, m):
    rows = m["rows"]
    per_key = defaultdict(list)
    for r in rows:
        per_key[(r["source_name"], r["key"])].append(r)
    got = {(r.source_name, _key(r.key)): (r.first_op_ts, r.had_before)
           for r in history.update_without_insert(spark, small_dir).collect()}
    want = {}
    for k, rs in per_key.items():
        first = min(rs, key=model.newest_key)
        if first["op_type"] == "U":
            want[k] = (first["op_ts"], first["has_before"])
    assert got == want
    hist = Counter()
    nrows = Counter()
    for k, rs in per_key.items():
        b = int(math.floor(math.log2(len(rs))))
        hist[(k[0], b)] += 1
        nrows[(k[0], b)] += len(rs)
    got_h = {(r.source_name, r.bucket): (r.n_keys, r.n_rows) for r in history.versions_per_key_histogram(spark, small_dir).collect()}
    assert got_h == {k: (hist[k], nrows[k]) for k in hist}
    top = defaultdict(list)
    for k, rs in per_key.items():
        top[k[0]].append((-len(rs), "|".join("" if x is None else x for x in k[1]).encode(), k[1], len(rs)))
    want_top = {}
    for s, items in top.items():
        for i, it in enumerate(sorted(items)[:10], start=1):
            want_top[(s, i)] = (it[2], it[3])
    got_top = {(r.source_name, r.rank): (_key(r.key), r.n_versions) for r in history.hot_keys_top_k(spark, small_dir).collect()}
    assert got_top == want_top


def test_null_keys_ties_and_rates(spark, small_dir, m):
    rows = m["rows"]
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        if any(x is None for x in r["key"]):
            want[(r["source_name"], r["op_type"])][0] += 1
            if all(x is None for x in r["key"]):
                want[(r["source_name"], r["op_type"])][1] += 1
    got = {(r.source_name, r.op_type): [r.n, r.n_all_null] for r in changes.null_key_events(spark, small_dir).collect()}
    assert got == dict(want)
    groups = defaultdict(list)
    for r in rows:
        if r["op_ts"] is not None:
            groups[(r["source_name"], r["key"], r["op_ts"])].append(r)
    want_t = {}
    for k, rs in groups.items():
        if len(rs) > 1:
            distinct = {(r["op_type"], tuple(sorted((c, v) for c, v in r["row"].items() if v is not None))) for r in rs}
            w = max(rs, key=model.newest_key)
            want_t[k] = (len(rs), len(distinct), *_pos(w))
    got_t = {(r.source_name, _key(r.key), r.op_ts): (r.n_rows, r.n_distinct, r.win_hour_path, r.win_file_name,
                                                      r.win_line_no, r.win_rec_pos)
             for r in history.tie_events(spark, small_dir).collect()}
    assert got_t == want_t
    rate = defaultdict(lambda: [0, 0, 0, set()])
    for r in rows:
        if r["op_ts"] is None:
            continue
        g = rate[(r["source_name"], r["op_ts"][:13])]
        g["IUD".index(r["op_type"])] += 1
        g[3].add(r["key"])
    got_r = {(r.source_name, r.op_hour): [r.n_insert, r.n_update, r.n_delete, r.n_keys]
             for r in changes.change_rate_by_hour(spark, small_dir).collect()}
    assert got_r == {k: [v[0], v[1], v[2], len(v[3])] for k, v in rate.items()}


def test_key_changes(spark, small_dir, m):
    keys = {s["source_name"]: s["keys"] for s in m["srcs"]}
    want = {}
    for e in m["valid"]:
        if e["op_type"] != "U" or e["before"] is None or e["after"] is None:
            continue
        ks = keys[e["source_name"]]
        if all(k in e["before"] for k in ks) and all(k in e["after"] for k in ks):
            old = tuple(e["before"][k] for k in ks)
            new = tuple(e["after"][k] for k in ks)
            if old != new:
                want[(e["source_name"], *_pos(e))] = (e["op_ts"], old, new)
    got = {(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos): (r.op_ts, _key(r.old_key), _key(r.new_key))
           for r in changes.key_change_updates(spark, small_dir).collect()}
    assert got == want
    edges = {}
    for (s, *pos), (ts, old, new) in want.items():
        if None in old or None in new:
            continue
        order = (ts is not None, ts or "", *pos)
        if (s, old) not in edges or order > edges[(s, old)][0]:
            edges[(s, old)] = (order, new)
    targets = {(s, new) for (s, *_), (_, old, new) in want.items() if None not in old and None not in new}
    want_c = {}
    for (s, start) in edges:
        if (s, start) in targets:
            continue
        seen, cur, hops = {start}, start, 0
        while (s, cur) in edges:
            nxt = edges[(s, cur)][1]
            hops += 1
            cur = nxt
            if nxt in seen:
                break
            seen.add(nxt)
        want_c[(s, start)] = (cur, hops)
    got_c = {(r.source_name, _key(r.start_key)): (_key(r.final_key), r.n_hops)
             for r in history.key_change_chains(spark, small_dir).collect()}
    assert got_c == want_c


def test_column_change_counts(spark, small_dir, m):
    want = defaultdict(lambda: [0, 0])
    for e in m["valid"]:
        if e["op_type"] != "U" or e["before"] is None or e["after"] is None:
            continue
        for c, v in e["after"].items():
            want[(e["source_name"], c)][0] += 1
            if v != e["before"].get(c):
                want[(e["source_name"], c)][1] += 1
    got = {(r.source_name, r.column_name): [r.n_present, r.n_changed]
           for r in changes.column_change_counts(spark, small_dir).collect()}
    assert got == dict(want)


def _ts(text):
    if text is None:
        return None
    try:
        return datetime.fromisoformat(text.replace("T", " "))
    except (TypeError, ValueError):
        return None


def test_lags(spark, small_dir, m):
    lags = defaultdict(list)
    late = Counter()
    for e in m["valid"]:
        a, b = _ts(e["op_ts"]), _ts(e["current_ts"])
        if a and b:
            lags[e["source_name"]].append((b - a) // __import__("datetime").timedelta(microseconds=1))
        if a:
            h = datetime.strptime(e["hour_path"], "%Y-%m-%d/%H")
            late[(e["source_name"], int((h - a.replace(minute=0, second=0, microsecond=0)).total_seconds() // 3600))] += 1
    got = {r.source_name: (r.n, r.min_lag_us, r.max_lag_us, r.mean_lag_s)
           for r in changes.capture_lag_by_source(spark, small_dir).collect()}
    for s, v in lags.items():
        assert got[s][:3] == (len(v), min(v), max(v))
        assert abs(got[s][3] - sum(v) / len(v) / 1e6) < 1e-6
    assert set(got) == set(lags)
    got_l = {(r.source_name, r.lateness_h): r.n for r in changes.late_event_report(spark, small_dir).collect()}
    assert got_l == dict(late)


def test_landing_reports(spark, small_dir, m):
    files = m["files"]
    want = defaultdict(list)
    for f in files:
        hour_end = datetime.strptime(f["hour_path"], "%Y-%m-%d/%H").timestamp() + 3600
        want[f["source_prefix"]].append(f["landed_at"].timestamp() - hour_end)
    got = {r.source_prefix: r for r in landing.file_arrival_lag(spark, small_dir).collect()}
    for p, v in want.items():
        assert (got[p].n_files, got[p].min_lag_s, got[p].max_lag_s) == (len(v), math.floor(min(v)), math.floor(max(v)))
        assert abs(got[p].mean_lag_s - sum(v) / len(v)) < 1e-6
    late = defaultdict(list)
    for f in files:
        start = datetime.strptime(f["hour_path"], "%Y-%m-%d/%H").timestamp()
        if f["landed_at"].timestamp() > start + 75 * 60:
            late[(f["source_prefix"], f["hour_path"])].append(f["landed_at"])
    got_l = {(r.source_prefix, r.hour_path): (r.n_late_files, r.first_late_at)
             for r in landing.hours_touched_by_late_files(spark, small_dir).collect()}
    assert got_l == {k: (len(v), min(v)) for k, v in late.items()}
    by_file = defaultdict(list)
    for ln in m["lines"]:
        by_file[(ln["source_prefix"], ln["hour_path"], ln["file_name"])].append((ln["line_no"], ln["line"]))
    groups = defaultdict(list)
    for f in files:
        content = tuple(sorted(by_file.get((f["source_prefix"], f["hour_path"], f["file_name"]), [])))
        if content:
            groups[(f["source_prefix"], content)].append(f)
    want_d = {}
    for (p, content), fs in groups.items():
        orig = min(fs, key=lambda f: (f["landed_at"], f["file_path"]))
        for f in fs:
            if f is not orig:
                want_d[f["file_path"]] = (orig["file_path"], len(content))
    got_d = {r.file_path: (r.original_path, r.n_lines) for r in landing.duplicate_files(spark, small_dir).collect()}
    assert got_d == want_d


def test_skip_empty_and_reconcile(spark, small_dir, m):
    got = {(r.source_name, r.hour_path): (r.status, r.n_files, r.n_lines)
           for r in landing.skip_empty_hour(spark, small_dir).collect()}
    assert len(got) == 14 * 168
    nfiles, nlines, nrec = Counter(), Counter(), Counter()
    for f in m["files"]:
        nfiles[(f["source_prefix"], f["hour_path"])] += 1
    for ln in m["lines"]:
        nlines[(ln["source_prefix"], ln["hour_path"])] += 1
        nrec[(ln["source_prefix"], ln["hour_path"])] += len(model.split_records(ln["line"]))
    for s in m["srcs"]:
        for (p, h), n in nfiles.items():
            if p != s["source_prefix"]:
                continue
            status = "empty" if nrec[(p, h)] == 0 else "present"
            assert got[(s["source_name"], h)] == (status, n, nlines[(p, h)])
    rec = {r.source_name: r for r in landing.reconcile_log_to_landing(spark, small_dir).collect()}
    live = Counter(s for (s, _), r in model.latest(m["rows"]).items() if r["op_type"] != "D")
    for s in m["srcs"]:
        r = rec[s["source_name"]]
        evs = [e for e in m["evs"] if e["source_prefix"] == s["source_prefix"]]
        valid = [e for e in evs if e["parsed"] and e["op_type"] in ("I", "U", "D")]
        assert (r.n_records, r.n_valid, r.n_rejects, r.n_log_rows, r.n_live) == (
            len(evs), len(valid), len(evs) - len(valid), len(valid), live[s["source_name"]])
        assert r.n_files == sum(1 for f in m["files"] if f["source_prefix"] == s["source_prefix"])


def test_validate_declared_types(spark, small_dir, m):
    got = {(r.source_name, r.column_name): (r.declared_type, r.n_values, r.n_invalid)
           for r in changes.validate_declared_types(spark, small_dir).collect()}
    assert len(got) == len({(d["source_name"], d["column_name"]) for d in m["declared"]})
    site_lat = got[("site", "LAT")]
    assert site_lat[0] == "decimal(9,6)" and site_lat[1] > 0


def test_approximations(spark, small_dir, m):
    rows = m["rows"]
    exact = defaultdict(set)
    for r in rows:
        exact[(r["source_name"], r["hour_path"])].add(r["key"])
    got = {(r.source_name, r.hour_path): r.n_keys_approx
           for r in approx.approx_distinct_keys_by_hour(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        n = len(v)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)
    counts = Counter((r["source_name"], r["key"]) for r in rows)
    totals = Counter(r["source_name"] for r in rows)
    heavy = {(r.source_name, _key(r.key)): r.est_count for r in approx.approx_heavy_keys(spark, small_dir).collect()}
    for k, c in counts.items():
        share = c / totals[k[0]]
        if share >= 0.01:
            assert k in heavy
        if share < 0.005:
            assert k not in heavy
    for k, est in heavy.items():
        assert abs(est - counts[k]) <= 0.005 * totals[k[0]]
    sample = changes.sample_events(spark, small_dir).collect()
    assert len({(r.source_name, r.hour_path, r.file_name, r.line_no, r.rec_pos) for r in sample}) == len(sample)
    per_source = Counter(r.source_name for r in sample)
    for s, n_all in Counter(e["source_name"] for e in m["valid"]).items():
        assert abs(per_source[s] - 0.01 * n_all) <= 4 * math.sqrt(0.0099 * n_all) + 1


def test_hourly_volume_outliers(spark, small_dir, m):
    from datetime import timedelta

    start = datetime(2026, 3, 2)
    hours = [(start + timedelta(hours=i)).strftime("%Y-%m-%d/%H") for i in range(168)]
    per = Counter((r["source_name"], r["hour_path"]) for r in m["rows"])
    want = {}
    for s in {r["source_name"] for r in m["rows"]}:
        ns = [per[(s, h)] for h in hours]
        mean = sum(ns) / len(ns)
        std = math.sqrt(sum((x - mean) ** 2 for x in ns) / len(ns))
        for h, n in zip(hours, ns):
            if n > mean + 3 * std:
                want[(s, h)] = (n, round((n - mean) / std, 9))
    got = {(r.source_name, r.hour_path): (r.n, round(r.z, 9))
           for r in history.hourly_volume_outliers(spark, small_dir).collect()}
    assert got == want


def test_folder_inventory(spark, small_dir, m):
    folder = ("source_prefix", "hour_path")
    files = Counter(tuple(f[c] for c in folder) for f in m["files"])
    lines = Counter(tuple(r[c] for c in folder) for r in m["lines"])
    filled = Counter(tuple(r[c] for c in folder) for r in m["lines"] if r["line"].strip())
    got = {(r.source_prefix, r.hour_path): (r.n_files, r.n_lines or 0, r.n_nonblank or 0)
           for r in landing.folder_inventory(spark, small_dir).collect()}
    assert got == {f: (files[f], lines[f], filled[f]) for f in files | lines}


def test_empty_hours_are_warned_about(spark, small_dir, caplog):
    with caplog.at_level("WARNING", logger="tidemark.plans.landing"):
        rows = landing.skip_empty_hour(spark, small_dir).collect()
    assert len(caplog.records) == sum(r.status != "present" for r in rows) > 0


def test_table_field_by_folder(spark, small_dir, m):
    names = {s["source_prefix"]: s["source_name"] for s in m["srcs"]}
    want = {}
    for e in m["evs"]:
        if e["parsed"] and e["source_prefix"] in names:
            key = (names[e["source_prefix"]], e["table_name"])
            n, first = want.get(key, (0, e["hour_path"]))
            want[key] = (n + 1, min(first, e["hour_path"]))
    got = {(r.source_name, r.table_name): (r.n, r.first_hour)
           for r in changes.table_field_by_folder(spark, small_dir).collect()}
    assert got == want


def test_lateness_quantiles(spark, small_dir, m):
    landed = {(f["source_prefix"], f["hour_path"], f["file_name"]): f["landed_at"] for f in m["files"]}
    delays = {}
    for r in m["rows"]:
        arrived = landed.get((r["source_prefix"], r["hour_path"], r["file_name"]))
        try:
            changed = datetime.fromisoformat(r["op_ts"])
        except (TypeError, ValueError):
            continue
        if arrived is not None:
            delays.setdefault(r["source_name"], []).append((arrived.replace(tzinfo=None) - changed).total_seconds())
    got = {r.source_name: r for r in approx.approx_lateness_quantiles(spark, small_dir).collect()}
    assert got.keys() == delays.keys()
    for source, values in delays.items():
        values.sort()
        for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert got[source][name] == pytest.approx(values[math.ceil(share * len(values)) - 1], abs=1e-6)
