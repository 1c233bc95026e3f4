"""A small, independent pure-Python model of the change-data-capture rules.

It works row by row on Python lists (no Spark), with a brace-matching
record splitter and Python's JSON parser, so the Spark jobs are checked
against a second implementation that shares none of their code.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq


def read_rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def split_records(line: str) -> list[str]:
    """Brace matching that respects JSON strings; a cut-off tail is a record too."""
    out, i, n = [], 0, len(line)
    while i < n:
        while i < n and line[i] in " \t\r\n":
            i += 1
        if i >= n:
            break
        start, depth, in_str, esc, j = i, 0, False, False, i
        while j < n:
            c = line[j]
            if in_str:
                if esc:
                    esc = False
                elif c == "\\":
                    esc = True
                elif c == '"':
                    in_str = False
            elif c == '"':
                in_str = True
            elif c == "{":
                depth += 1
            elif c == "}":
                depth -= 1
                if depth == 0:
                    break
            j += 1
        out.append(line[start : j + 1])
        i = j + 1
    return out


def _number_text(d: Decimal) -> str:
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    if s in ("-0", ""):
        s = "0"
    return s


def _plain(v):
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, Decimal):
        t = _number_text(v)
        return int(t) if "." not in t else float(t)
    return v


def value_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        return _number_text(v)
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse(record: str):
    try:
        obj = json.loads(record, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def image(obj: dict, name: str):
    v = obj.get(name)
    if not isinstance(v, dict):
        return None
    return {k: value_text(x) for k, x in v.items()}


def records(lines: list[dict]) -> list[dict]:
    out = []
    for ln in lines:
        for pos, rec in enumerate(split_records(ln["line"]), start=1):
            out.append({**{k: ln[k] for k in ("source_prefix", "hour_path", "file_name", "line_no")},
                        "rec_pos": pos, "record": rec})
    return out


def events(recs: list[dict]) -> list[dict]:
    out = []
    for r in recs:
        obj = parse(r["record"])
        e = dict(r, parsed=obj is not None)
        if obj is None:
            e.update(table_name=None, op_type=None, op_ts=None, current_ts=None, before=None, after=None)
        else:
            e.update(
                table_name=value_text(obj.get("table")) if not isinstance(obj.get("table"), (dict, list)) else value_text(obj.get("table")),
                op_type=value_text(obj.get("op_type")),
                op_ts=value_text(obj.get("op_ts")),
                current_ts=value_text(obj.get("current_ts")),
                before=image(obj, "before"),
                after=image(obj, "after"),
            )
        out.append(e)
    return out


def sources(base_dir: str) -> list[dict]:
    out = []
    for s in read_rows(base_dir, "cdc_sources"):
        out.append({**s, "keys": [k.strip() for k in s["key_columns"].split(",") if k.strip()]})
    return out


def change_rows(evs: list[dict], srcs: list[dict], overlay: str = "record") -> list[dict]:
    by_prefix = {s["source_prefix"]: s for s in srcs}
    valid = [e for e in evs if e["parsed"] and e["op_type"] in ("I", "U", "D") and e["source_prefix"] in by_prefix]
    folder_cols: dict = defaultdict(set)
    for e in valid:
        folder_cols[(e["source_prefix"], e["hour_path"])].update((e["after"] or {}).keys())
    out = []
    for e in valid:
        s = by_prefix[e["source_prefix"]]
        b, a = e["before"] or {}, e["after"] or {}
        if e["op_type"] == "I":
            row = dict(a)
        elif e["op_type"] == "D":
            row = dict(b)
        elif overlay == "record":
            row = {**b, **a}
        else:
            row = dict(b)
            for c in folder_cols[(e["source_prefix"], e["hour_path"])]:
                row[c] = a.get(c)
        out.append({
            "source_name": s["source_name"],
            **{k: e[k] for k in ("source_prefix", "hour_path", "file_name", "line_no", "rec_pos", "op_type", "op_ts")},
            "row": row,
            "key": tuple(row.get(k) for k in s["keys"]),
            "has_before": e["before"] is not None,
        })
    return out


def newest_key(r: dict):
    return (r["op_ts"] is not None, r["op_ts"] or "", r["hour_path"], r["file_name"], r["line_no"], r["rec_pos"])


def latest(rows: list[dict]) -> dict:
    best: dict = {}
    for r in rows:
        k = (r["source_name"], r["key"])
        if k not in best or newest_key(r) > newest_key(best[k]):
            best[k] = r
    return best


def columns(rows: list[dict]) -> dict[str, set]:
    cols: dict = defaultdict(set)
    for r in rows:
        cols[r["source_name"]].update(r["row"].keys())
    return cols


def snapshot_cells(rows: list[dict]) -> set:
    cols = columns(rows)
    out = set()
    for (src, key), r in latest(rows).items():
        if r["op_type"] == "D":
            continue
        for c in cols[src]:
            out.add((src, key, c, r["row"].get(c)))
    return out
