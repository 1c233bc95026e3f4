"""Removes repeated byte strings with suffix arrays.

Snippets that may share a string meet in shards (see ``passages``); of equal
snippets, told by anchor and digest, only the first one's text moves.  Each shard
sorts its suffixes by Larsson-Sadakane refinement, takes neighbours' common
prefixes with Kasai's rule, and so finds every string of ``LENGTH`` bytes that
also starts earlier.  Where one anchor fills several shards, each shard hands on
the strings it saw first; those lists are merged in key order and a binary
search finds each string's first place.

Null texts are empty; texts shorter than LENGTH lose nothing; of equal strings
the one in the smallest doc_id stays, and within a document the earliest.  Null
ids come first; rows that share an id are documents of their own, in a fixed order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import load_documents, map_texts, release_memory
from tidemark.llm.passages import (
    FOUND, NO_ID, ROW, anchored_runs, findings, flagged_runs, in_blocks, joined_bytes, merge_parts, with_spans, with_texts,
)

#: Bytes a repeated string must have.
LENGTH = 100
ANCHOR_BYTES = 32


def suffix_array(codes: np.ndarray, covered: int, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes in sorted order, ties by place.

    ``codes`` are non-negative integers of at most 40 bits, each standing for
    the first ``covered`` units from its place on.  Only groups of suffixes
    that are still equal are refined, each time by the rank of the suffix that
    begins where the compared part ends (Larsson and Sadakane).
    """
    n = len(codes)
    bits = int(n + 1).bit_length()
    packed = bits <= 21

    def by(*keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places sorted by the keys, and whether each differs from the one before."""
        if packed:
            joined = places.astype(np.uint64)
            for shift, key in zip((bits, 2 * bits), reversed(keys)):
                joined |= key.astype(np.uint64) << np.uint64(shift)
            joined.sort()
            places = (joined & np.uint64((1 << bits) - 1)).astype(np.int64)
            joined >>= np.uint64(bits)
            return places, np.append(True, joined[1:] != joined[:-1])
        order = np.lexsort((places, *reversed(keys)))
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        new[:1] = True
        return places[order], new

    order, new = by(codes, places=np.arange(n))
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    slots = np.arange(n)
    while True:
        group = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = group + 1
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots) or (depth and covered >= depth):
            return order
        members = order[slots]
        order[slots], new = by(rank[members], rank[np.minimum(members + covered, n)], places=members)
        covered = min(2 * covered, n)


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray, enough: int) -> np.ndarray:
    """Per place, how many bytes it shares with the suffix before it in sorted order.

    By Kasai's rule a place shares at least one byte less than the place before
    it.  The stretches that start at ``begins`` are followed side by side, eight
    bytes at a time; counts beyond ``enough`` are lower bounds.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    eight = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8 + 8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view("<u8").ravel()
    shared = np.zeros(n, np.int64)
    lengths = np.diff(np.append(begins, n))
    lanes = np.argsort(-lengths, kind="stable")
    place, lengths = begins[lanes], lengths[lanes]
    length = np.zeros(len(place), np.int64)
    step = 0
    while len(place):
        other = before[place]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        growing = np.flatnonzero((other >= 0) & (length < enough))
        while len(growing):
            have = length[growing]
            a, b = place[growing] + have, other[growing] + have
            differ = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
            more = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) >> 3
            have += np.minimum(more, n - np.maximum(a, b))
            length[growing] = have
            growing = growing[(more == 8) & (have < 2 * enough) & (np.maximum(a, b) + 8 < n)]
        shared[place] = length
        step += 1
        going = np.searchsorted(-lengths, -step, side="left")
        place, length, lengths = place[:going] + 1, length[:going], lengths[:going]
    return shared


def repeated_starts(text: np.ndarray, begins: np.ndarray, eligible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each eligible place's string starts earlier too, and whether it is a first."""
    # Four bytes to a code, each one higher, so that the end of the text (zero) sorts first.
    padded = np.append(text.astype(np.int64) + 1, np.zeros(3, np.int64))
    codes = np.zeros(len(text), np.int64)
    for k in range(4):
        codes = codes * 257 + padded[k : len(text) + k]
    order = suffix_array(codes, 4)
    group = np.cumsum(common_prefixes(text, order, begins, LENGTH)[order] < LENGTH)
    chosen = eligible[order]
    places, group = order[chosen], group[chosen]
    first = np.zeros(len(text), bool)
    if len(places):
        edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        first[np.minimum.reduceat(places, edges)] = True
    return eligible & ~first, first


def _byte_runs(portion: dict[str, list]) -> dict[str, np.ndarray | list]:
    raw = [t.encode("utf-8", "replace") for t in portion["text"]]
    ends, joined = np.cumsum([len(r) for r in raw]), b"".join(raw)
    start, count, anchor, row = anchored_runs(np.frombuffer(joined, np.uint8), ends, LENGTH, ANCHOR_BYTES)
    stop = start + count + LENGTH - 1
    digests = [xxhash.xxh3_64_digest(joined[i:j]) for i, j in zip(start.tolist(), stop.tolist())]
    return {
        "anchor": anchor, "digest": np.frombuffer(b"".join(digests), np.int64),
        **{name: np.array(portion[name], np.int64)[row] for name in ROW},
        "first": (start - np.append(0, ends)[row]).astype(np.int32), "starts": count.astype(np.int32),
    }


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each shard; of split anchors also the strings seen first, with their bytes."""
    for block in in_blocks(batches):
        text, ends = joined_bytes(block["snippet"])
        begins = np.append(0, ends[:-1])
        row = np.repeat(np.arange(len(ends)), ends - begins)
        inside = np.arange(len(text)) - begins[row]
        repeated, first = repeated_starts(text, begins, inside < block["starts"].to_numpy()[row])
        doc_id, row_no, place = *(block[name].to_numpy() for name in ROW), block["first"].to_numpy()[row] + inside
        at, start, stop = flagged_runs(repeated, row, place)
        open_ = np.flatnonzero(first & block["split"].to_numpy()[row])
        raw = text.tobytes()
        yield findings(
            [(doc_id[at], row_no[at], start, stop + LENGTH)],
            (doc_id[row[open_]], row_no[row[open_]], place[open_], place[open_] + LENGTH),
            [raw[i : i + LENGTH] for i in open_.tolist()],
        )
    release_memory()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, row_no and ``spans``: the (start, stop) byte ranges covered by strings that also start earlier.

    ``docs`` has non-null ``doc_id``, ``row_no`` and ``text``.
    """
    schema = "anchor bigint, digest bigint, doc_id bigint, row_no bigint, first int, starts int"
    runs = map_texts(docs, _byte_runs, schema, most=300_000)
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    equal = Window.partitionBy("anchor", "digest").orderBy(*ROW, "first")
    placed = runs.join(repeated, "anchor").withColumn("place", F.row_number().over(equal))
    # All strings of a later copy start earlier too.  An anchor with one text only has nothing else to compare:
    # a string that a text repeats within itself brings its anchor again, and with it another run.
    copies = placed.where("place > 1").selectExpr(
        *ROW, "first AS start", f"first + starts + {LENGTH - 1} AS stop"
    )
    differing = (
        placed.where("place = 1")
        .withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1")
        .selectExpr("*", "first AS from_byte", f"starts + {LENGTH - 1} AS n_bytes")
    )
    found = with_texts(differing, docs).mapInArrow(_search, FOUND)
    return merge_parts(found, within_documents=True, finished=copies)


def cut_spans(text: bytes, spans) -> tuple[bytes, int]:
    """The text without its spans, and how many separate pieces were cut."""
    kept, at, cuts, end = [], 0, 0, -1
    for start, stop in sorted((s["start"], min(s["stop"], len(text))) for s in spans):
        if start > end:
            kept.append(text[at:start])
            cuts += 1
        at = end = max(end, stop)
    kept.append(text[at:])
    return b"".join(kept), cuts


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans, and the sha256 of the bytes kept."""

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw = text.encode("utf-8", "replace")
            kept, cuts = cut_spans(raw, found) if found is not None else (raw, 0)
            rows.append((len(raw), len(raw) - len(kept), cuts, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(docs.select("doc_id", "text"), repeated_spans).select(
        F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), cut("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, their texts without repeated strings (and without characters cut in half)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None else cut_spans(t.encode("utf-8", "replace"), s)[0].decode("utf-8", "ignore")
            for t, s in zip(texts, spans)
        ], dtype=object)

    names = [name for name in docs.columns if name not in ("doc_id", "text")]
    rest = F.struct(*(F.col(f"`{name}`") for name in names)) if names else F.lit(None).cast("int")
    cleaned = with_spans(docs.select("doc_id", "text", rest.alias("rest")), repeated_spans).select(
        F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), cut("text", "spans").alias("text"), "rest"
    )
    return cleaned.select(*(
        F.col(name) if name in ("doc_id", "text") else F.col("rest").getField(name).alias(name) for name in docs.columns
    ))


def repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated strings takes from every document."""
    return repeat_report(load_documents(spark, base_dir))
