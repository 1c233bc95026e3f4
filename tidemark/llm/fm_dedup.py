"""Removes passages that an earlier document has too, with compressed full-text indexes.

Snippets that may share a passage meet in shards (see ``passages``).  Each shard
keeps an FM-index: the Burrows-Wheeler transform of its words in a wavelet tree
of packed bits.  Its documents are then streamed against the index: backward
search extends a match word by word as long as a smaller doc_id has it too, and
every stretch of at least WINDOW matching words is reported.

Null texts have no words; texts of fewer than WINDOW words lose nothing; a
passage repeated within one document only stays.  Null ids come first; rows that
share an id are documents of their own, in a fixed order.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import load_documents
from tidemark.llm.passages import (
    FOUND, NO_ID, ROW, anchored_runs, findings, flagged_runs, in_blocks, merge_parts, owners, snippets, with_spans,
    without_copies,
)
from tidemark.llm.suffix_dedup import suffix_array

#: Words of a passage that is removed.
WINDOW = 50
ANCHOR_WORDS = 16
#: Longest match followed in one go; longer ones are taken up again.
DEPTH = 128
SHARD_BYTES = 6_000_000

BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class WaveletTree:
    """Counts of a symbol before a place, from one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max()).bit_length())
        self.words, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
            self.words.append(packed)
            self.counts.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32)))
            self.zeros.append(int((~bits).sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(1 << self.levels)
        self.bases = self.descend(every, np.zeros(len(every), np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.counts[level][word] + np.bitwise_count(self.words[level][word] & below)
            one = symbols >> (self.levels - 1 - level) & 1
            places = np.where(one, self.zeros[level] + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.descend(symbols, places) - self.bases[symbols]


class PassageIndex:
    """FM-index of a shard's words (symbol 0 ends each snippet) with the smallest doc_id of any range."""

    def __init__(self, symbols: np.ndarray, owners: np.ndarray):
        order = suffix_array(symbols, 1, DEPTH)
        self.tree = WaveletTree(symbols[order - 1])
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=1 << self.tree.levels)))
        self.size = len(symbols)
        self.least = [owners[order]]
        while 2 << len(self.least) - 1 <= self.size:
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with a symbol followed by the current match."""
        found = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.before[symbols] + found[: len(low)], self.before[symbols] + found[len(low) :]

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest doc_id in each non-empty range."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def matched_windows(symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Flags the places where a WINDOW-word match with a smaller doc_id starts."""
    index = PassageIndex(symbols, np.repeat(doc_id, np.diff(np.append(begins, len(symbols)))))
    depth = np.zeros(len(symbols) + 1, np.int64)
    end, owner, begin = ends.copy(), doc_id, begins
    start, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), index.size)
    while len(end):
        new_low, new_high = index.extend(symbols[start - 1], low, high)
        grows = new_high > new_low
        at = np.flatnonzero(grows)
        grows[at] = index.first_owner(new_low[at], new_high[at]) < owner[at]
        start = start - grows
        low, high = np.where(grows, new_low, low), np.where(grows, new_high, high)
        over = np.flatnonzero(~grows | (start == begin) | (end - start == DEPTH))
        full = over[end[over] - start[over] >= WINDOW]
        np.add.at(depth, start[full], 1)
        np.add.at(depth, end[full] - WINDOW + 1, -1)
        # Windows that start further left end before the place where this match broke off.
        end[over] = np.minimum(end[over] - 1, start[over] + WINDOW - 1)
        start[over], low[over], high[over] = end[over], 0, index.size
        left = end - begin >= WINDOW
        if not left.all():
            end, start, low, high, owner, begin = (x[left] for x in (end, start, low, high, owner, begin))
    return np.cumsum(depth[:-1]) > 0


def _word_runs(portion: dict[str, list]) -> dict[str, np.ndarray]:
    raw = [t.encode("utf-8", "replace") + b"\n" for t in portion["text"]]
    joined = b"".join(raw)
    blank = BLANKS[np.frombuffer(joined, np.uint8)]
    from_byte = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    to_byte = np.flatnonzero(blank & np.append(False, ~blank[:-1]))
    text_ends = np.cumsum([len(r) for r in raw])
    ends = np.searchsorted(from_byte, text_ends)
    codes = np.fromiter(map(zlib.crc32, joined.split()), np.uint32, len(from_byte))
    start, count, anchor, row = anchored_runs(codes, ends, WINDOW, ANCHOR_WORDS)
    begin = from_byte[start]
    return {
        "anchor": anchor, **{name: np.array(portion[name], np.int64)[row] for name in ROW},
        "first": (start - np.append(0, ends)[row]).astype(np.int32),
        "starts": count.astype(np.int32), "from_byte": (begin - np.append(0, text_ends)[row]).astype(np.int32),
        "n_bytes": (to_byte[start + count + WINDOW - 2] - begin).astype(np.int32),
    }


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each shard, in words; of split anchors also the windows not matched yet."""
    for block in in_blocks(batches, SHARD_BYTES):
        block, copies = without_copies(block)
        words = [snippet.split() for snippet in block["snippet"].to_pylist()]
        known: dict[bytes, int] = {}
        symbols = np.array([n for row in words for n in (*(known.setdefault(w, len(known) + 1) for w in row), 0)], np.int64)
        stops = np.cumsum([len(row) + 1 for row in words])
        begins = np.append(0, stops[:-1])
        doc_id, row_no = (block[name].to_numpy() for name in ROW)
        flags = matched_windows(symbols, begins, stops - 1, owners(block))
        row = np.repeat(np.arange(len(words)), stops - begins)
        inside = np.arange(len(symbols)) - begins[row]
        place = block["first"].to_numpy()[row] + inside
        at, start, stop = flagged_runs(flags, row, place)
        open_ = np.flatnonzero(~flags & (inside < block["starts"].to_numpy()[row]) & block["split"].to_numpy()[row])
        copied = copies["first"].to_numpy()
        yield findings(
            [(*(copies[name].to_numpy() for name in ROW), copied, copied + copies["starts"].to_numpy() - 1 + WINDOW),
             (doc_id[at], row_no[at], start, stop + WINDOW)],
            (doc_id[row[open_]], row_no[row[open_]], place[open_], place[open_] + WINDOW),
            [hashlib.sha256(b" ".join(words[r][i : i + WINDOW])).digest() for r, i in zip(row[open_].tolist(), inside[open_].tolist())],
        )


def shared_passages(docs: DataFrame) -> DataFrame:
    """doc_id, row_no and ``spans``: the (start, stop) word ranges that an earlier document has too.

    ``docs`` has non-null ``doc_id``, ``row_no`` and ``text``.
    """
    return merge_parts(snippets(docs, _word_runs).mapInArrow(_search, FOUND), within_documents=False)


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_removed, the sha256 of the words kept, and those words as ``kept_text``."""

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = text.encode("utf-8", "replace").split()
            kept = words
            if found is not None:
                keep = np.ones(len(words), bool)
                for span in found:
                    keep[span["start"] : span["stop"]] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            joined = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])

    return with_spans(docs.select("doc_id", "text"), shared_passages).select(
        F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), cut("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing shared passages takes from every document."""
    return passage_report(load_documents(spark, base_dir)).drop("kept_text")
