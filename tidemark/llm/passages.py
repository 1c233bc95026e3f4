"""Brings together passages that documents may share, wherever the documents lie.

A window is a fixed number of consecutive units (bytes or words).  Its anchor is
the smallest hash among the short runs of units inside it, so equal windows have
equal anchors.  Neighbouring windows mostly share an anchor and travel together
as one snippet.  Anchors that occur only once are dropped before any text moves;
the snippets of the others meet by anchor in one task, which then compares the
texts exactly.  An anchor with very many snippets is split into parts, so no
task has to hold it whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import in_portions, numbered

#: Snippets of one anchor that one task compares; more are split into parts.
PART_SNIPPETS = 8_000
#: Bytes of snippets compared at once, unless one part of an anchor has more.
BLOCK_BYTES = 1_000_000
#: Stands for a null id, so that every join keeps its rows.
NO_ID = -(1 << 63)

#: What names a row: ids may be null or repeated.
ROW = ["doc_id", "row_no"]

FOUND = "doc_id bigint, row_no bigint, start int, stop int, string binary"
RUNS = "anchor bigint, doc_id bigint, row_no bigint, first int, starts int, from_byte int, n_bytes int"


def anchored_runs(codes: np.ndarray, ends: np.ndarray, window: int, width: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same anchor: (start, number of starts, anchor, row).

    ``codes`` holds the units of all rows one after another, ``ends`` each
    row's end; ``width`` (a power of two) units are hashed together.
    """
    if len(codes) < window:
        return (np.empty(0, np.int64),) * 4
    hashed, factor, size = codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), 0xBF58476D1CE4E5B9, 1
    while size < width:
        hashed = hashed[:-size] * np.uint64(factor) + hashed[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    hashed ^= hashed >> np.uint64(29)
    span, size = window - width + 1, 1
    least = hashed
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[: size - span], least[span - size :])
    begins = np.append(0, ends[:-1])
    last = np.maximum(ends - window + 1, begins)
    change = np.zeros(len(codes) + 1, bool)
    # A run also ends where its anchor begins: if it went on, the anchor would come again,
    # and the two rows show that the row may repeat itself.
    change[1 : len(least)] = (least[1:] != least[:-1]) | (hashed[: len(least) - 1] == least[:-1])
    change[begins] = change[last] = True
    starts = np.flatnonzero(change[: len(least)])
    stops = np.append(starts[1:], len(least))
    row = np.searchsorted(ends, starts, side="right")
    valid = starts < last[np.minimum(row, len(last) - 1)]
    starts, stops, row = starts[valid], stops[valid], row[valid]
    return starts, stops - starts, least[starts].view(np.int64), row


def snippets(docs: DataFrame, find_runs: Callable[[dict[str, list]], dict[str, np.ndarray]]) -> DataFrame:
    """Snippets whose anchor occurs more than once, grouped by ``anchor`` and ``part`` and sorted by them.

    ``docs`` has non-null ``doc_id``, ``row_no`` and ``text``.  ``split`` tells whether the
    anchor lies in several parts, whose results are still to be merged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in in_portions(batch.to_pydict(), "text", 300_000) if batch.num_rows else ():
                yield pa.RecordBatch.from_pydict(find_runs(portion))

    runs = docs.mapInArrow(run, RUNS)
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    return with_texts(runs.join(repeated, "anchor"), docs)


def with_texts(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Snippets of ``runs``, which also have ``n``, the number of runs of their anchor."""
    parts = F.ceil(F.col("n") / PART_SNIPPETS)
    return (
        runs.join(docs, ROW)
        .select(
            "anchor", F.pmod(F.xxhash64(*ROW), parts).cast("int").alias("part"), (parts > 1).alias("split"),
            *ROW, "first", "starts",
            F.expr("substring(cast(text AS binary), from_byte + 1, n_bytes)").alias("snippet"),
        )
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )


def in_blocks(batches: Iterator[pa.RecordBatch], least: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Regroup sorted snippets into blocks that hold every anchor's part whole, ordered by document and place."""

    def in_order(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.lexsort([table[name].to_numpy() for name in ("first", "row_no", "doc_id")])))

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        if held["snippet"].nbytes < least:
            continue
        anchor, part = held["anchor"].to_numpy(), held["part"].to_numpy()
        edges = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))
        if len(edges):
            yield in_order(held.slice(0, edges[-1] + 1))
            held = held.slice(edges[-1] + 1)
    if held is not None and held.num_rows:
        yield in_order(held)


def owners(block: pa.Table) -> np.ndarray:
    """Numbers the documents of an ordered block, one number per snippet."""
    doc_id, row_no = (block[name].to_numpy() for name in ROW)
    return np.cumsum(np.append(0, (doc_id[1:] != doc_id[:-1]) | (row_no[1:] != row_no[:-1])))[: len(doc_id)]


def without_copies(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The snippets of the first document that has each text, and those of later documents."""
    coded = block["snippet"].combine_chunks()
    coded = (coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded).dictionary_encode()
    which, owner = coded.indices.to_numpy(), owners(block)
    highest = np.maximum.accumulate(which)
    first_docs = owner[np.append(True, highest[1:] > highest[:-1])]
    own = owner == first_docs[which]
    return block.filter(pa.array(own)), block.filter(pa.array(~own))


def merge_parts(found: DataFrame, within_documents: bool, finished: DataFrame | None = None) -> DataFrame:
    """Spans of each document (``doc_id``, ``row_no``, ``spans``) from the findings of all tasks.

    ``found`` holds finished spans (``string`` null) and, for anchors in several
    parts, the windows not yet found elsewhere, with a ``string`` that tells
    them apart.  Equal strings are brought together in sorted lists, where a
    binary search gives each one's first place; the others are spans too, within
    the first one's document only if ``within_documents``.  ``finished`` holds
    further spans (``doc_id``, ``row_no``, ``start``, ``stop``) that have nothing to merge.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_doc = b"", np.zeros(2, np.int64)
        for batch in batches:
            # Nulls sort first.  The mark behind each string keeps numpy from trimming zero bytes.
            done = batch.column("string").null_count
            keys = np.array([s + b"\1" for s in batch.column("string").slice(done).to_pylist()], np.bytes_)
            keep = np.ones(batch.num_rows, bool)
            if len(keys):
                doc = np.column_stack([batch.column(name).to_numpy()[done:] for name in ROW])
                first = np.searchsorted(keys, keys, side="left")
                first_doc, is_first = doc[first], first == np.arange(len(keys))
                continued = keys == last
                first_doc[continued], is_first[continued] = last_doc, False
                keep[done:] = ~is_first if within_documents else (doc != first_doc).any(axis=1)
                last, last_doc = keys[-1], first_doc[-1]
            yield batch.select([*ROW, "start", "stop"]).filter(pa.array(keep))

    meet = F.when(F.col("string").isNull(), F.xxhash64(*ROW, "start")).otherwise(F.xxhash64("string"))
    in_order = found.withColumn("meet", meet).repartition("meet").sortWithinPartitions(
        F.col("string").asc_nulls_first(), *ROW, "start"
    )
    spans = in_order.select(*ROW, "start", "stop", "string").mapInArrow(
        merge, "doc_id bigint, row_no bigint, start int, stop int"
    )
    if finished is not None:
        spans = spans.union(finished)
    return spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def findings(finished: list[tuple], open_: tuple, strings: list[bytes]) -> pa.RecordBatch:
    """A batch of FOUND from (doc_id, row_no, start, stop) arrays of finished spans and of open windows."""
    doc_id, row_no, start, stop = (np.concatenate(part) for part in zip(*finished, open_))
    return pa.RecordBatch.from_arrays([
        pa.array(doc_id.astype(np.int64)), pa.array(row_no.astype(np.int64)),
        pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
        pa.array([None] * (len(doc_id) - len(strings)) + strings, pa.binary()),
    ], [*ROW, "start", "stop", "string"])


def with_spans(docs: DataFrame, find_spans: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` with their ``spans``, null where nothing repeats; ``doc_id`` and ``text`` lose their nulls."""
    docs = numbered(docs.withColumns({
        "doc_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)), "text": F.coalesce("text", F.lit("")),
    }))
    return docs.join(find_spans(docs.select(*ROW, "text")), ROW, "left")


def joined_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column as one array, and each value's end in it."""
    values = column.combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def flagged_runs(flags: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged window starts within a row: (row, first place, last place)."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at, at
    new = np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) != 0))
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
    return row[first], place[first], place[last]
