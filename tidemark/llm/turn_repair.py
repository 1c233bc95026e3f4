"""Finds the cheapest edits that make conversations well formed.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns may be kept, given the role user or
assistant (3), deleted (4), or an empty turn of either role inserted (3).  Blank
turns and repeats of an earlier turn must go; a truncated turn that stays costs 3.

What matters of a turn is one symbol: its role's initial and its fault.  Equal
symbols in a row form a run, and a run of any length is passed with the cached
binary powers of the symbol's cost matrix (smallest sums over the states between
turns).  The edits are then unrolled from the choices behind those powers.

One shuffle brings each conversation together, its symbols before its texts, and
texts are edited as they stream by: a task holds about a byte per turn, and
never a conversation's texts.

A null role or text reads as one blank.  Turns come by number, null first; turns
that share a number by role and by the digest of their text.  A null conv_id is
a conversation like any other.  An empty table has no conversations.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
NEVER = 1 << 50

#: States between turns: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: State -> role initials that may follow, and the state they lead to.
FOLLOWS = {
    START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER},
}
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

#: A symbol is FAULTS * role + fault; any other role initial counts as the last one.
INITIALS = "sua?"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = 4
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

BLANKS = " \t\n\x0b\f\r"
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class Power(NamedTuple):
    """Costs of passing 2^n equal symbols from state to state.

    ``via`` is the state halfway; ``rank`` orders the edits that start in one
    state alphabetically by where they end.
    """

    cost: list[list[int]]
    via: list[list[int]]
    rank: list[list[int]]


def _ranked(keys: list) -> list[int]:
    order = sorted(set(keys))
    return [order.index(key) for key in keys]


@lru_cache(maxsize=None)
def single_step(symbol: int) -> list[list[tuple[int, str]]]:
    """Cheapest edits that take one turn from state to state, inserted turns before it included."""
    initial, fault = INITIALS[symbol // FAULTS], symbol % FAULTS
    best = [[(NEVER, "")] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, ""
        for _ in range(3):
            options = [(DELETE_COST, DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                options += [
                    (extra + (0 if role == initial else REROLE_COST), KEEP if role == initial else REROLE, after)
                    for role, after in FOLLOWS[state].items() if role == initial or role != "s"
                ]
            for cost, edit, after in options:
                found = (cost + INSERT_COST * len(inserted), inserted + edit)
                best[start][after] = min(best[start][after], found)
            state, inserted = (ASSISTANT if state == USER else USER), inserted + INSERT
    return best


@lru_cache(maxsize=None)
def power(symbol: int, n: int) -> Power:
    """The cost matrix of 2^n turns with the same symbol."""
    if n == 0:
        step = single_step(symbol)
        return Power([[c for c, _ in row] for row in step], [], [_ranked([e for _, e in row]) for row in step])
    cost, _, rank = half = power(symbol, n - 1)
    via = [[min(STATES, key=lambda m: (cost[p][m] + cost[m][q], rank[p][m])) for q in STATES] for p in STATES]
    return Power(
        [[min(NEVER, cost[p][via[p][q]] + cost[via[p][q]][q]) for q in STATES] for p in STATES], via,
        [_ranked([(half.rank[p][via[p][q]], half.rank[via[p][q]][q]) for q in STATES]) for p in STATES],
    )


def _unroll(symbol: int, n: int, start: int, end: int) -> str:
    return _short(symbol, n, start, end) if n <= 12 else _halves(symbol, n, start, end)


def _halves(symbol: int, n: int, start: int, end: int) -> str:
    middle = power(symbol, n).via[start][end]
    return _unroll(symbol, n - 1, start, middle) + _unroll(symbol, n - 1, middle, end)


@lru_cache(maxsize=None)
def _short(symbol: int, n: int, start: int, end: int) -> str:
    return _halves(symbol, n, start, end) if n else single_step(symbol)[start][end][1]


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in the alphabet."""
    pieces = []
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        pieces += [(symbol, n) for n in range(length.bit_length()) if length >> n & 1]
    to_end = array("q", (INSERT_COST * len(ENDINGS[state]) for state in STATES))
    for symbol, n in reversed(pieces):
        after = to_end[-4:]
        for row in power(symbol, n).cost:
            to_end.append(min(NEVER, min(map(int.__add__, row, after))))
    total, state, edits = to_end[-4], START, []
    for symbol, n in pieces:
        del to_end[-4:]
        cost, _, rank = power(symbol, n)
        after = to_end[-4:]
        end = min(STATES, key=lambda q: (cost[state][q] + after[q], rank[state][q]))
        edits.append(_unroll(symbol, n, state, end))
        state = end
    return total, "".join(edits) + ENDINGS[state]


class Findings:
    """What is wrong with one conversation, gathered turn by turn."""

    def __init__(self):
        self.symbols = bytearray()
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, symbol: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.symbols:
            pair = INITIALS[self.symbols[-1] // FAULTS], INITIALS[symbol // FAULTS]
            self.illegal += pair not in LEGAL_PAIRS
        self.symbols.append(symbol)

    def counts(self) -> tuple[int, ...]:
        """Missing turn numbers; blank, duplicate and truncated turns; neighbours whose roles don't follow."""
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        faults = [sum(self.symbols.count(FAULTS * role + fault) for role in range(4)) for fault in range(1, FAULTS)]
        return gaps, *faults, self.illegal


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that remain."""
    last = None
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[0]
        yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Findings, Iterator[tuple[str, str]]]]:
    """Each conversation's findings, and its turns as a stream that must be used up first."""
    rows = (
        row for batch in batches
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "symbol", "role", "text")))
    )
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        found = Findings()
        for _, turn, symbol, role, text in own:
            if symbol is None:
                break
            found.add(turn, symbol)
        first = (role, text)
        yield conv_id, found, (turn for part in ([first], (row[3:] for row in own)) for turn in part)


def _brought_together(turns: DataFrame) -> DataFrame:
    """Every conversation's symbols in order, then its texts in the same order."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
    )
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    facts = rows.select("conv_id", "turn", "role", "digest", last.alias("last"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    facts = facts.withColumn("again", F.row_number().over(earlier) > 1)
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    initial, others = F.substring("role", 1, 1), F.lit(len(INITIALS) - 1)
    role = F.coalesce(*(F.when(initial == letter, F.lit(i)) for i, letter in enumerate(INITIALS[:-1])), others)
    symbols = facts.select(
        "conv_id", "turn", "role", "digest", "again", (role * FAULTS + fault).cast("int").alias("symbol"),
        F.lit(None).cast("string").alias("text"),
    )
    texts = rows.withColumns({"again": F.lit(False), "symbol": F.lit(None).cast("int")})
    return (
        symbols.unionByName(texts).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("symbol").isNull(), "turn", "role", "digest", "again")
        .select("conv_id", "turn", "symbol", "role", "text")
    )


def _map_conversations(turns: DataFrame, per_conversation, schema: str) -> DataFrame:
    """Apply a function from (conv_id, findings, turns) to an iterator of result tuples."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in _conversations(batches):
            for row in per_conversation(*conversation):
                rows.append(row)
                size += 100 + sum(len(value) for value in row if isinstance(value, str))
                if size > 4_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return _brought_together(turns).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The well-formed conversations: conv_id, turn (from 0), role, text, and the edit behind each turn (K, R or I)."""

    def repaired(conv_id, found, own):
        _, edits = cheapest_edits(found.symbols)
        for turn, (edit, role, text) in enumerate(edited(edits, own)):
            yield conv_id, turn, role, text, edit

    return _map_conversations(turns, repaired, "conv_id bigint, turn bigint, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults, the cheapest edits with their cost, and the repaired turns' sha256.

    The digest is over ``role:text`` of the repaired turns, joined by line feeds.
    """

    def report(conv_id, found, own):
        cost, edits = cheapest_edits(found.symbols)
        joined, between = sha256(), b""
        for _, role, text in edited(edits, own):
            joined.update(between + f"{role}:{text}".encode("utf-8", "replace"))
            between = b"\n"
        yield conv_id, *found.counts(), cost, edits, joined.hexdigest()

    return _map_conversations(turns, report, REPORT)
