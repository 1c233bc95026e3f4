"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule is evaluated once; the ledger
keeps the measurements and one bit per failed rule.  A policy is a named,
versioned set of rules, applied later with a bitwise AND, so a new policy or an
ablation study never reads the texts again.

Null and empty texts have no words and fail ``too_short``; repeated rows get
equal ledger rows; an empty table gives an empty ledger.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import WORD
from tidemark.llm.toxicity import WordWeights, learn
from tidemark.session import read_table

SYMBOLS = re.compile(r"[#*$%&|<>]")

#: Insults that mark abusive text.
INSULTS = (
    "clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)

#: Words in a repeated window.
REPEAT_WINDOW = 5

#: Rule name -> condition (over the ledger's measurements) under which a document fails.
#: A rule's bit is its position here; append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "insults": "n_insults >= 2 AND 200 * n_insults >= n_words",
    "toxic": "toxicity > 0",
}

#: Policy name and version -> the rules it applies.
POLICIES = {
    "base/1": ("too_short", "repeated_windows"),
    "strict/1": tuple(RULES)[:7],
    "strict/2": tuple(RULES)[:8],
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_insults",
    "toxicity",
)

#: Weights that find nothing toxic.
NOT_LEARNED = WordWeights()


def repeated_words(words: list[str]) -> int:
    """Words that lie in a 5-word window found at least twice in the text."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(REPEAT_WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + REPEAT_WINDOW, -1)
    return int((np.cumsum(depth) > 0).sum())


def measure(text: str | None, insults: frozenset[bytes], toxic: WordWeights = NOT_LEARNED) -> tuple[int, ...]:
    """The MEASURES of one text; ``toxicity`` is in thousandths of log-odds."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    lowered = text.encode("utf-8", "replace").lower()
    found = 0
    if any(word in lowered for word in insults):
        found = sum(word.strip(b".,;:!?\"'()") in insults for word in lowered.split())
    return (
        len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), sum(map(str.isupper, words)), found,
        round(1000 * toxic.log_odds(text)),
    )


def measures(text: str, insults: tuple[str, ...] = INSULTS, toxic: WordWeights = NOT_LEARNED):
    """Column: a struct of the MEASURES of a text column."""
    listed = frozenset(word.encode() for word in insults)

    @F.pandas_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text, listed, toxic) for text in texts], columns=list(MEASURES))

    return measured(F.col(text))


def failure_bits(measured: str):
    """Column: one bit per rule that the measurements in the struct column ``measured`` break."""
    bits = F.lit(0).cast("bigint")
    for bit, condition in enumerate(RULES.values()):
        named = re.sub(r"\b[a-z]\w+\b", lambda m: f"`{measured}`.{m[0]}", condition)
        bits = bits.bitwiseOR(F.when(F.expr(named), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def rule_ledger(
    docs: DataFrame, insults: tuple[str, ...] = INSULTS, toxic: WordWeights = NOT_LEARNED
) -> DataFrame:
    """doc_id, the MEASURES, and ``failures``: the bits of the RULES the document fails."""
    measured = docs.select("doc_id", measures("text", insults, toxic).alias("measured"))
    return measured.select("doc_id", "measured.*", failure_bits("measured").alias("failures"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str):
    """Column: the ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents only it rejects.

    Works on counts per failure mask, of which there are at most 2^rules.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).count()
    rules = F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit"))
        for bit, name in enumerate(RULES) if name in POLICIES[policy]
    ))
    return (
        masks.select("mask", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and the strict policy's verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    ledger = rule_ledger(docs, toxic=learn(docs, read_table(spark, base_dir, "labels")))
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes("base/1")).alias("base_failed"), passes("strict/2").alias("kept"), "failures"
    )


def keep_good(docs: DataFrame, policy: str = "strict/2", toxic: WordWeights = NOT_LEARNED) -> DataFrame:
    """The rows whose own text passes the policy, with all their columns."""
    names = docs.columns
    measured = "_".join(["measured", *names])
    judged = docs.withColumn(measured, measures("text", toxic=toxic))
    return judged.where(failure_bits(measured).bitwiseAND(F.lit(policy_mask(policy))) == 0).select(
        *(F.col(f"`{name}`") for name in names)
    )
