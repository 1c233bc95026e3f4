"""Finds licence notices, file headers and licence texts in documents, with DataFrame functions only.

A document is cut into windows of four consecutive shingles, which overlap in
their words.  A short notice inside the document fills at least a quarter of
some window, so with 24 MinHash bands of one row a window meets the notice's
template with probability 1 - (3/4)^24 = 99.9 % or more.  Of a long text every
band's smallest shingle lies in a window of the text's own shingles, which meets
the template whenever the document has that shingle.  Matches are verified by
exact containment of the template's shingles.  A template of fewer words than a
shingle is a single shingle of its own length.

Licences share much of their wording.  A template whose shingles found in the
document all belong to another licence's match too is dropped if that match has
more of them, or as many and a higher containment.

Null and short texts hold no notice; a document with several licences gets a
row for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import load_documents, stored
from tidemark.llm.shingles import MEMBERS, WIDTH, shingle_rows, shingle_sets, shingle_windows

#: Licence -> the wording of its short notice.
NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

BANDS = 24
LEAST_SHARE = 0.8


def _signature(members: list, band):
    """Smallest of the members' hashes under the band's hash function; missing members do not count."""
    return F.least(*(F.when(F.col(m).isNotNull(), F.xxhash64(m, band)) for m in members))


def known_templates() -> list[tuple[str, str]]:
    """(licence, text) of the short notices, and of the headers and texts in the folder ``licenses``."""
    files = sorted((resources.files("tidemark.llm") / "licenses").iterdir(), key=lambda file: file.name)
    texts = [(re.sub(r"(\.header)?\.txt$", "", f.name), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    return [*NOTICES.items(), *texts]


def _phrases(docs: DataFrame, phrases: list[tuple[str, list[str]]]) -> DataFrame:
    """(doc_id, license, containment) of the phrases, given as lists of words, that stand in a document."""
    sign = r"[\p{L}\p{N}]"
    found = (
        F.when(F.col("text").rlike(f"(?iu)(?<!{sign}){rf'[^\p{{L}}\p{{N}}]+'.join(words)}(?!{sign})"), F.lit(name))
        for name, words in phrases
    )
    hits = F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *found))).alias("license")
    return docs.select("doc_id", hits).withColumn("containment", F.lit(1.0))


def _best_matches(pairs: DataFrame, docs: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """(doc_id, license, containment) of the candidate pairs that hold, without those another licence explains."""
    held = shingle_rows(docs.join(pairs.select("doc_id").distinct(), "doc_id"))
    wanted = templates.select("template", "license", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    matches = (
        held.join(wanted, "shingle")
        .groupBy("doc_id", "template", "license", "n").agg(F.collect_set("shingle").alias("found"))
        .where(F.size("found") >= least * F.col("n"))
        .join(pairs, ["doc_id", "template"], "left_semi")
        .withColumn("containment", F.size("found") / F.col("n"))
    )
    explained = (
        "o.license != m.license AND size(array_except(m.found, o.found)) = 0"
        " AND (size(o.found) > size(m.found) OR o.containment > m.containment)"
    )
    return (
        matches.groupBy("doc_id").agg(F.collect_list(F.struct("license", "containment", "found")).alias("matches"))
        .select("doc_id", F.expr(f"inline(filter(matches, m -> NOT exists(matches, o -> {explained})))"))
        .select("doc_id", "license", "containment")
    )


def scan_notices(
    docs: DataFrame, known: Iterable[tuple[str, str]] | None = None, least: float = LEAST_SHARE
) -> DataFrame:
    """(doc_id, license, containment) for every licence of which a document holds ``least`` of a template or more."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    rows = [(name, text, re.findall(r"[^\W_]+", text.lower())) for name, text in known or known_templates()]
    phrases = [(name, words) for name, _, words in rows if 0 < len(words) < WIDTH]
    texts = spark.createDataFrame(
        [(i, name, text) for i, (name, text, words) in enumerate(rows) if len(words) >= WIDTH],
        "template int, license string, text string",
    )
    templates = stored(shingle_sets(texts, "template").join(texts.drop("text"), "template"), "license-templates")
    bands = F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band")
    minima = (
        templates.select("template", bands, "shingles")
        .select("template", "band", F.explode("shingles").alias("shingle"))
        .groupBy("template", "band")
        .agg(F.min(F.struct(F.xxhash64("shingle", "band").alias("signature"), "shingle")).alias("least"))
        .select("template", "band", "least.*")
    )
    # Equal minima come from the same shingle, so only windows that hold a
    # template's minimal shingle can meet it in a band.  There are at most
    # notices x bands of them.
    anchors = [row.shingle for row in minima.select("shingle").distinct().collect()]
    near = reduce(or_, (F.col(member).isin(anchors) for member in MEMBERS))
    pairs = (
        shingle_windows(docs).where(near)
        .select("doc_id", *MEMBERS, bands)
        .select("doc_id", "band", _signature(MEMBERS, F.col("band")).alias("signature"))
        .join(minima, ["band", "signature"])
        .select("doc_id", "template")
        .distinct()
    )
    matches = _best_matches(stored(pairs, "notice-candidates"), docs, templates, least)
    return matches.unionByName(_phrases(docs, phrases)).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment")
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_notices(load_documents(spark, base_dir))
