"""Merkle manifest of a dataset: every row's digest, and what a changed row does to the root.

Rows are leaves of one binary hash tree per group (for instance per language),
in key order; the groups' roots are the leaves of a last tree.  Each tree is cut
into aligned blocks of 2^LEVELS nodes, so a task builds one block at a time and
the blocks' roots form the next, much smaller, layer.  On the way back every
block learns the nodes beside its path to the root.

Trees are persistent: a changed row makes a new version that copies only the
nodes above it and shares all others.  Within the block the copies are real
nodes; above it the version goes on along the path that the block was handed.

A parent is the sha256 of its children's digests, written as hexadecimal text;
the last node of an odd level has a parent of its own.  Null groups come first,
then groups by their UTF-8 bytes; null keys come first, equal keys are ordered by
digest.  An empty table has no rows in its manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.documents import stored
from tidemark.operators.sequence import ordinal_within_group

#: Levels of a tree that one block holds.
LEVELS = 10

#: The digests left and right of a node, level by level up to the root.
PATH = "array<struct<left: string, right: string>>"
PROOFS = (
    "key bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _parent(*children: Node) -> Node:
    return Node(digest(*(child.digest for child in children)), children)


def build(leaves: list[str], least_levels: int = 0) -> tuple[Node, int]:
    """The root over ``leaves`` and its height, which is at least ``least_levels``."""
    nodes, height = [Node(leaf) for leaf in leaves], 0
    while len(nodes) > 1 or height < least_levels:
        nodes = [_parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        height += 1
    return nodes[0], height


def with_leaf(root: Node, height: int, place: int, leaf: str) -> Node:
    """A version of the tree in which one leaf differs; all nodes beside its path are shared with ``root``."""
    if not height:
        return Node(leaf)
    side = place >> (height - 1) & 1
    changed = with_leaf(root.children[side], height - 1, place, leaf)
    return _parent(*root.children[:side], changed, *root.children[side + 1 :])


def climb(node: str, path: list[dict[str, str]]) -> str:
    """The root that ``node`` leads to, given the digests beside its path."""
    for level in path:
        node = digest(level["left"], node, level["right"])
    return node


def leaf_paths(root: Node, height: int) -> Iterator[list[dict[str, str]]]:
    """For every leaf in order, the digests beside its path up to ``root``."""
    if not height:
        yield []
        return
    for side, child in enumerate(root.children):
        beside = {
            "left": "".join(c.digest for c in root.children[:side]),
            "right": "".join(c.digest for c in root.children[side + 1 :]),
        }
        for path in leaf_paths(child, height - 1):
            path.append(beside)
            yield path


def row_digest(columns: list[Column]) -> Column:
    """sha256 over a row: each value as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _map_rows(frame: DataFrame, per_row, schema: str) -> DataFrame:
    """Apply a function from a row (as a dict) to an iterator of tuples; rows are taken one by one."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                columns = zip(*per_row(row))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return frame.mapInArrow(run, schema)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Aligned blocks of nodes (``tree``, ``place``, ``digest`` and more).

    ``least_levels`` is the height of every block of a tree that has more than one.
    """
    inner = [name for name in nodes.columns if name not in ("tree", "place")]
    blocks = stored(
        nodes.groupBy("tree", F.shiftright("place", levels).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", *inner))).alias("nodes")), "manifest-blocks",
    )
    height = F.when(F.count("*") > 1, levels).otherwise(0)
    return blocks.join(blocks.groupBy("tree").agg(height.alias("least_levels")), "tree")


def _built(row: dict) -> tuple[Node, int]:
    return build([node["digest"] for node in row["nodes"]], row["least_levels"])


def _block_roots(blocks: DataFrame) -> DataFrame:
    def root(row):
        yield row["tree"], row["block"], _built(row)[0].digest

    return _map_rows(blocks, root, "tree string, place bigint, digest string")


def paths_to_top(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(tree, place, path, top) for the nodes (tree, place, digest) of one layer, through as many layers as it takes."""
    blocks = _blocks(nodes, levels)

    def paths(row):
        root, height = _built(row)
        for node, path in zip(row["nodes"], leaf_paths(root, height)):
            yield row["tree"], node["place"], path + row["path"], row["top"] or root.digest

    if blocks.where("least_levels > 0").isEmpty():
        above = blocks.withColumns({"path": F.expr(f"cast(array() AS {PATH})"), "top": F.lit(None).cast("string")})
    else:
        onward = paths_to_top(_block_roots(blocks), levels).withColumnRenamed("place", "block")
        above = blocks.join(onward, ["tree", "block"])
    return _map_rows(above, paths, f"tree string, place bigint, path {PATH}, top string")


def _versions(row: dict) -> Iterator[tuple]:
    """The manifest rows of one block of leaves, and the roots of the versions that its changed rows make."""
    tree, height = _built(row)
    unchanged = climb(tree.digest, row["path"])
    beyond = "".join(level["left"] + level["right"] for level in row["path"])
    for place, (leaf, path) in enumerate(zip(row["nodes"], leaf_paths(tree, height))):
        folded = unchanged
        if leaf["found"] is not None:
            folded = climb(with_leaf(tree, height, place, leaf["found"]).digest, row["path"])
        proof = digest(*(level["left"] + level["right"] for level in path), beyond)
        yield leaf["key"], leaf["digest"], row["subroot"], row["root"], proof, folded, folded == row["root"]


def manifest(
    rows: DataFrame, key: str, group: str, fields: list[str], found: dict[str, str] | None = None, levels: int = LEVELS
) -> DataFrame:
    """Per row: ``key`` and its leaf, its group's root, the root, and the check of the row as found today.

    ``fields`` are hashed in their order.  ``found`` maps a field to the column
    that holds its value today, for fields that may have changed since the
    manifest's values were recorded.  ``proof_sha256`` is over the digests beside
    the row's path; ``folded_root`` is what that path gives with the row found today.
    """
    recorded = row_digest([F.col(field) for field in fields])
    same = F.lit(True)
    for field, column in (found or {}).items():
        same = same & F.col(field).eqNullSafe(F.col(column))
    today = row_digest([F.col((found or {}).get(field, field)) for field in fields])
    leaves = rows.select(
        # A mark before each name lets the null group sort first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        recorded.alias("digest"), F.col(key).cast("bigint").alias("key"), F.when(~same, today).alias("found"),
    )
    placed = ordinal_within_group(leaves, F.col("tree"), ["key", "digest", "found"], "place")
    blocks = _blocks(placed.withColumn("place", F.col("place") - 1), levels)

    in_group = stored(paths_to_top(_block_roots(blocks), levels), "manifest-paths")
    groups = ordinal_within_group(
        in_group.select("tree", F.col("top").alias("digest")).distinct(), F.lit("all"), ["tree"], "place"
    ).withColumn("place", F.col("place") - 1)
    to_root = paths_to_top(groups.select(F.lit("all").alias("tree"), "place", "digest"), levels).select(
        "place", F.col("path").alias("onward"), F.col("top").alias("root")
    )
    above = in_group.join(groups.join(to_root, "place").select("tree", "onward", "root"), "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "onward").alias("path"), F.col("top").alias("subroot"), "root"
    )
    return _map_rows(blocks.join(above, ["tree", "block"]), _versions, PROOFS).withColumnRenamed("key", key)
