"""Approximate nearest neighbours by largest inner product, with one search graph per shard.

Every distinct vector is a node.  A node's links come from a greedy search for
the node itself; pruning then drops a candidate if a nearer link already leads
towards it, by a relaxed comparison that keeps a few long links.  A query is
answered by a beam search in each shard, and the shards' answers are merged by
exact inner products in double precision.

Vectors are scaled by the largest length found, and one more component fills each
up to length one.  The nearest such point is then the one with the largest inner
product, whatever the vectors' lengths.

Both the number of shards and their size grow with the square root of the
number of vectors.  Copies of a vector are one node with its smallest ids, as
many as an answer can hold, so no answer is lost and copies don't crowd a graph.

Vectors that are null, zero, or hold null or non-finite components take no part;
all others must be equally long.  Rows without an id rank last among equals and
ask nothing.  Rows that repeat both id and vector count once.  Without any
vectors there are no answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import stored
from tidemark.session import read_table

#: Links of a node, and nodes that a search keeps in view.
DEGREE = 32
BEAM = 64
#: A candidate goes if a link is this many times nearer to it than the node is.
RELAXED = 1.2
#: Nodes linked, or queries answered, side by side.
SIDE_BY_SIDE = 512
#: Shards are this many times as large as they are many.
SHARD_SHAPE = 1024
#: Queries that one task answers; more go to further tasks with a copy of the shard.
TASK_QUERIES = 1_000_000
#: Stands for a null id.
LAST_ID = (1 << 63) - 1

USABLE = (
    "size(embedding) > 0 AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
NODES = "shard int, place int, embedding array<float>, ids array<bigint>, links array<int>"
ANSWERS = "query_no bigint, query_id bigint, vec_id bigint, score double"


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int = BEAM) -> np.ndarray:
    """Places of the nodes nearest to each query, as (queries, width).

    The search starts from the first ``width`` nodes and follows the links of the
    nearest node not yet visited, until all nodes in view are visited.
    """
    width = min(width, len(points))
    seen = np.tile(np.arange(width), (len(queries), 1))
    near = queries @ points[:width].T
    visited = np.zeros(near.shape, bool)
    live = np.arange(len(queries))
    while True:
        unvisited = np.where(visited[live], -np.inf, near[live])
        pick = unvisited.argmax(axis=1)
        going = unvisited[np.arange(len(live)), pick] > -np.inf
        live, pick = live[going], pick[going]
        if not len(live):
            return seen
        visited[live, pick] = True
        met = links[seen[live, pick]]
        known = (met[:, :, None] == seen[live][:, None, :]).any(axis=2) | (met < 0)
        to_met = np.where(known, -np.inf, np.einsum("qld,qd->ql", points[met], queries[live]))
        both = np.hstack([near[live], to_met])
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        near[live] = np.take_along_axis(both, best, 1)
        seen[live] = np.take_along_axis(np.hstack([seen[live], met]), best, 1)
        visited[live] = np.take_along_axis(np.hstack([visited[live], np.zeros(met.shape, bool)]), best, 1)


def prune(points: np.ndarray, own: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Diverse links for the nodes ``own``, chosen among ``options`` (-1 where there is none)."""
    near = np.where(options < 0, -np.inf, np.einsum("qld,qd->ql", points[options], points[own]))
    order = np.argsort(-near, axis=1)
    options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
    held = points[options]
    # Squared distances between points of length one are 2 - 2 * inner product.
    covered = RELAXED**2 * (1 - held @ held.transpose(0, 2, 1)) <= (1 - near)[:, None, :]
    left = near > -np.inf
    links, n = np.full((len(own), DEGREE), -1), np.zeros(len(own), np.int64)
    for at in range(options.shape[1]):
        taken = np.flatnonzero(left[:, at] & (n < DEGREE))
        links[taken, n[taken]] = options[taken, at]
        n[taken] += 1
        left[taken] &= ~covered[taken, at]
    return links


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the nodes that ``new`` ones chose back to them, pruning where there are too many."""
    source, target = np.repeat(new, DEGREE), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    while len(target):
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, which = np.unique(target, return_index=True, return_inverse=True)
        nth = np.arange(len(target)) - first[which]
        now = nth < DEGREE
        options = np.full((len(nodes), DEGREE), -1)
        options[which[now], nth[now]] = source[now]
        for at in range(0, len(nodes), SIDE_BY_SIDE):
            part = slice(at, at + SIDE_BY_SIDE)
            links[nodes[part]] = prune(points, nodes[part], np.hstack([links[nodes[part]], options[part]]))
        source, target = source[~now], target[~now]


def build_links(points: np.ndarray) -> np.ndarray:
    """The search graph over ``points`` (of length one, in random order): each node's links, -1 behind the last."""
    links = np.full((len(points), DEGREE), -1)
    built = min(BEAM, len(points))
    first = np.arange(built)
    others = np.tile(first, (built, 1))
    links[first] = prune(points, first, np.where(others == first[:, None], -1, others))
    while built < len(points):
        new = np.arange(built, min(built + min(max(built // 4, 1), SIDE_BY_SIDE), len(points)))
        links[new] = prune(points, new, beam_search(points[: new[0]], links, points[new]))
        _link_back(points, links, new)
        built = new[-1] + 1
    return links


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled to at most length one, with one more component that makes up the rest."""
    scaled = (vectors / longest).astype(np.float32)
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))
    return np.column_stack([scaled, rest])


def _usable(vectors: DataFrame) -> DataFrame:
    known = vectors.select(F.coalesce(F.col("vec_id").cast("bigint"), F.lit(LAST_ID)).alias("vec_id"), "embedding")
    return known.where(USABLE).withColumn("embedding", F.col("embedding").cast("array<float>"))


class NeighbourIndex:
    """A stored table of graph nodes, and what a search has to know about it."""

    def __init__(self, nodes: DataFrame, shards: int, longest: float, most: int):
        self.nodes, self.shards, self.longest, self.most = nodes, shards, longest, most


def build_index(vectors: DataFrame, most: int = 20) -> NeighbourIndex:
    """Index all ``vectors`` (vec_id, embedding) for answers of up to ``most`` neighbours."""
    # One id more than an answer holds, as a query's own id is left out.
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stored(
        _usable(vectors).withColumn("place", place).where(F.col("place") <= most + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors",
    )
    length = F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))")
    n, longest = distinct.agg(F.count("*"), F.max(length)).first()
    shards = max(1, round((n / SHARD_SHAPE) ** 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            links = build_links(on_sphere(_matrix(table["embedding"]), longest)).astype(np.int32)
            linked = pa.FixedSizeListArray.from_arrays(pa.array(links.ravel()), DEGREE).cast(pa.list_(pa.int32()))
            places = pa.array(np.arange(len(links), dtype=np.int32))
            whole = pa.Table.from_arrays(
                [table["shard"], places, table["embedding"], table["ids"], linked],
                ["shard", "place", "embedding", "ids", "links"],
            )
            yield from whole.to_batches(max_chunksize=10_000)

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    in_shards = dealt.repartitionById(shards, "shard").sortWithinPartitions(F.xxhash64("embedding", F.lit(1)))
    return NeighbourIndex(stored(in_shards.mapInArrow(run, NODES), "graph-nodes"), shards, longest or 1.0, most)


def _answers(index: pa.Table, longest: float, most: int):
    """A function from a batch of queries to their nearest rows in one shard."""
    vectors = _matrix(index["embedding"])
    points, links = on_sphere(vectors, longest), _matrix(index["links"])
    ids = index["ids"].combine_chunks()
    n_ids, all_ids = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    first_id = np.cumsum(n_ids) - n_ids

    def answer(asked: pa.RecordBatch) -> pa.RecordBatch:
        query = _matrix(asked.column("embedding")).astype(np.float64)
        aimed = query / np.sqrt(np.einsum("qd,qd->q", query, query))[:, None]
        seen = beam_search(points, links, np.column_stack([aimed, np.zeros(len(query))]).astype(np.float32))
        score = np.einsum("qld,qd->ql", vectors[seen].astype(np.float64), query)
        # Every node has an id, so the best nodes are enough.
        best = np.lexsort((all_ids[first_id[seen]], -score), axis=1)[:, : most + 1]
        node, score = np.take_along_axis(seen, best, 1).ravel(), np.take_along_axis(score, best, 1).ravel()
        times = n_ids[node]
        row = np.repeat(np.repeat(np.arange(len(query)), best.shape[1]), times)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        vec_id, score = all_ids[np.repeat(first_id[node], times) + nth], np.repeat(score, times)
        query_id = asked.column("query_id").to_numpy()
        order = np.lexsort((vec_id, -score, row))
        order = order[vec_id[order] != query_id[row[order]]]
        ordered = row[order]
        order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]
        return pa.RecordBatch.from_pydict({
            "query_no": asked.column("query_no").to_numpy()[row[order]], "query_id": query_id[row[order]],
            "vec_id": vec_id[order], "score": score[order],
        })

    return answer


def search(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the nearest rows found for every query (vec_id, embedding).

    A query's own id is no answer to it.
    """
    longest, most, shards = index.longest, index.most, index.shards
    asked = stored(
        _usable(queries).distinct().select(
            F.monotonically_increasing_id().alias("query_no"), F.col("vec_id").alias("query_id"), "embedding"
        ), "queries",
    )
    lanes = -(-asked.count() // TASK_QUERIES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, answer = [], None
        for batch in batches:
            n_nodes = batch.num_rows - batch.column("place").null_count
            if n_nodes:
                held.append(batch.slice(0, n_nodes))
            if held and n_nodes < batch.num_rows:
                answer = answer or _answers(pa.Table.from_batches(held), longest, most)
                for at in range(n_nodes, batch.num_rows, SIDE_BY_SIDE):
                    yield answer(batch.slice(at, SIDE_BY_SIDE))

    nodes = index.nodes.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    sent = asked.withColumns({
        "lane": F.pmod(F.xxhash64("query_no"), F.lit(lanes)).cast("int"),
        "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))),
    })
    together = (
        nodes.unionByName(sent, allowMissingColumns=True)
        .repartitionById(shards * lanes, F.col("lane") * shards + F.col("shard"))
        .sortWithinPartitions(F.col("place").asc_nulls_last())
        .select("place", "embedding", "ids", "links", "query_no", "query_id")
    )
    best = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return (
        together.mapInArrow(run, ANSWERS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        .select("query_id", "rank", F.expr(f"nullif(vec_id, {LAST_ID}L)").alias("vec_id"), "score")
    )


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 20 = 0"))
