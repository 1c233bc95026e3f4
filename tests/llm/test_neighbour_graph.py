"""Nearest neighbours against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from tidemark.llm import neighbour_graph as graph

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score int"


def brute_force(rows, most=20):
    usable = {
        (i, tuple(map(float, v))) for i, v in rows
        if v is not None and None not in v and np.isfinite(v).all() and any(v)
    }
    ids = np.array([i if i is not None else graph.LAST_ID for i, _ in usable])
    vectors = np.array([v for _, v in usable], np.float32).astype(np.float64)
    out = {}
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            score = np.einsum("nd,d->n", vectors, v)
            order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:most]
            out[int(i)] = [(int(ids[k]) if ids[k] != graph.LAST_ID else None, score[k]) for k in order]
    return out


def found(spark, rows):
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    out = {}
    for row in graph.search(graph.build_index(frame), frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        own = out.setdefault(row.query_id, [])
        own.append((row.vec_id, row.score))
        assert row.rank == len(own)
    return out


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 3)])
def test_recall_is_high_for_clustered_vectors_and_copies(spark, lengths):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    vectors = centres[rng.integers(12, size=5000)] + 0.6 * rng.standard_normal((5000, 24))
    vectors *= (rng.uniform(*lengths, 5000) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[2000:2900] = vectors[2000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    want, got = brute_force(rows), found(spark, rows)
    assert got.keys() == want.keys() and all(len(own) == 20 for own in got.values())
    hits = [len(set(got[q]) & set(want[q])) / 20 for q in want]
    assert np.mean(hits) >= 0.95
    # Of a vector's copies the smallest ids are nearest.
    copies = [i for i, _ in got[2000] if 2000 <= i < 2900]
    assert copies == list(range(2001, 2001 + len(copies)))


def test_few_vectors_are_found_exactly_and_odd_ones_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]]
    rows = [(20 * i, v) for i, v in enumerate(odd)]
    rows += [(200, [1.0, 2.0]), (200, [1.0, 2.0]), (220, [2.0, 1.0]), (3, [1.0, 2.0]), (None, [1.0, 2.0]), (5, [-1.0, 0.5])]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows[:6]) == {}
