"""Links between and searches for vectors against a comparison of all pairs; all vectors are made up."""

import time

import numpy as np
import pytest

from marquee.llm import embedding_dedup
from marquee.llm.embedding_dedup import near_equal_vectors
from marquee.llm.vector_search import hadamard, nearest_neighbours
from pyspark.sql import functions as F

from helpers import shuffled_bytes

ODD = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0] * 3, []]
SCHEMA = "vec_id long, embedding array<float>, node int"


def made_up(seed, n, spread=0.12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 12, 16))
    rows = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, 16)) * spread * rng.uniform(0, 3, (n, 1))
    rows = np.r_[rows, rows[:1].repeat(9, axis=0), rows[1:4] * 2]
    return [(i, r, 0) for i, r in enumerate([*rows.astype(np.float32).tolist(), *ODD])]


def cosines(rows):
    ok = [i for i, v, _ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    v = np.array([rows[i][1] for i in ok])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return ok, v @ v.T


@pytest.mark.parametrize("block", [2048, 50])
def test_links_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "LEAF", 16)
    rows = made_up(1, 600)
    ok, cosine = cosines(rows)
    linked = cosine >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(ok))
    while True:
        new = np.minimum(group, np.where(linked, group[None, :], len(ok)).min(axis=1))
        if (new == group).all():
            break
        group = new
    expected = {i: (0, i, True) for i, _, _ in rows} | {
        i: (int(n), ok[g], ok[g] == i) for i, n, g in zip(ok, linked.sum(axis=1), group)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_equal_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_search_recall_and_order(spark):
    rows = made_up(2, 1500, spread=0.5)
    ok, cosine = cosines(rows)
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    queries = [i for i in ok if i % 10 == 0]
    assert sorted(found) == queries
    hits = 0
    for q in queries:
        best = sorted((-cosine[ok.index(q), k], i) for k, i in enumerate(ok) if i != q)[:5]
        got = [found[q][k] for k in range(1, 6)]
        assert [s for _, s in got] == sorted((s for _, s in got), reverse=True)
        assert all(s == pytest.approx(cosine[ok.index(q), ok.index(i)], abs=1e-12) for i, s in got)
        hits += sum(s >= -best[-1][0] - 1e-12 for _, s in got)
    assert hits >= 0.9 * 5 * len(queries)


def test_few_candidates_ties_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 0), (3, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (None, [1.0, 0.0], 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 0.0)]
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id) for r in near_equal_vectors(docs).collect()) == [
        (-1, 4, 0), (0, 4, 0), (1, 0, 1), (2, 4, 0), (2, 4, 0), (3, 4, 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_equal_vectors(empty).count() == 0 and nearest_neighbours(empty, F.lit(True)).count() == 0
    nothing = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert near_equal_vectors(nothing).count() == 1 and nearest_neighbours(nothing, F.lit(True)).count() == 0


def test_hadamard():
    matrix = np.array([[1]])
    for _ in range(3):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert (hadamard(np.eye(8)) == matrix).all()


def test_long_vectors_are_linked_in_smaller_blocks(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(700, 1024))
    points[1::2] = points[::2] + 0.1 * rng.normal(size=(350, 1024))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_equal_vectors(rows).collect()}
    assert got == {i: (1, i // 2 * 2) for i in range(700)}


def test_evenly_spread_vectors_are_not_shuffled_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    points = np.random.default_rng(3).normal(size=(3000, 64))
    points[1::2] = points[::2] * 3 + 0.01
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    start = time.time()
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_equal_vectors(rows).collect()}
    assert got == {i: (1, i // 2 * 2) for i in range(3000)}
    assert 0 < shuffled_bytes(start) < 10 * points.nbytes
