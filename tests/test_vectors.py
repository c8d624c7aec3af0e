"""Nearest-neighbour search and k-means cells against brute force on small random vectors."""

import numpy as np
import pytest

from spark_curate.operators import vectors


def _data(spark, n=300, m=25, d=8, seed=3):
    rng = np.random.default_rng(seed)
    c = rng.normal(size=(n, d)).astype(np.float32)
    c[5] = c[4]  # an exact tie
    q = rng.normal(size=(m, d)).astype(np.float32)
    coll = spark.createDataFrame([(f"c{i:03d}", c[i].tolist()) for i in range(n)], "chunk_id string, embedding array<float>")
    qs = spark.createDataFrame([(j, q[j].tolist()) for j in range(m)] + [(m, None)], "query_id long, embedding array<float>")
    return c.astype(np.float64), q.astype(np.float64), coll, qs


def brute(c, q, ids, k):
    cn = c / np.linalg.norm(c, axis=1)[:, None]
    qn = q / np.linalg.norm(q, axis=1)[:, None]
    s = qn @ cn.T
    out = {}
    for j in range(len(q)):
        order = sorted(range(len(ids)), key=lambda i: (-round(s[j, i], 6), ids[i]))[:k]
        out[j] = [ids[i] for i in order]
    return out, s


def test_knn_exact_matches_brute_force(spark):
    c, q, coll, qs = _data(spark)
    ids = [f"c{i:03d}" for i in range(len(c))]
    want, s = brute(c, q, ids, 6)
    got = vectors.knn_exact(coll.repartition(4), qs, k=6, max_broadcast_bytes=400).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["chunk_id"], r["score"]))
    assert set(by_q) == set(want)
    for j, hits in by_q.items():
        hits.sort()
        assert [h[1] for h in hits] == want[j]
        for _, cid, score in hits:
            assert score == pytest.approx(s[j, ids.index(cid)], abs=1e-9)


def test_kmeans_cells_are_a_fixed_point(spark):
    c, _, coll, _ = _data(spark, n=200)
    _is_fixed_point(c, vectors.kmeans_cells(coll, k=8).orderBy("cell_id").collect())


def test_cells_settle_however_many_passes_they_need(spark):
    c, _, coll, _ = _data(spark, n=200)
    _is_fixed_point(c, vectors.kmeans_cells(coll, k=8, max_iter=1).orderBy("cell_id").collect())


def _is_fixed_point(c, cells):
    centers = np.array([r["centroid"] for r in cells])
    assert len(cells) == 8 and sum(r["members"] for r in cells) == 200 and all(r["members"] > 0 for r in cells)
    cf = c.astype(np.float32).astype(np.float64)
    nearest = np.argmin(((cf[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    for j in range(8):
        assert np.allclose(cf[nearest == j].mean(0), centers[j], rtol=1e-4, atol=1e-6)


def test_knn_approx_probing_every_cell_equals_exact(spark):
    c, q, coll, qs = _data(spark)
    cells = vectors.kmeans_cells(coll, k=6)
    assigned = vectors.assign_cells(coll, cells)
    exact = {(r["query_id"], r["rank"]): r["chunk_id"] for r in vectors.knn_exact(coll, qs).collect()}
    approx = {(r["query_id"], r["rank"]): r["chunk_id"] for r in
              vectors.knn_approx(assigned, cells, qs, n_probe=6).collect()}
    assert approx == exact


def test_knn_approx_recall_on_the_registry_vectors(spark, sf001):
    from spark_curate.plans.search import Corpus, knn_approx

    c = Corpus.open(spark, sf001)
    exact = {(r["query_id"], r["chunk_id"]) for r in c.dense().collect()}
    approx_rows = knn_approx(spark, sf001).collect()
    approx = {(r["query_id"], r["chunk_id"]) for r in approx_rows}
    per_query = {}
    for q, ch in exact:
        per_query.setdefault(q, []).append((q, ch) in approx)
    recall = sum(sum(v) / len(v) for v in per_query.values()) / len(per_query)
    assert recall >= 0.9
    assert len(approx_rows) == len(exact)
    scores = {(r["query_id"], r["chunk_id"]): r["score"] for r in c.dense().collect()}
    for r in approx_rows:
        if (r["query_id"], r["chunk_id"]) in scores:
            assert r["score"] == pytest.approx(scores[(r["query_id"], r["chunk_id"])], rel=1e-6)


def test_nearest_chunks_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-2, 3, (400, 3)).astype(float)  # few directions, so that many scores tie
    asked = rng.normal(size=(20, 3))
    chunks = spark.createDataFrame([(f"c{i:03}", p.tolist()) for i, p in enumerate(points)], "chunk_id string, embedding array<float>").repartition(3)
    questions = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(asked)], "query_id long, embedding array<double>")
    usable = np.flatnonzero(points.any(axis=1))
    scores = asked @ points[usable].T / np.linalg.norm(asked, axis=1)[:, None] / np.linalg.norm(points[usable], axis=1)
    found = vectors.knn_exact(chunks, questions, k=6).orderBy("query_id", "rank").collect()
    expected = [f"c{usable[j]:03}" for row in scores for j in np.lexsort((usable, -row.round(6)))[:6]]
    assert [r["chunk_id"] for r in found] == expected
