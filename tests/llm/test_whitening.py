"""Whitening against a covariance in exact fractions, on small invented vectors."""

import random
from fractions import Fraction
from math import floor, inf, nan

import numpy as np

from spark_curate.llm.whitening import bit_plane_products, fit_whitening, grid_points, whiten

SCHEMA = "vec_id long, embedding array<double>, points string, i int"


def vectors(n=40, length=5):
    rng = random.Random(3)
    rows = [[rng.gauss(d, 1 + d) for d in range(length)] for _ in range(n)]
    return [*rows, rows[0], rows[0], None, [], [1.0], [None] * length, [nan] * length, [inf, *[0.0] * (length - 1)], [0.0] * length]


def table(spark, rows):
    return spark.createDataFrame([(k, v, "x", 0) for k, v in enumerate(rows)], SCHEMA).repartition(3)


def test_products_are_exact_for_wide_and_narrow_columns():
    rng = np.random.default_rng(1)
    for high in (1, 2, 1000, 2**45):
        points = rng.integers(-high, high, (133, 4), endpoint=True)
        wide = points.astype(object)
        assert (bit_plane_products(points) == wide.T @ wide).all()


def test_components_whiten_the_distinct_vectors(spark):
    rows = vectors()
    points = grid_points(table(spark, rows), "embedding")
    expected = {k: [floor(64 * c) + 1_000_000 for c in v] for k, v in enumerate(rows)
                if v and len(v) == 5 and all(c is not None and abs(c) < inf for c in v)}
    assert {r["vec_id"]: r["points"] for r in points.collect()} == expected
    fitted = fit_whitening(points, most=3)
    distinct = [list(p) for p in {tuple(p) for p in expected.values()}]
    n = len(distinct)
    sums = [sum(c) for c in zip(*distinct)]
    exact = [[float(Fraction(sum((n * p[a] - sums[a]) * (n * p[b] - sums[b]) for p in distinct), n**3)) for b in range(5)] for a in range(5)]
    values, axes = np.linalg.eigh(np.array(exact))
    assert (fitted.n, fitted.sums) == (n, sums)
    np.testing.assert_allclose(fitted.explained, values[::-1][:3] / np.trace(exact), rtol=1e-12)
    assert fitted.identity_error < 1e-12
    for r in whiten(points, fitted).collect():
        apart = [n * c - s for c, s in zip(expected[r["vec_id"]], sums)]
        assert int(r["deviation"]) == sum(c * c for c in apart)
        plain = np.array(apart) / n @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        np.testing.assert_allclose(np.abs(r["whitened"]), np.abs(plain), rtol=1e-9, atol=1e-12)


def test_directions_without_variance_have_no_component(spark):
    line = [[float(k), 2.0 * k, 7.0] for k in range(9)]
    fitted = fit_whitening(grid_points(table(spark, line), "embedding"))
    assert fitted.components.shape == (3, 1)
    assert fit_whitening(grid_points(table(spark, line[:1] * 3), "embedding")) is None
    assert fit_whitening(grid_points(table(spark, []), "embedding")) is None


def test_entries_too_large_for_a_long_count_as_the_bound(spark):
    points = grid_points(table(spark, [[1e300, -1e300], [0.0, 1.0]]), "embedding")
    fitted = fit_whitening(points)
    assert fitted.identity_error < 1e-9
    assert whiten(points, fitted).count() == 2
