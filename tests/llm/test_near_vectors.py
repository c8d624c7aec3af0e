"""Near-duplicate vectors against brute force over all pairs, on small invented vectors."""

import numpy as np
import pytest

from spark_curate.llm import near_vectors
from spark_curate.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, point int"


def rows_with_groups(seed=4, length=16):
    """Single vectors, pairs, one group of many near copies, exact copies and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(150, length))
    near = [c + rng.normal(size=length) * 0.03 for c in centres[:40]]
    crowd = [centres[50] + rng.normal(size=length) * s for s in np.linspace(0.01, 0.2, 120)]
    found = [list(map(float, v)) for v in [*centres, *near, *crowd, *centres[:3], *centres[:3]]]
    found += [None, [], [0.0] * length, [float("nan")] * length, [None] * length, [1.0]]
    return [(k, v, None if k % 31 == 5 else k % 2 if k < 150 else (k - 150) % 2 if k < 190 else 0, "x", 1) for k, v in enumerate(found)]


def brute_force(rows, least):
    usable = [(k, np.float32(v).astype(float), label) for k, v, label, *_ in rows
              if v and len(v) > 1 and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = {k: set() for k, *_ in rows}
    for i, (a, v, label) in enumerate(usable):
        for b, w, other in usable[:i]:
            if label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[a].add(b)
                links[b].add(a)
    component = {}
    for k in sorted(links):
        waiting = [] if k in component else [k]
        while waiting:
            at = waiting.pop()
            if at not in component:
                component[at] = k
                waiting.extend(links[at])
    return {k: (len(links[k]), component[k]) for k in links}


@pytest.mark.parametrize("tile", [1024, 16])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)  # small tiles split the lists
    rows = rows_with_groups()
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), least=0.98)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == brute_force(rows, 0.98)


def test_recall_among_spread_vectors(spark):
    """Pairs just above the threshold, without any groups, are the hardest to find."""
    rng = np.random.default_rng(9)
    a = rng.normal(size=(1500, 64))
    noise = rng.normal(size=a.shape)
    noise -= (noise * a).sum(1, keepdims=True) / (a * a).sum(1, keepdims=True) * a
    noise *= np.linalg.norm(a, axis=1, keepdims=True) / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 0, "x", 1) for k, v in enumerate(np.concatenate([a, 0.981 * a + np.sqrt(1 - 0.981**2) * noise]))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), least=0.98)
    assert found.where("n_links = 1").count() >= 0.97 * 3000


def test_tables_without_usable_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA), least=0.98).count() == 0
    rows = near_duplicate_vectors(spark.createDataFrame([(3, None, 1, "x", 1), (None, [1.0], None, "x", 1)], SCHEMA), least=0.98).collect()
    assert sorted(map(tuple, rows), key=str) == [(3, 0, 3), (None, 0, None)]
