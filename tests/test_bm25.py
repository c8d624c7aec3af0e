"""Keyword search against brute force over every (question, chunk) pair, on invented texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spark_curate.operators import bm25, documents


def brute_force(chunks, questions, k=6, epsilon=0.25):
    counts = {key: Counter(text.split()) for key, text in chunks.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    df = Counter(t for c in counts.values() for t in c)
    raw = {t: math.log(len(chunks) - n + 0.5) - math.log(n + 0.5) for t, n in df.items()}
    floor = epsilon * sum(raw.values()) / len(raw)
    idf = {t: floor if r < 0 else r for t, r in raw.items()}
    best = {}
    for q, text in questions.items():
        if text is not None:
            scores = {key: sum(idf[t] * c[t] * 2.5 / (c[t] + 1.5 * (0.25 + 0.75 * c.total() / mean)) for t in text.split() if t in c)
                      for key, c in counts.items()}
            best[q] = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k]
    return best, floor


def test_a_later_chunk_must_score_higher_to_count():
    best = bm25._Best(1, k=2)
    best.add(np.array([0]), np.array([[1.0, 3.0, 1.0, 2.0]]), first=0)
    assert best.chunks.tolist() == [[1, 3]]
    assert 2.0000004 < best.to_beat()[0] < 2.000001
    best.add(np.array([0]), np.array([[2.0, 3.0]]), first=4)
    assert best.chunks.tolist() == [[1, 5]]


@pytest.mark.parametrize("negative", [False, True])
def test_best_chunks_equal_brute_force_whatever_the_floor(spark, monkeypatch, negative):
    monkeypatch.setattr(bm25, "CHUNKS", 7)  # many blocks, so that most are skipped
    monkeypatch.setattr(bm25, "QUESTIONS", 4)
    rng = random.Random(6)
    common, rare = ["the", "of", "event", "in"], [f"w{i}" for i in range(1 if negative else 60)]
    texts = {i: " ".join([*(w for w in common if rng.random() < 0.9), *rng.choices(rare, k=0 if negative and i % 9 else 3)]) or "the" for i in range(150)}
    questions = {i: " ".join(rng.choices([*common, *rare, "unknown"], k=rng.randint(1, 5))) for i in range(15)} | {15: "unknown", 16: None, 17: ""}
    expected, floor = brute_force(texts, questions)
    assert (floor < 0) == negative
    chunks = spark.createDataFrame([(f"c{i}", f"d{i}", 0, i, t) for i, t in texts.items()],
                                   "chunk_id string, doc_id string, chunk_no int, doc_order long, text string").repartition(5)
    index = bm25.build_index(chunks, documents.tokenize(chunks))
    found = bm25.search(index, spark.createDataFrame(list(questions.items()), "query_id long, query_text string")).orderBy("rank").collect()
    assert {q: [r["chunk_id"] for r in found if r["query_id"] == q] for q in {r["query_id"] for r in found}} == {
        q: [f"c{i}" for i in keys] for q, keys in expected.items()}


def test_equal_scores_come_in_corpus_order_whatever_the_length():
    best = bm25._Best(1, k=2)
    best.add(np.array([0]), np.array([[1.0, 1.0]]), first=0, places=np.array([7, 9]))
    assert best.may_change(np.array([1.0]), earliest=8).tolist() == [0]
    assert best.may_change(np.array([1.0]), earliest=10).tolist() == []
    best.add(np.array([0]), np.array([[0.5, 1.0, 1.0]]), first=2, places=np.array([1, 8, 10]))
    assert best.chunks.tolist() == [[0, 3]]


def test_chunks_are_counted_where_they_lie(spark):
    chunks = spark.createDataFrame([("a_0", 0, 0, "X y x"), ("a_1", 0, 1, "  "), ("b_0", 1, 0, "y\u2003Z")],
                                   "chunk_id string, doc_order long, chunk_no int, text string")
    forward = bm25.forward_index(documents.token_lists(chunks))
    assert "Exchange" not in forward._jdf.queryExecution().executedPlan().toString()
    assert {r["chunk_id"]: (r["len"], {t["term"]: t["tf"] for t in r["terms"]}) for r in forward.collect()} == {
        "a_0": (3, {"x": 2, "y": 1}), "a_1": (0, {}), "b_0": (2, {"y": 1, "z": 1})}


def test_a_question_reads_only_the_chunks_it_needs(monkeypatch):
    most = np.array([[1.0, 5.0, 2.0], [1.0, 5.0, 2.0], [0.0, 0.0, 0.0]])
    lists = bm25._lists_to_read(most, np.array([4.0, -np.inf, 0.0]), np.array([[0, 1, 2]] * 3), none=3)
    assert lists.tolist() == [[3, 1, 3], [0, 1, 2], [0, 1, 2]]
    starts, members = np.array([0, 3, 5, 6, 6]), np.array([0, 1, 2, 1, 3, 0])
    pairs = [list(zip(row.tolist(), hit.tolist())) for row, hit in bm25._listed_pairs(lists[:2], starts, members)]
    assert pairs == [[(0, 1), (0, 3), (1, 0), (1, 1), (1, 2), (1, 1), (1, 3), (1, 0)]]
    monkeypatch.setattr(bm25, "PAIRS", 1)  # one question at a time
    assert [pairs[0][:2], pairs[0][2:]] == [list(zip(row.tolist(), hit.tolist())) for row, hit in bm25._listed_pairs(lists[:2], starts, members)]


def test_chunks_that_no_question_tells_apart_are_scored_once():
    chunks = [("a", 3, {"x": 1, "p": 2}), ("b", 3, {"q": 2, "x": 1}), ("c", 3, {"x": 2, "p": 1}), ("d", 3, {"x": 1, "r": 2}), ("e", 4, {"x": 1, "r": 3}),
              ("f", 4, {}), ("g", 4, {"x": 1, "s": 3})]
    rows = [{"chunk_id": c, "len": n, "terms": [{"term": t, "tf": tf} for t, tf in terms.items()]} for c, n, terms in chunks]
    schema = pa.schema({"chunk_id": pa.string(), "len": pa.int64(), "terms": pa.list_(pa.struct({"term": pa.string(), "tf": pa.int64()}))})
    batches = pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=2)
    for k, expected in (1, "acef"), (2, "abcefg"):
        kept = bm25._first_of_each_kind(iter(batches), pa.array(["x", "y"]), k)
        assert "".join(c for b in kept for c in b.column("chunk_id").to_pylist()) == expected
