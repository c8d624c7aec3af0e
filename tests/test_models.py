"""Word-weight encoding, reranking and relevance judgements on small tables made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from spark_curate.operators import answers, models

PIECES = [(0, "book", [3.0, 0.0]), (1, "fair", [0.0, 4.0]), (2, "books", [1.0, 0.0]), (3, "book", [0.0, 9.0]), (4, "2026", [-3.0, 0.0])]


@pytest.fixture(scope="module")
def encoder(spark):
    return spark.createDataFrame(PIECES, "piece_id long, piece string, weights array<float>")


def test_text_vectors(spark, encoder):
    texts = spark.createDataFrame([(1, "Book, FAIR!"), (2, "book book fair"), (3, "unknown"), (4, None), (5, ""), (6, "book 2026")], "id long, text string")
    got = {r["id"]: r["embedding"] for r in models.embed_texts(texts, encoder, ["id"], dim=2).collect()}
    assert got[1] == pytest.approx([0.6, 0.8])
    assert got[2] == pytest.approx([6 / math.sqrt(52), 4 / math.sqrt(52)])
    assert [got[i] for i in (3, 4, 5, 6)] == [None] * 4


def test_reranking_prefers_like_words_and_keeps_ties_in_order(spark, encoder):
    hits = [(1, 1, "a", "nothing here"), (1, 2, "b", "fair"), (1, 3, "c", "Books fair"), (1, 4, "d", "also nothing"), (2, 1, "a", "nothing here"), (2, 2, "e", None)]
    candidates = spark.createDataFrame(hits, "query_id long, rank int, chunk_id string, text string").withColumn("doc_id", F.col("chunk_id"))
    queries = spark.createDataFrame([(1, "book fair?"), (2, None), (3, "book")], "query_id long, query_text string")
    got = {(r["query_id"], r["rank"]): (r["chunk_id"], r["rerank_score"]) for r in models.rerank(candidates, queries, encoder).collect()}
    assert got == {(1, 1): ("c", 1.0), (1, 2): ("b", 0.5), (1, 3): ("a", 0.0), (2, 1): ("a", 0.0), (2, 2): ("e", 0.0)}


def test_judged_stages(spark):
    judgements = spark.createDataFrame([(1, "x", 1), (1, "x", 0), (1, "y", 3), (2, "x", 2), (3, "x", None), (9, "x", 3)], "query_id long, request_id string, grade int")
    queries = spark.createDataFrame([(1,), (2,), (3,)], "query_id long")
    hits = spark.createDataFrame([(1, "z", 1), (1, "z", 2), (1, "x", 3)], "query_id long, doc_id string, rank int")
    got = {r["stage"]: tuple(r)[1:] for r in answers.judge_stages({"some": hits, "none": hits.limit(0)}, judgements, queries).collect()}
    assert got == {"some": (2, 0.25, 0.25), "none": (2, 0.0, 0.0)}
    unjudged = answers.judge_stages({"some": hits}, judgements.limit(0), queries).collect()
    assert [tuple(r) for r in unjudged] == [("some", 0, None, None)]
