"""Chunking, BM25, fusion and retrieval metrics on the small worked examples."""

import pytest
from pyspark.sql import functions as F

from spark_curate.operators import answers, bm25, documents, fusion


def chunks_of(spark, texts):
    docs = spark.createDataFrame([(f"d{i}", i, t) for i, t in enumerate(texts)], "doc_id string, doc_order long, text string")
    return documents.chunk_sentences(docs).orderBy("doc_order", "chunk_no").collect()


def test_two_sentence_chunks(spark):
    got = [(r["chunk_id"], r["text"]) for r in chunks_of(spark, ["A. B! C? D"])]
    assert got == [("d0_0", "A. B!"), ("d0_1", "B! C?"), ("d0_2", "C? D"), ("d0_3", "D")]
    assert chunks_of(spark, ["", "   "]) == []
    assert [r["text"] for r in chunks_of(spark, ["سؤال؟ جواب"])] == ["سؤال؟ جواب"]
    assert [r["text"] for r in chunks_of(spark, ["A.\t\n B.  C"])] == ["A. B.", "B. C", "C"]


def _index(spark, texts):
    chunks = spark.createDataFrame([(str(i), str(i), 0, i, t) for i, t in enumerate(texts)],
                                   "chunk_id string, doc_id string, chunk_no int, doc_order long, text string")
    return bm25.build_index(chunks, documents.tokenize(chunks))


def test_bm25_worked_example(spark):
    index = _index(spark, ["a b", "a c c", "a d", "e"])
    q = spark.createDataFrame([(1, "a c")], "query_id long, query_text string")
    got = [(r["chunk_id"], round(r["score"], 6), r["rank"]) for r in bm25.search(index, q, k=6).orderBy("rank").collect()]
    assert got == [("1", 1.146579, 1), ("0", 0.127095, 2), ("2", 0.127095, 3), ("3", 0.0, 4)]
    terms = {r["term"]: (r["df"], r["n_chunks"], r["mean_len"]) for r in index.terms.collect()}
    assert terms["a"] == (3, 4, 2.0)


def test_bm25_unknown_terms_pad_in_corpus_order(spark):
    index = _index(spark, [f"w{i}" for i in range(10)])
    q = spark.createDataFrame([(1, "zzz"), (2, None)], "query_id long, query_text string")
    got = bm25.search(index, q, k=6).orderBy("rank").collect()
    assert [r["chunk_id"] for r in got] == ["0", "1", "2", "3", "4", "5"]
    assert all(r["score"] == 0 for r in got)


def test_rrf_example(spark):
    dense = spark.createDataFrame([(1, c, r) for r, c in enumerate(["x", "b", "y"], 1)], "query_id long, chunk_id string, rank int")
    lexical = spark.createDataFrame([(1, c, r) for r, c in enumerate(["d", "b", "e"], 1)], "query_id long, chunk_id string, rank int")
    got = [(r["chunk_id"], round(r["score"], 6)) for r in fusion.rrf_fuse(dense, lexical).orderBy("rank").collect()]
    assert got == [("b", 0.032258), ("x", 0.016393), ("d", 0.016393), ("y", 0.015873), ("e", 0.015873)]


def test_evaluation_example(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0, 0.0, 0.0, 0.0])], "query_id long, embedding array<float>")
    # integer vectors of length 10, 100 and 5: cosines with q are exactly 0.3, 0.31 and 0.8
    vecs = [[3.0, 9.0, 3.0, 1.0, 0.0], [31.0, 95.0, 3.0, 2.0, 1.0], [4.0, 3.0, 0.0, 0.0, 0.0]]
    coll = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(vecs)], "chunk_id string, embedding array<float>")
    hits = spark.createDataFrame([(1, f"c{i}", i + 1) for i in range(3)], "query_id long, chunk_id string, rank int")
    r = answers.evaluate_retrieval(hits, coll, q).first()
    assert (r["sims"], r["context_precision"], r["avg_similarity"], r["good"]) == (3, 0.67, 0.47, True)
    no_vec = answers.evaluate_retrieval(hits.withColumn("chunk_id", F.lit("none")), coll, q).first()
    assert no_vec["context_precision"] is None and no_vec["good"] is False


def test_prompt_layout(spark):
    hits = spark.createDataFrame([(1, 2, "second"), (1, 1, "first")], "query_id long, rank int, text string")
    q = spark.createDataFrame([(1, "Where?")], "query_id long, query_text string")
    p = answers.build_prompts(hits, q).first()["prompt"]
    assert p == ("Answer the question using only the context below.\n\nContext:\n[1] first\n[2] second"
                 "\n\nQuestion: Where?\nAnswer:")


def test_chunks_of_a_very_long_text(spark):
    from spark_curate.operators.documents import sentence_chunks

    n = 10_000
    text = " ".join(f"Sentence {i}." for i in range(n))
    chunks = spark.createDataFrame([(text,), ("One.",), ("",)], "t string").select(sentence_chunks(F.col("t"), 3).alias("c")).collect()
    assert len(chunks[0]["c"]) == n
    assert chunks[0]["c"][0] == "Sentence 0. Sentence 1. Sentence 2." and chunks[0]["c"][-1] == f"Sentence {n - 1}."
    assert [r["c"] for r in chunks[1:]] == [["One."], [""]]


def test_white_space_is_the_same_in_every_helper(spark):
    from spark_curate.functions import text

    points = [c for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c, f"{chr(c)}a{chr(c)}b{chr(c)}") for c in points], "c int, t string")
    t = F.col("t")
    found = df.select("c", (text.strip(t) != t).alias("stripped"), (text.collapse(t) == "a b").alias("collapsed"), (F.size(text.tokens(t)) == 2).alias("cut")).collect()
    white = {c for c in points if chr(c).isspace()}
    for column in ("stripped", "collapsed", "cut"):
        assert {r["c"] for r in found if r[column]} == white


def test_a_text_is_split_once_for_all_its_chunks(spark):
    docs = spark.createDataFrame([("d", 0, "A. B.")], "doc_id string, doc_order long, text string").repartition(2)
    plan = documents.chunk_sentences(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
