"""Sentence vectors and reranking from a table of learnt word weights.

The encoder is a table (piece_id, piece, weights) with one vector per word or number. A text's
vector is the sum of its words' weights, scaled to unit length. The reranker reads question and
passage together: every question word looks for the passage word most like it. Both are joins and
aggregations, so a vocabulary of any size works: Spark sends it to the tasks while it is small and
shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.operators.vectors import unit_scaled

WORD = r"([\p{L}\p{M}\p{N}]+)"


def words(text: Column) -> Column:
    """The lower-cased words and numbers of a text; punctuation only separates them."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(1))


def vocabulary(encoder: DataFrame) -> DataFrame:
    """(word, weights): of a piece listed twice, the lowest piece_id counts."""
    first = encoder.groupBy("piece").agg(F.min(F.struct("piece_id", "weights")).alias("first"))
    return first.select(F.col("piece").alias("word"), "first.weights")


def embed_texts(texts: DataFrame, encoder: DataFrame, keys: list[str], text: str = "text", dim: int = 32) -> DataFrame:
    """(keys, embedding: array<double>): the unit vector of each text, or null if it holds no known word.

    ``keys`` tell the texts apart. A repeated word counts each time.
    """
    found = texts.select(*keys, F.explode(words(F.col(text))).alias("word")).join(vocabulary(encoder), "word")
    sums = found.groupBy(*keys).agg(F.array(*[F.sum(F.col("weights")[i].cast("double")) for i in range(dim)]).alias("sums"))
    length = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda total, x: total + x * x))
    vectors = sums.select(*keys, F.when(length > 0, F.transform("sums", lambda x: x / length)).alias("embedding"))
    return texts.select(*keys).join(vectors, keys, "left")


def _word_vectors(texts: DataFrame, encoder: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """(key, name): each text's distinct words with their unit vectors, null for unknown words."""
    single = texts.select(key, F.explode(F.array_distinct(words(F.col(text)))).alias("word"))
    known = vocabulary(encoder).select("word", unit_scaled(F.col("weights")).alias("vector"))
    return single.join(known, "word", "left").groupBy(key).agg(F.collect_list(F.struct("word", "vector")).alias(name))


def _likeness(a: Column, b: Column) -> Column:
    """1 for the same word, else the cosine similarity of two known words, never below 0."""
    dot = F.aggregate(F.zip_with(a["vector"], b["vector"], lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    return F.when(a["word"] == b["word"], 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(dot, F.lit(0.0))))


def rerank(candidates: DataFrame, queries: DataFrame, encoder: DataFrame, k: int = 3) -> DataFrame:
    """Rescore each question's candidates against its text and keep the best ``k``; ties keep the fused order.

    The score is the mean, over the question's distinct words, of the likeness of the most similar
    passage word. It is 0 for a question or passage without words.
    """
    asked = _word_vectors(queries.join(candidates.select("query_id").distinct(), "query_id", "left_semi"),
                          encoder, "query_id", "query_text", "asked")
    read = _word_vectors(candidates.select("chunk_id", "text").dropDuplicates(["chunk_id"]), encoder, "chunk_id", "text", "read")
    best = F.transform("asked", lambda q: F.array_max(F.transform("read", lambda p: _likeness(q, p))))
    score = F.aggregate(best, F.lit(0.0), lambda total, x: total + x) / F.size("asked")
    scored = (candidates.join(asked, "query_id", "left").join(read, "chunk_id", "left")
              .withColumn("rerank_score", F.round(F.coalesce(score, F.lit(0.0)), 6)))
    order = Window.partitionBy("query_id").orderBy(F.desc("rerank_score"), "rank")
    return (scored.withColumn("new_rank", F.row_number().over(order)).where(F.col("new_rank") <= k)
            .select("query_id", F.col("new_rank").alias("rank"), "chunk_id", "doc_id", "rerank_score",
                    F.col("rank").alias("fused_rank"), "text"))
