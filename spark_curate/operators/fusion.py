"""Reciprocal rank fusion of two ranked hit lists per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rrf_fuse(dense: DataFrame, lexical: DataFrame, k: int = 6, rrf_k: int = 60) -> DataFrame:
    """(query_id, chunk_id, score, rank, dense_rank, bm25_rank): the k best by summed 1 / (rrf_k + rank).

    A full outer join on (query_id, chunk_id) unions the lists; ties go to the
    better dense rank (absent last), then the better keyword rank.
    """
    d = dense.select("query_id", "chunk_id", F.col("rank").alias("dense_rank"))
    b = lexical.select("query_id", "chunk_id", F.col("rank").alias("bm25_rank"))
    both = d.join(b, ["query_id", "chunk_id"], "full_outer")
    score = F.coalesce(1.0 / (rrf_k + F.col("dense_rank")), F.lit(0.0)) + F.coalesce(
        1.0 / (rrf_k + F.col("bm25_rank")), F.lit(0.0)
    )
    w = Window.partitionBy("query_id").orderBy(
        F.col("score").desc(), F.col("dense_rank").asc_nulls_last(), F.col("bm25_rank").asc_nulls_last()
    )
    return (
        both.withColumn("score", score)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "query_id", "chunk_id", "score", F.col("rank").cast("int").alias("rank"),
            F.col("dense_rank").cast("int").alias("dense_rank"), F.col("bm25_rank").cast("int").alias("bm25_rank"),
        )
    )
