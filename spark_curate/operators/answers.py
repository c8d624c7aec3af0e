"""Prompts and retrieval metrics over the best hits of each question."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.operators.vectors import cosine

DEFAULT_INSTRUCTION = "Answer the question using only the context below."


def build_prompts(hits: DataFrame, queries: DataFrame, instruction: str = DEFAULT_INSTRUCTION,
                  context_label: str = "Context:", question_label: str = "Question: ",
                  answer_cue: str = "Answer:") -> DataFrame:
    """(query_id, prompt): instruction, numbered context lines in rank order, the question and an answer cue.

    Each question's hits are few (the best three), so collecting them per question is bounded.
    """
    ctx = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("ctx"))
    lines = F.array_join(
        F.transform("ctx", lambda h: F.concat(F.lit("["), h["rank"].cast("string"), F.lit("] "),
                                               F.coalesce(h["text"], F.lit("")))),
        "\n",
    )
    q = queries.select("query_id", "query_text")
    return ctx.join(q, "query_id", "left").select(
        "query_id",
        F.concat(
            F.lit(f"{instruction}\n\n{context_label}\n"), lines, F.lit(f"\n\n{question_label}"),
            F.coalesce(F.col("query_text"), F.lit("")), F.lit(f"\n{answer_cue}"),
        ).alias("prompt"),
    )


def evaluate_retrieval(hits: DataFrame, collection: DataFrame, queries: DataFrame, threshold: float = 0.3,
                       good_at: float = 0.5) -> DataFrame:
    """Per question: sims, the share strictly above ``threshold`` and the mean, both rounded half-even to 2 places."""
    vec = collection.select("chunk_id", F.col("embedding").alias("_c"))
    q = queries.select("query_id", F.col("embedding").alias("_q"))
    joined = hits.select("query_id", "chunk_id").join(vec, "chunk_id", "left").join(q, "query_id", "left")
    sim = F.when(F.col("_c").isNotNull() & F.col("_q").isNotNull(), cosine(F.col("_q"), F.col("_c")))
    per = joined.select("query_id", sim.alias("sim")).groupBy("query_id").agg(
        F.count("sim").alias("sims"),
        F.try_divide(F.count_if(F.col("sim") > threshold), F.count("sim")).alias("p"),
        F.avg("sim").alias("m"),
    )
    precision = F.when(F.col("sims") > 0, F.bround("p", 2))
    return per.select(
        "query_id",
        "sims",
        precision.alias("context_precision"),
        F.when(F.col("sims") > 0, F.bround("m", 2)).alias("avg_similarity"),
        F.coalesce(precision >= good_at, F.lit(False)).alias("good"),
    )


def retrieval_summary(metrics: DataFrame, queries: DataFrame) -> DataFrame:
    """One row: queries asked, questions scored and good, mean precision and mean similarity."""
    asked = queries.agg(F.count(F.lit(1))).scalar()
    return metrics.agg(
        asked.alias("queries"),
        F.count("context_precision").alias("scored"),
        F.count_if(F.col("good")).alias("good"),
        F.avg("context_precision").alias("mean_precision"),
        F.avg("avg_similarity").alias("mean_similarity"),
    )


def judge_stages(stages: dict[str, DataFrame], judgements: DataFrame, queries: DataFrame) -> DataFrame:
    """(stage, questions, recall, mrr) of each stage's hits (query_id, doc_id, rank) by people's grades.

    A document is relevant to a question if anyone graded it 1 or more. Only questions with a relevant
    document are judged, and one without hits counts as 0. A document's first hit gives its place in
    the list, without the repeated ones before it. Both means are null if no question is judged.
    """
    relevant = (judgements.where("grade >= 1").select("query_id", F.col("request_id").alias("doc_id")).distinct()
                .join(queries.select("query_id"), "query_id", "left_semi"))
    names = F.explode(F.array(*[F.lit(name) for name in stages])).alias("stage")
    hits = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("stage"), "query_id", "doc_id", "rank") for name, df in stages.items()])
    places = hits.groupBy("stage", "query_id", "doc_id").agg(F.min("rank").alias("rank")).withColumn(
        "place", F.row_number().over(Window.partitionBy("stage", "query_id").orderBy("rank")))
    per_question = relevant.select("*", names).join(places, ["stage", "query_id", "doc_id"], "left").groupBy("stage", "query_id").agg(
        (F.count("place") / F.count("*")).alias("found"), F.coalesce(1 / F.min("place"), F.lit(0.0)).alias("early"))
    totals = per_question.groupBy("stage").agg(
        F.count("*").alias("questions"), F.avg("found").alias("recall"), F.avg("early").alias("mrr"))
    all_stages = judgements.sparkSession.range(1).select(names)
    return all_stages.join(totals, "stage", "left").select("stage", F.coalesce("questions", F.lit(0)).alias("questions"), "recall", "mrr")
