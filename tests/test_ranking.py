"""The trained reranker: what it learns, and that a question's own grades never reach its scores."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from spark_curate.operators import documents, ranking
from spark_curate.plans.search import judge_rerankers
from spark_curate.session import Workspace


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("event_rows", "search_queries", "encoder_weights", "search_judgements")
    rows, queries, encoder, judgements = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in names)
    docs = documents.render_documents(rows)
    path = Workspace(spark).staging("features")
    ranking.with_features(ranking.judged_pairs(judgements, queries, docs), queries, rows, docs, encoder).write.parquet(path)
    return judgements, queries, spark.read.parquet(path)


def quality(ranked, truth):
    """The mean share of a question's (relevant, irrelevant) couples that are in the right order."""
    placed = ranked.join(truth.select("query_id", "request_id", "relevant"), ["query_id", "request_id"])
    good = placed.where("relevant").select("query_id", F.col("rank").alias("good"))
    couples = good.join(placed.where("NOT relevant"), "query_id").groupBy("query_id").agg(F.avg((F.col("good") < F.col("rank")).cast("double")).alias("share"))
    return couples.agg(F.avg("share")).first()[0]


def test_held_out_questions_are_ranked_well_and_reversed_grades_reverse_it(tables):
    graded = tables[2]
    assert quality(ranking.by_score(ranking.held_out_scores(graded, graded)), graded) >= 0.8
    reverse = graded.withColumn("relevant", ~F.col("relevant"))
    assert quality(ranking.by_score(ranking.held_out_scores(reverse, reverse)), graded) < 0.5


def test_own_grades_never_change_a_score(tables):
    judgements, queries, graded = tables
    text = queries.join(judgements, "query_id").where("query_text IS NOT NULL").orderBy("query_id").first()["query_text"]
    same = queries.where(F.lower(F.trim("query_text")) == text.strip().lower()).select("query_id")
    changed = graded.join(same.withColumn("own", F.lit(True)), "query_id", "left").withColumn(
        "relevant", F.col("relevant") != F.coalesce("own", F.lit(False))).drop("own")
    def score(table):
        return {(r["query_id"], r["request_id"]): r["score"] for r in
                ranking.held_out_scores(table, table).join(same, "query_id", "left_semi").collect()}

    assert score(graded) == pytest.approx(score(changed), rel=1e-9) and score(graded)


def test_scores_in_a_session_that_observes_other_jobs(spark, tables):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    graded = tables[2]
    assert ranking.with_scores(graded, ranking.fit(graded)).where("score <> 0").count() > 0


def test_without_grades_all_scores_are_equal(tables):
    graded = tables[2]
    assert ranking.held_out_scores(graded.limit(0), graded).where("score <> 0").count() == 0
    assert ranking.fit(graded.where("relevant")) is None


def test_trained_model_finds_relevant_events_earlier(spark, sf001):
    found = {r["stage"]: r["mrr"] for r in judge_rerankers(spark, sf001).collect()}
    assert found["trained"] >= found["like words"]
