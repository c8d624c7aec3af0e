"""A ranking model learnt from people's relevance grades.

It scores how well an event answers a question. What it looks at is how much of each field
the question names, how much of the question the event covers, and how alike both texts are by the
encoder's word vectors. A logistic regression learns what each of these is worth. All values are
taken relative to the other events graded for the same question, so only differences between them count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.functions import text
from spark_curate.operators import dedup, models
from spark_curate.operators.vectors import cosine

#: Fields that a question may name.
NAMED = ["entity", "event_type", "title", "city", "request_id"]

FOLDS = 5


def question_folds(queries: DataFrame) -> DataFrame:
    """(query_id, fold) of the questions with text; equal texts, case and white space aside, share a fold."""
    asked = text.lower_unicode(text.collapse(F.col("query_text")))
    return queries.where("query_text IS NOT NULL").select(
        "query_id", F.pmod(F.xxhash64(asked), F.lit(FOLDS)).cast("int").alias("fold"))


def judged_pairs(judgements: DataFrame, queries: DataFrame, documents: DataFrame) -> DataFrame:
    """(query_id, request_id, relevant, fold) of every graded pair of a question with text and a known document.

    A pair is relevant if anyone graded it 1 or more.
    """
    known = documents.select(F.col("doc_id").alias("request_id"))
    graded = judgements.where("grade IS NOT NULL").groupBy("query_id", "request_id").agg((F.max("grade") >= 1).alias("relevant"))
    return graded.join(question_folds(queries), "query_id").join(known, "request_id", "left_semi").select("query_id", "request_id", "relevant", "fold")


def _share(part: Column, whole: Column) -> Column:
    """The share of the words in ``part`` that ``whole`` holds too; 0 without words."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)), F.lit(0.0))


def with_features(pairs: DataFrame, queries: DataFrame, rows: DataFrame, documents: DataFrame, encoder: DataFrame) -> DataFrame:
    """Add ``features`` to pairs of a question and a request id; an id's first row counts."""
    def word_set(column: str) -> Column:
        return F.array_distinct(F.coalesce(models.words(F.col(column)), F.array().cast("array<string>")))

    asked = queries.join(pairs.select("query_id").distinct(), "query_id", "left_semi")
    questions = (asked.select("query_id", word_set("query_text").alias("asked"))
                 .join(models.embed_texts(asked, encoder, ["query_id"], "query_text").withColumnRenamed("embedding", "q"), "query_id"))
    wanted = pairs.select(F.col("request_id").alias("doc_id")).distinct()
    read = documents.join(wanted, "doc_id", "left_semi")
    first = dedup.dedup_by_key(rows.join(wanted, rows["request_id"] == wanted["doc_id"], "left_semi"), keys=["request_id"],
                               order_by="row_seq", columns=["row_seq", *NAMED])
    events = (first.select("request_id", *[word_set(f).alias(f"{f}_words") for f in NAMED])
              .join(models.embed_texts(read, encoder, ["doc_id"]).select(F.col("doc_id").alias("request_id"), F.col("embedding").alias("d")), "request_id"))
    named = [_share(F.col(f"{f}_words"), F.col("asked")) for f in NAMED]
    in_full = [(share == 1).cast("double") for share in named]
    covered = _share(F.col("asked"), reduce(F.array_union, [F.col(f"{f}_words") for f in NAMED]))
    alike = F.coalesce(cosine(F.col("q"), F.col("d")), F.lit(0.0))
    return pairs.join(questions, "query_id").join(events, "request_id").select(
        *pairs.columns, F.array(*named, *in_full, covered, alike).alias("features"))


def fit(featured: DataFrame) -> LogisticRegressionModel | None:
    """A model of ``relevant``; None if no question has both relevant and irrelevant events."""
    question = Window.partitionBy("query_id")
    size = len(NAMED) * 2 + 2
    means = F.array(*[F.avg(F.col("features")[i]).over(question) for i in range(size)])
    mixed = F.min("relevant").over(question) != F.max("relevant").over(question)
    centred = featured.withColumns({"mixed": mixed, "means": means}).where("mixed").select(
        F.col("relevant").cast("double").alias("label"), array_to_vector(F.zip_with("features", "means", lambda x, m: x - m)).alias("features"))
    if centred.isEmpty():
        return None
    return LogisticRegression(regParam=0.01, fitIntercept=False, tol=1e-4).fit(centred)


def with_scores(featured: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` by ``score``, higher for better answers; without a model all are 0."""
    weights = [] if model is None else model.coefficients.toArray().tolist()
    score = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    return featured.withColumn("score", score).drop("features")


def held_out_scores(graded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score pairs by a model that was trained on the ``graded`` ones of all other folds; both have features."""
    folds = [with_scores(pairs.where(F.col("fold") == k), fit(graded.where(F.col("fold") != k))) for k in range(FOLDS)]
    return reduce(DataFrame.unionByName, folds)


def by_score(scored: DataFrame) -> DataFrame:
    """Rank each question's events by score, ties by request id: (query_id, request_id, score, rank)."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "request_id")
    return scored.select("query_id", "request_id", "score", F.row_number().over(order).cast("int").alias("rank"))
