"""Hybrid retrieval over the registry: documents, chunks, keyword and vector search, fusion and answers.

Every step runs over the whole table of questions at once.  Hits carry ids
through ranking; chunk text is joined back only at the end.  The chunk table,
the keyword index and the vector collection are stored in the run folder once
and read back, so later steps do not recompute them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.operators import answers, bm25, documents, fusion, models, ranking, vectors
from spark_curate.plans import lakehouse
from spark_curate.session import Tables, Workspace
from spark_curate.sources import tables as layer


@dataclass
class Corpus:
    spark: SparkSession
    tables: Tables
    ws: Workspace
    _chunks: DataFrame | None = None
    _index: bm25.BM25Index | None = None
    _collection: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> "Corpus":
        return cls(spark, Tables(spark, tables_dir), ws or Workspace(spark))

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        path = self.ws.path("search", name)
        layer.table_overwrite(df, path)
        return layer.table_scan(self.spark, path)

    @property
    def queries(self) -> DataFrame:
        return self.tables.read("search_queries")

    @property
    def encoder(self) -> DataFrame:
        return self.tables.read("encoder_weights")

    def documents(self) -> DataFrame:
        return documents.render_documents(self.tables.read("event_rows"))

    @property
    def chunks(self) -> DataFrame:
        if self._chunks is None:
            self._chunks = self._stored("chunks", documents.chunk_sentences(self.documents()))
        return self._chunks

    def tokens(self) -> DataFrame:
        return documents.tokenize(self.chunks)

    @property
    def index(self) -> bm25.BM25Index:
        if self._index is None:
            forward = self._stored("forward", bm25.forward_index(documents.token_lists(self.chunks)))
            staged = bm25.index_from_forward(forward)
            self._index = bm25.BM25Index(staged.postings, self._stored("terms", staged.terms), staged.chunks, forward)
        return self._index

    @property
    def collection(self) -> DataFrame:
        if self._collection is None:
            built = vectors.vector_index(self.chunks, self.tables.read("chunk_vectors"))
            layer.table_overwrite(built, self.ws.collection)
            self._collection = layer.table_scan(self.spark, self.ws.collection)
        return self._collection

    def dense(self, k: int = 6) -> DataFrame:
        return vectors.knn_exact(self.collection, self.queries, k)

    def lexical(self, k: int = 6) -> DataFrame:
        return bm25.search(self.index, self.queries, k)

    def fused(self, k: int = 6) -> DataFrame:
        return fusion.rrf_fuse(self._stored("dense", self.dense()), self._stored("lexical", self.lexical()), k)

    def candidates(self, k: int = 6) -> DataFrame:
        info = self.chunks.select("chunk_id", "doc_id", "text")
        hits = self.fused(k).join(info, "chunk_id")
        return hits.select("query_id", "rank", "chunk_id", "doc_id", "score", "text")


def render_documents(spark, tables_dir):
    return Corpus.open(spark, tables_dir).documents()


def chunk_sentences(spark, tables_dir):
    return Corpus.open(spark, tables_dir).chunks


def tokenize(spark, tables_dir):
    return Corpus.open(spark, tables_dir).tokens()


def bm25_index(spark, tables_dir):
    return Corpus.open(spark, tables_dir).index.terms


def bm25_search(spark, tables_dir):
    return Corpus.open(spark, tables_dir).lexical()


def vector_index(spark, tables_dir):
    return Corpus.open(spark, tables_dir).collection


def knn_exact(spark, tables_dir):
    return Corpus.open(spark, tables_dir).dense()


def _cells(c: Corpus) -> DataFrame:
    path = c.ws.path("search", "cells")
    layer.table_overwrite(vectors.kmeans_cells(c.collection, k=64), path)
    return layer.table_scan(c.spark, path)


def vector_cells(spark, tables_dir):
    return _cells(Corpus.open(spark, tables_dir))


def knn_approx(spark, tables_dir):
    """Questions probe their nearest cells of the stored collection; hits are scored exactly."""
    c = Corpus.open(spark, tables_dir)
    cells = vectors.sampled_cells(c.collection)
    path = c.ws.path("search", "ivf")
    vectors.assign_cells(c.collection, cells).hint("rebalance", "cell_id").write.partitionBy("cell_id").parquet(path)
    assigned = spark.read.schema("chunk_id string, embedding array<float>, cell_id int").parquet(path)
    return vectors.knn_approx(assigned, vectors.with_members(cells, assigned), c.queries)


def rrf_fuse(spark, tables_dir):
    return Corpus.open(spark, tables_dir).fused()


def hybrid_candidates(spark, tables_dir):
    return Corpus.open(spark, tables_dir).candidates()


def build_prompts(spark, tables_dir):
    c = Corpus.open(spark, tables_dir)
    return answers.build_prompts(c.candidates().where("rank <= 3"), c.queries)


def _metrics(c: Corpus) -> DataFrame:
    return answers.evaluate_retrieval(c.candidates().where("rank <= 3"), c.collection, c.queries)


def evaluate_retrieval(spark, tables_dir):
    return _metrics(Corpus.open(spark, tables_dir))


def retrieval_summary(spark, tables_dir):
    c = Corpus.open(spark, tables_dir)
    return answers.retrieval_summary(_metrics(c), c.queries)


def embed_texts(spark, tables_dir):
    """Chunk and question texts as unit vectors: (kind, id, embedding)."""
    c = Corpus.open(spark, tables_dir)
    texts = c.chunks.select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), "text").unionByName(
        c.queries.select(F.lit("query").alias("kind"), F.col("query_id").cast("string").alias("id"), F.col("query_text").alias("text")))
    return models.embed_texts(texts, c.encoder, ["kind", "id"])


def _reranked(c: Corpus) -> DataFrame:
    return models.rerank(c._stored("candidates", c.candidates()), c.queries, c.encoder)


def rerank(spark, tables_dir):
    """The three candidates of each question whose words fit it best."""
    return _reranked(Corpus.open(spark, tables_dir))


def _graded(c: Corpus) -> DataFrame:
    docs = c.documents()
    pairs = c._stored("judged_pairs", ranking.judged_pairs(c.tables.read("search_judgements"), c.queries, docs))
    return c._stored("pair_features", ranking.with_features(pairs, c.queries, c.tables.read("event_rows"), docs, c.encoder))


def train_reranker(spark, tables_dir):
    """Train the ranking model on people's grades and store it for new questions.

    Returns the graded pairs, each scored by a model that never saw its question.
    """
    c = Corpus.open(spark, tables_dir)
    graded = _graded(c)
    model = ranking.fit(graded)
    if model is not None:
        model.write().overwrite().save(c.ws.path("search", "ranking_model"))
    return ranking.by_score(ranking.held_out_scores(graded, graded))


def judge_rerankers(spark, tables_dir):
    """How early relevant events come among a question's six candidates: as fused, by like words, and by the trained model.

    The trained model ranks only questions that it was not trained on.
    """
    c = Corpus.open(spark, tables_dir)
    candidates = c._stored("candidates", c.candidates())
    pairs = candidates.select("query_id", F.col("doc_id").alias("request_id")).distinct().join(ranking.question_folds(c.queries), "query_id")
    featured = c._stored("candidate_features", ranking.with_features(pairs, c.queries, c.tables.read("event_rows"), c.documents(), c.encoder))
    trained = ranking.by_score(ranking.held_out_scores(_graded(c), featured)).withColumnRenamed("request_id", "doc_id")
    stages = {"fused": candidates, "like words": models.rerank(candidates, c.queries, c.encoder, k=6), "trained": trained}
    return answers.judge_stages(stages, c.tables.read("search_judgements"), c.queries)


def refresh_search_index(spark, tables_dir):
    """Bring the stored chunk vectors up to date after the change batches, encoding only chunks whose text changed."""
    c = Corpus.open(spark, tables_dir)
    changed = lakehouse.changed_silver(spark, c.tables, c.ws)
    before = c._stored("documents_before", documents.render_silver(changed.rows.where("from_batch IS NULL"), "origin"))
    after = c._stored("documents_after", documents.render_silver(changed.final(), "origin"))

    def encoded(chunks: DataFrame) -> DataFrame:
        return chunks.join(models.embed_texts(chunks, c.encoder, ["chunk_id"]), "chunk_id")

    index = c._stored("index", encoded(documents.chunk_sentences(before).select("chunk_id", "text")))
    changes = c._stored("index_changes", encoded(c._stored("changed_chunks", documents.changed_chunks(before, after))))
    c._stored("refreshed_index", index.join(changes, "chunk_id", "left_anti").unionByName(
        changes.where("action <> 'delete'").drop("action")))
    return changes.select("chunk_id", "action", "text", "embedding")


def judge_search(spark, tables_dir):
    """How many relevant events each search stage finds, and how early, by people's judgements."""
    c = Corpus.open(spark, tables_dir)
    reranked = c._stored("reranked", _reranked(c))
    fused = layer.table_scan(spark, c.ws.path("search", "candidates"))
    by_chunk = c.chunks.select("chunk_id", "doc_id")
    stages = {
        "dense": layer.table_scan(spark, c.ws.path("search", "dense")).join(by_chunk, "chunk_id"),
        "keyword": layer.table_scan(spark, c.ws.path("search", "lexical")).join(by_chunk, "chunk_id"),
        "fused": fused,
        "reranked": reranked,
    }
    return answers.judge_stages(stages, c.tables.read("search_judgements"), c.queries)


def hybrid_retrieve(spark, tables_dir):
    """Per question: the three reranked chunks, the prompt built from them and the retrieval metrics."""
    c = Corpus.open(spark, tables_dir)
    top = c._stored("reranked", _reranked(c))
    prompts = answers.build_prompts(top, c.queries)
    metrics = answers.evaluate_retrieval(top, c.collection, c.queries)
    ids = top.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))).alias("h"))
    return (
        ids.select("query_id", F.transform("h", lambda x: x["chunk_id"]).alias("chunk_ids"))
        .join(prompts, "query_id")
        .join(metrics, "query_id", "left")
        .select("query_id", "chunk_ids", "prompt", "context_precision", "avg_similarity", "good")
    )
