"""Okapi BM25 as joins over a postings table.

The index is a postings table (term, chunk, tf, len), a terms table (df and
floored IDF, with corpus statistics attached as scalar subqueries) and a forward
index holding each chunk's (term, tf) list in one row.  Search sends the
questions' term weights to the tasks (size-checked, in blocks), and each task scores
its part of the forward index, chunks that match nothing included: their score is 0.
The largest weight that each term reaches in a block of chunks limits what a question can
score there, so a question skips the blocks that cannot change its best ones.  In the other
blocks it looks only at chunks that hold one of the terms it cannot do without: the rest of its
terms, all together, would not reach its best ones.  A task returns at most k chunks per
question, however common a term is and whatever sign its weight has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.functions import text
from spark_curate.operators.best import MARGIN, slices
from spark_curate.operators.best import Best as _Best

# Executors run this module's task functions without importing the package:
# they are pickled by value along with the code they call.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUESTIONS, CHUNKS = 4096, 10_000  # compared at once in one task
CELLS = 1 << 22  # terms times chunks held at once; with very many terms, 512 chunks are compared all the same
PAIRS = 1 << 20  # scored at once in one task; a single question may have more
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

CORPUS_ORDER = ["doc_order", "chunk_no"]


@dataclass
class BM25Index:
    postings: DataFrame  # term, chunk_id, doc_order, chunk_no, tf, len
    terms: DataFrame  # term, df, idf, n_chunks, mean_len
    chunks: DataFrame  # chunk_id, doc_order, chunk_no, len
    forward: DataFrame | None = None  # chunk_id, doc_order, chunk_no, len, terms: array<struct<term, tf>>


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """(chunk_id, term, tf) from tokenize's output: one pass over the tokens."""
    return tokens.groupBy("chunk_id", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def build_index(chunks: DataFrame, tokens: DataFrame, epsilon: float = 0.25) -> BM25Index:
    """Postings, term statistics, chunk lengths and the forward index from chunk_sentences' and tokenize's outputs."""
    return index_from_frequencies(chunks, term_frequencies(tokens), epsilon)


def index_from_frequencies(chunks: DataFrame, tf: DataFrame, epsilon: float = 0.25) -> BM25Index:
    """The index from (chunk_id, term, tf); a chunk's length is the sum of its term frequencies.

    raw idf = ln(N - df + 0.5) - ln(df + 0.5); a negative raw idf is replaced by
    epsilon times the mean raw idf over all distinct terms.
    """
    per_chunk = tf.groupBy("chunk_id").agg(
        F.collect_list(F.struct("term", "tf")).alias("terms"), F.sum("tf").alias("len")
    )
    forward = chunks.select("chunk_id", *CORPUS_ORDER).join(per_chunk, "chunk_id", "left").select(
        "chunk_id", *CORPUS_ORDER, F.coalesce(F.col("len"), F.lit(0)).cast("long").alias("len"),
        F.coalesce(F.col("terms"), F.array().cast("array<struct<term:string,tf:bigint>>")).alias("terms"),
    )
    return index_from_forward(forward, epsilon)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``tokens`` by their number and by the distinct ones with their frequencies."""
    for batch in batches:
        lists = batch.column("tokens")
        lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        words = lists.flatten().dictionary_encode()
        distinct = max(len(words.dictionary), 1)
        pairs, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths) * distinct + words.indices.to_numpy(), return_counts=True)
        row, word = np.divmod(pairs, distinct)
        terms = pa.StructArray.from_arrays([words.dictionary.take(pa.array(word)), pa.array(tf)], names=["term", "tf"])
        offsets = pa.array(np.searchsorted(row, np.arange(len(lengths) + 1)), pa.int32())
        yield batch.drop_columns(["tokens"]).append_column("len", pa.array(lengths)).append_column("terms", pa.ListArray.from_arrays(offsets, terms))


def forward_index(listed: DataFrame) -> DataFrame:
    """(chunk_id, doc_order, chunk_no, len, terms) from token_lists' output. Each chunk is counted where it lies, without a shuffle."""
    return listed.select("chunk_id", *CORPUS_ORDER, "tokens").mapInArrow(
        _count_terms, "chunk_id string, doc_order long, chunk_no int, len long, terms array<struct<term:string,tf:bigint>>")


def index_from_forward(forward: DataFrame, epsilon: float = 0.25) -> BM25Index:
    """Term statistics and postings from a forward index, which is best stored first."""
    chunk_info = forward.select("chunk_id", *CORPUS_ORDER, "len")
    n_chunks = chunk_info.agg(F.count(F.lit(1))).scalar()
    mean_len = chunk_info.agg(F.avg("len")).scalar()
    postings = forward.select("chunk_id", *CORPUS_ORDER, "len", F.inline("terms")).select("term", "chunk_id", *CORPUS_ORDER, "tf", "len")
    dfs = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = dfs.withColumn("raw_idf", F.log(n_chunks - F.col("df") + 0.5) - F.log(F.col("df") + 0.5))
    mean_raw = raw.agg(F.avg("raw_idf")).scalar()
    terms = raw.select(
        "term",
        "df",
        F.when(F.col("raw_idf") < 0, F.lit(epsilon) * mean_raw).otherwise(F.col("raw_idf")).alias("idf"),
        n_chunks.alias("n_chunks"),
        mean_len.alias("mean_len"),
    )
    return BM25Index(postings, terms, chunk_info, forward)


def query_terms(queries: DataFrame, id_col: str = "query_id", text_col: str = "query_text") -> DataFrame:
    """(query_id, term, qtf): a repeated query token counts each time."""
    toks = queries.where(F.col(text_col).isNotNull()).select(id_col, F.explode(text.tokens(F.col(text_col))).alias("term"))
    return toks.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("qtf"))


def _weights(index: BM25Index, queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query_id, term, w): qtf times idf for every known query term."""
    qt = query_terms(queries, id_col, text_col)
    return qt.join(index.terms.select("term", "idf"), "term").select(
        F.col(id_col).alias("query_id"), "term", (F.col("qtf") * F.col("idf")).alias("w")
    )


def _question_blocks(asked: np.ndarray, weights: pd.DataFrame) -> tuple[np.ndarray, list[tuple]]:
    """All terms, and (question ids, term numbers, weights) for every few hundred questions.

    The terms of a question fill one row; shorter rows end in the number behind the last term, with weight 0.
    Questions of like length come together, so that rows have little to fill.
    """
    terms, numbers = np.unique(weights["term"].to_numpy().astype(str), return_inverse=True)
    place = np.searchsorted(asked, weights["query_id"].to_numpy())
    by_place = np.argsort(place, kind="stable")
    place, numbers, values = place[by_place], numbers[by_place], weights["w"].to_numpy(dtype=float)[by_place]
    held = np.bincount(place, minlength=len(asked))
    nth = np.arange(len(place)) - np.repeat(np.cumsum(held) - held, held)
    by_length = np.argsort(held, kind="stable")
    row = np.argsort(by_length)[place]
    blocks = []
    for start in range(0, len(asked), QUESTIONS):
        ids = asked[by_length[start:start + QUESTIONS]]
        own = (row >= start) & (row < start + QUESTIONS)
        shape = len(ids), nth[own].max(initial=-1) + 1
        words, parts = np.full(shape, len(terms)), np.zeros(shape)
        words[row[own] - start, nth[own]], parts[row[own] - start, nth[own]] = numbers[own], values[own]
        blocks.append((ids, words, parts))
    return terms, blocks


def _first_of_each_kind(batches: Iterator[pa.RecordBatch], known: pa.Array, k: int) -> Iterator[pa.RecordBatch]:
    """Leave out chunks that every question scores like ``k`` earlier ones: those as long and with the same ``known`` terms.

    Chunks come by length and then by place, so the ones left out lose every tie. Kinds are told apart by 128 random bits.
    """
    marks = np.random.default_rng(5).integers(1 << 64, size=(2, len(known) + 1), dtype=np.uint64)
    marks[:, -1] = 0  # for terms that no question has
    seen, longest, waiting = Counter(), -1, []
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths, found = batch.column("len").to_numpy(), batch.column("terms")
        if lengths[0] > longest:
            seen.clear()
        longest = lengths[-1]
        number = pc.index_in(found.flatten().field("term"), value_set=known).fill_null(len(known)).to_numpy()
        sums = np.cumsum(marks[:, number] * found.flatten().field("tf").to_numpy().astype(np.uint64), axis=1)
        ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
        kinds = np.diff(np.pad(sums, ((0, 0), (1, 0)))[:, ends], axis=1, prepend=np.uint64(0))
        first = []
        for place, kind in enumerate(zip(lengths.tolist(), *kinds.tolist())):
            if seen[kind] < k:
                seen[kind] += 1
                first.append(place)
        waiting.append(batch.take(pa.array(first, pa.int64())))
        if sum(b.num_rows for b in waiting) >= CHUNKS // 2:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _lists_to_read(most: np.ndarray, least: np.ndarray, lists: np.ndarray, none: int) -> np.ndarray:
    """Replace by ``none`` the lists of the terms that together stay below ``least``; ``most`` is what each term adds at best.

    A chunk that is in none of the remaining lists cannot score ``least``.
    """
    rising = np.argsort(most, axis=1)
    spare = np.empty(lists.shape, bool)
    np.put_along_axis(spare, rising, np.cumsum(np.take_along_axis(most, rising, axis=1), axis=1) < least[:, None] - 1e-9, axis=1)
    return np.where(spare, none, lists)


def _listed_pairs(lists: np.ndarray, starts: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, member) for the members of every list named in each row, about ``PAIRS`` at once; a member may come twice."""
    sizes = np.diff(starts)[lists]
    piece = np.cumsum(sizes.sum(axis=1)) // PAIRS
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(lists)]
    for start, end in zip(cuts, cuts[1:]):
        row, nth = np.nonzero(sizes[start:end])
        size = sizes[start + row, nth]
        at = np.arange(size.sum()) + np.repeat(starts[lists[start + row, nth]] - np.cumsum(size) + size, size)
        yield np.repeat(start + row, size), members[at]


def _score(shared: Broadcast, mean_len: float, k: int, k1: float, b: float):
    """A task function that returns each question's ``k`` best chunks of the task.

    The shortest chunks come first. A word counts for less in a longer chunk, so most questions have their
    best chunks early and skip the rest. Ties are settled by ``place`` in the corpus.
    """

    def run(batches):
        terms, questions = shared.value
        known = pa.array(terms, pa.string())
        best = [_Best(len(asked), k) for asked, _, _ in questions]
        read, first = [], 0
        for batch in slices(_first_of_each_kind(batches, known, k), min(CHUNKS, max(512, CELLS // (len(terms) + 1)))):
            read.append(batch.select(["chunk_id", *CORPUS_ORDER]))
            places = batch.column("place").to_numpy()
            norm = k1 * (1 - b + b * batch.column("len").to_numpy().astype(float) / mean_len)
            found = batch.column("terms")
            chunk = np.repeat(np.arange(batch.num_rows), found.value_lengths().fill_null(0).to_numpy())
            term, tf = found.flatten().field("term"), found.flatten().field("tf").to_numpy().astype(float)
            number = pc.index_in(term, value_set=known).fill_null(-1).to_numpy()
            asked_for = number >= 0
            present, row = np.unique(number[asked_for], return_inverse=True)
            parts = np.zeros((len(present) + 1, batch.num_rows))  # the last row stands for absent terms
            parts[row, chunk[asked_for]] = (tf * (k1 + 1) / (tf + norm[chunk]))[asked_for]
            most = parts.max(axis=1)
            place = np.full(len(terms) + 1, len(present))
            place[present] = np.arange(len(present))
            # the chunks of each term, then no chunk, the first k of the corpus and all
            none, earliest, every = len(present), len(present) + 1, len(present) + 2
            members = np.concatenate([chunk[asked_for][np.argsort(row, kind="stable")], np.argsort(places)[:k], np.arange(batch.num_rows)])
            sizes = [*np.bincount(row, minlength=len(present)), 0, min(k, batch.num_rows), batch.num_rows]
            starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            for (_, words, weights), held in zip(questions, best):
                rows = place[words]
                at_most = np.maximum(weights, 0) * most[rows]
                going = held.may_change(at_most.sum(axis=1), places.min())
                if not len(going):
                    continue
                rows, own = rows[going], weights[going]
                least = held.to_beat(going) - MARGIN
                # chunks without any of the terms score 0, and are more than others only where a term counts against a chunk
                others = np.where((own < 0).any(axis=1), every, np.where(least <= 0, earliest, none))
                lists = np.column_stack([_lists_to_read(at_most[going], least, rows, none), others])
                for question, hit in _listed_pairs(lists, starts, members):
                    scores = np.zeros(len(hit))
                    for nth in range(words.shape[1]):
                        scores += own[question, nth] * parts[rows[question, nth], hit]
                    near = np.flatnonzero(scores >= least[question])
                    near = near[np.unique(question[near] * batch.num_rows + hit[near], return_index=True)[1]]
                    held.add_pairs(going[question[near]], scores[near], first + hit[near], places[hit[near]])
            first += batch.num_rows
        if read:
            chunks = pa.Table.from_batches(read)
            for (asked, _, _), held in zip(questions, best):
                row, nth = np.nonzero(held.chunks >= 0)
                hits = chunks.take(pa.array(held.chunks[row, nth]))
                yield from hits.add_column(0, "query_id", pa.array(asked[row])).append_column("score", pa.array(held.scores[row, nth])).combine_chunks().to_batches()

    return run


def search(index: BM25Index, queries: DataFrame, k: int = 6, k1: float = 1.5, b: float = 0.75,
           id_col: str = "query_id", text_col: str = "query_text",
           max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Top k chunks per query with a text: (query_id, chunk_id, score, rank), ties in corpus order."""
    spark = queries.sparkSession
    forward = index.forward
    if forward is None:
        forward = index.postings.groupBy("chunk_id", *CORPUS_ORDER, "len").agg(
            F.collect_list(F.struct("term", "tf")).alias("terms"))
    asked = queries.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("query_id")).distinct()
    weights = _weights(index, queries, id_col, text_col)
    # one number for both columns of the corpus order
    step = (forward.agg(F.max("chunk_no")).first()[0] or 0) + 1
    place = F.col("doc_order") * F.lit(step).cast("long") + F.col("chunk_no")
    mean_len = float(index.terms.select("mean_len").first()["mean_len"] or 1.0) if not index.terms.isEmpty() else 1.0
    n_blocks = max(1, math.ceil((weights.count() + asked.count()) * 64 / max_broadcast_bytes))
    scored = spark.createDataFrame([], "query_id long, chunk_id string, doc_order long, chunk_no int, score double")
    for block in range(n_blocks):
        own = F.pmod(F.hash("query_id"), F.lit(n_blocks)) == block
        ids = np.sort(asked.where(own).toPandas()["query_id"].to_numpy(dtype=np.int64))
        if len(ids):
            shared = spark.sparkContext.broadcast(_question_blocks(ids, weights.where(own).toPandas()))
            by_length = forward.select("chunk_id", *CORPUS_ORDER, "len", "terms", place.alias("place")).sortWithinPartitions("len", "place")
            scored = scored.union(by_length.mapInArrow(
                _score(shared, mean_len, k, k1, b), scored.schema))
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), *[F.col(c).asc() for c in CORPUS_ORDER])
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("query_id").alias(id_col), "chunk_id", "score", F.col("rank").cast("int").alias("rank"))
    )
