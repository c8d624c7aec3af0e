"""Near-duplicate embeddings, found through inverted lists of their nearest reference points."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import runs_of_rows, stored, with_arrow_columns
from spark_curate.llm.components import component_roots
from spark_curate.llm.vectors import as_matrix, is_finite, usual_length

#: Reference points that describe a vector, and how many of them it is listed under.
DESCRIBED = 8
LISTED = 3

#: Two vectors are compared if they share so many of the points that describe them.
SHARED = 2

#: Most reference points; about twice the square root of the number of vectors are used below that.
POINTS = 8192

#: Reference points are less alike than this, so that a dense group has few of its own.
APART = 0.8

#: Vectors of one list that are compared in one task; longer lists are dealt out in tiles.
TILE = 1024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Every row as a unit vector in double precision; large and tiny entries neither overflow nor vanish."""
    wide = vectors.astype(float)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def reference_points(distinct: DataFrame, n: int, length: int) -> np.ndarray:
    """A sample of the vectors, without those close to an earlier one.

    The sample holds 2 * sqrt(n) vectors and ``POINTS`` at most, chosen by hash, so the driver gets no more.
    """
    most = min(POINTS, math.ceil(2 * math.sqrt(n)))
    sample = distinct.orderBy("key.a", "key.b").limit(most).select("vector").toArrow()
    chosen = np.empty((most, length))
    count = 0
    for point in unit_rows(as_matrix(sample.column(0), length)):
        if not count or (chosen[:count] @ point).max() < APART:
            chosen[count] = point
            count += 1
    return chosen[:count]


def describe(distinct: DataFrame, points: np.ndarray, length: int) -> DataFrame:
    """Add ``nearest``: the numbers of the nearest reference points, the nearest first."""
    many = min(DESCRIBED, len(points))

    def compute(batch: pa.RecordBatch) -> list:
        order = np.empty((batch.num_rows, many), np.int32)
        vectors = unit_rows(as_matrix(batch.column("vector"), length))
        for start in range(0, len(vectors), 1024):
            likeness = vectors[start:start + 1024] @ points.T
            order[start:start + 1024] = np.argsort(-likeness, axis=1, kind="stable")[:, :many]
        ends = np.arange(len(order) + 1, dtype=np.int32) * many
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(order.ravel()))]

    return with_arrow_columns(distinct, "nearest array<int>", compute)


def count_links(described: DataFrame, least: float, length: int) -> DataFrame:
    """(node, other, links): vectors linked to ``node``, copies included, and some of them by name.

    Vectors meet in the lists of their nearest reference points, within a label. Those that share enough
    points are compared in full. A pair that meets in several lists counts in the first of them. A long
    list is split into parts and every two parts meet in one task. A task returns each vector's number
    of links and just enough links to connect what it found, not all pairs.
    """
    lists = described.withColumn("point", F.explode(F.slice("nearest", 1, LISTED)))
    sizes = lists.groupBy("label", "point").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = (lists.join(sizes, ["label", "point"])
             .withColumn("list", F.xxhash64("label", "point")).withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("row", F.least("part", "other")).withColumn("column", F.greatest("part", "other")))
    keys = ["list", "point", "row", "column"]
    tiles = (dealt.select(*keys, "part", "node", "copies", "nearest", "vector")
             .repartition(*keys).sortWithinPartitions(*keys))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs_of_rows(batches, keys):
            if tile.num_rows > 1:
                yield _tile_links(tile, least, length)

    return tiles.mapInArrow(compare, "node long, other long, links long")


def _tile_links(tile: pa.Table, least: float, length: int) -> pa.RecordBatch:
    """Links of one tile: a count for every linked vector, and the links of a spanning forest."""
    nodes, copies, part = (tile.column(c).to_numpy() for c in ("node", "copies", "part"))
    point, row, column = (tile.column(c)[0].as_py() for c in ("point", "row", "column"))
    vectors = unit_rows(as_matrix(tile.column("vector"), length))
    nearest = tile.column("nearest").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    linked = _shared(nearest) >= SHARED
    linked &= vectors @ vectors.T >= least
    listed = nearest[:, :LISTED]
    linked &= _shared(np.where(listed < point, listed, -1)) == 0  # met in an earlier list
    if row != column:
        linked &= part[:, None] != part
    np.fill_diagonal(linked, False)
    links = linked @ copies.astype(float)
    found = np.flatnonzero(links)
    first = _first_reached(linked)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[found]), pa.array(nodes[first[found]]), pa.array(links[found].astype(np.int64))], names=["node", "other", "links"])


def _shared(numbers: np.ndarray) -> np.ndarray:
    """How many numbers every two rows have in common; -1 stands for none."""
    values, place = np.unique(numbers, return_inverse=True)
    marks = np.zeros((len(numbers), len(values)), np.float32)
    marks[np.arange(len(numbers))[:, None], place.reshape(numbers.shape)] = 1
    if values[0] == -1:
        marks[:, 0] = 0
    return marks @ marks.T


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For every member the first one that links lead to."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] < 0:
            wave = np.array([start])
            while len(wave):
                first[wave] = start
                wave = np.flatnonzero(linked[wave].any(axis=0) & (first < 0))
    return first


def alone(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))


def near_duplicate_vectors(df: DataFrame, least: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id) of every row.

    Vectors of one label are linked if their cosine is at least ``least``. ``n_links`` counts the other rows
    linked directly, and ``component_id`` is the smallest id that links lead to, the row's own included.
    Rows without a label, and vectors that are null, zero, not finite or of another length than most, link
    with nothing. The search is approximate: it misses pairs that share too few reference points.
    """
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = is_finite("vector") & F.col("label").isNotNull() & F.coalesce(F.exists("vector", lambda c: c != 0), F.lit(False))
    length = usual_length(rows.where(usable), "vector")
    key = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "label", "vector").alias("b"))
    keyed = rows.withColumn("key", F.when(usable & (F.size("vector") == length), key))
    alike = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = stored(alike.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    n = distinct.count()
    if not n:
        return alone(rows)
    points = reference_points(distinct, n, length)
    links = stored(count_links(describe(distinct, points, length), least, length), "vector_links")
    roots = component_roots(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (distinct.select("key", "node", "copies", "first").join(counts, "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(named, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return keyed.join(found, "key").select("vec_id", "n_links", "component_id").union(alone(keyed.where("key IS NULL")))
