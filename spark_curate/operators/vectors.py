"""The vector collection, exact and approximate nearest-neighbour search, and k-means cells.

Exact search is a per-partition matrix product: the question vectors are
broadcast in blocks whose size is checked against ``max_broadcast_bytes``, each
task multiplies its chunk vectors against the block with NumPy (Arrow batches in,
only each question's k best chunks out), and a window limit picks the final k.
No (question, chunk) pair table is ever materialized.

Approximate search partitions the collection into k-means cells, sends each
question only to the cells nearest to it, and rescoring is exact, so every
returned score is the true cosine similarity.  Large cells are split across
several tasks by salting, so one dominant cell does not serialize the search.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_curate.operators.best import Best, reaching, slices

# Executors run this module's task functions without importing the package:
# they are pickled by value along with the code they call.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
QUERY_SUB_BLOCK, CHUNK_SUB_BLOCK = 512, 1024  # compared at once in one task


def unit_scaled(embedding):
    """The vector divided by its Euclidean length, as float; null for a zero or null vector."""
    norm = F.sqrt(F.aggregate(embedding, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x))

    def scaled(length):
        return F.when(length > 0, F.transform(embedding, lambda x: (x / length).cast("float")))

    # a lambda binds its argument, so that the length is computed once and not for every entry
    return F.get(F.transform(F.array(norm), scaled), 0)


def vector_index(chunks: DataFrame, vectors: DataFrame) -> DataFrame:
    """(chunk_id, doc_id, text, embedding): each chunk with its latest non-null stored vector, unit-scaled.

    The latest vector per chunk (by indexed_at, then vec_id) is picked by an
    aggregation with map-side combining, then joined to the chunks.
    """
    latest = (
        vectors.where(F.col("embedding").isNotNull())
        .groupBy("chunk_id")
        .agg(F.max(F.struct("indexed_at", "vec_id", "embedding")).alias("v"))
        .select("chunk_id", unit_scaled(F.col("v.embedding")).alias("embedding"))
        .where(F.col("embedding").isNotNull())
    )
    return chunks.select("chunk_id", "doc_id", "text").join(latest, "chunk_id")


def cosine(a, b):
    """Cosine similarity of two array columns in double precision."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0).cast("double"), lambda s, v: s + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x))
    return dot / (na * nb)


def _matrix(series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series]) if len(series) else np.zeros((0, 0))


def _normalize(m: np.ndarray):
    norms = np.linalg.norm(m, axis=1)
    ok = norms > 0
    out = np.zeros_like(m)
    out[ok] = m[ok] / norms[ok, None]
    return out, ok


CANDIDATE_SCHEMA = "query_id long, chunk_id string, score double"


def collect_query_blocks(queries: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                         id_col: str = "query_id", vec_col: str = "embedding"):
    """Question vectors in driver-side blocks of at most ``max_bytes`` each (ids, unit vectors)."""
    usable = queries.where(F.col(vec_col).isNotNull()).select(id_col, vec_col)
    stats = usable.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vec_col)).alias("d")).first()
    n, d = int(stats["n"]), int(stats["d"] or 0)
    if n == 0:
        return []
    per_row = max(1, d * 8 + 16)
    n_blocks = max(1, math.ceil(n * per_row / max_bytes))
    blocks = []
    for b in range(n_blocks):
        part = usable if n_blocks == 1 else usable.where(F.pmod(F.hash(id_col), F.lit(n_blocks)) == b)
        pdf = part.toPandas()
        if len(pdf) == 0:
            continue
        mat, ok = _normalize(_matrix(pdf[vec_col]))
        blocks.append((pdf[id_col].to_numpy(dtype=np.int64)[ok], mat[ok]))
    return blocks


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Final top k per query: score rounded to 6 decimals descending, then chunk_id ascending."""
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), F.col("chunk_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", "chunk_id", "score", F.col("rank").cast("int").alias("rank"))
    )


def _nearest(shared: Broadcast, k: int):
    """A task function that returns each question's ``k`` most similar chunks of the task, whose rows come by chunk id.

    With ``by_cell``, a chunk is compared only with the questions that probe its cell.
    Products in single precision only rule out chunks that cannot be among the best; the others are
    scored in double precision.
    """

    def run(batches):
        qids, qmat, by_cell = shared.value
        single, held = qmat.astype(np.float32), Best(len(qmat), k)
        slack = (qmat.shape[1] + 8) * 2.0 ** -22  # more than single precision can be off for unit vectors
        read, first = [], 0
        for batch in slices(batches, CHUNK_SUB_BLOCK):
            read.append(batch.column("chunk_id"))
            mat, ok = _normalize(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1))
            cells = np.zeros(len(mat)) if by_cell is None else batch.column("cell_id").to_numpy()
            for cell in np.unique(cells[ok]):
                members = np.flatnonzero(ok & (cells == cell))
                exact = mat[members]
                rough = exact.astype(np.float32).T
                asking = np.arange(len(qmat)) if by_cell is None else by_cell[int(cell)]
                for block in (asking[i:i + QUERY_SUB_BLOCK] for i in range(0, len(asking), QUERY_SUB_BLOCK)):
                    least = held.to_beat(block)
                    row, chunk = reaching(single[block] @ rough, (least - slack).astype(np.float32))
                    scores = np.einsum("ij,ij->i", qmat[block[row]], exact[chunk])
                    better = scores >= least[row]
                    numbers = first + members[chunk[better]]
                    held.offer(block[row[better]], scores[better], numbers, numbers)
            first += batch.num_rows
        if read:
            row, nth = np.nonzero(held.chunks >= 0)
            hits = pa.chunked_array(read).take(pa.array(held.chunks[row, nth])).combine_chunks()
            found = pa.RecordBatch.from_arrays([pa.array(qids[row]), hits, pa.array(held.scores[row, nth])], names=["query_id", "chunk_id", "score"])
            yield from (found.slice(i, 10_000) for i in range(0, found.num_rows, 10_000))

    return run


def knn_exact(collection: DataFrame, queries: DataFrame, k: int = 6,
              max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """The k chunks most similar to each question vector: (query_id, chunk_id, score, rank)."""
    spark = collection.sparkSession
    parts = []
    for qids, qmat in collect_query_blocks(queries, max_broadcast_bytes):
        bq = spark.sparkContext.broadcast((qids, qmat, None))

        # by chunk id, so that a later chunk loses every tie
        parts.append(collection.where(F.col("embedding").isNotNull()).select("chunk_id", "embedding").sortWithinPartitions("chunk_id")
                     .mapInArrow(_nearest(bq, k), CANDIDATE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], "query_id long, chunk_id string, score double, rank int")
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    return rank_candidates(cands, k)


# k-means cells


def _assign(centers: np.ndarray, mat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest center by squared Euclidean distance, ties to the lower cell id."""
    d2 = (mat * mat).sum(1)[:, None] - 2 * mat @ centers.T + (centers * centers).sum(1)[None, :]
    cell = np.argmin(d2, axis=1)
    return cell, d2[np.arange(len(cell)), cell]


def _lloyd_step(vectors: DataFrame, centers: np.ndarray):
    """One assignment pass: per cell (count, sum), and the point farthest from its center."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast(centers)
    k, d = centers.shape

    def run(batches):
        c = bc.value
        sums = np.zeros((k, d))
        counts = np.zeros(k, dtype=np.int64)
        far, far_vec = -1.0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            m = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            cell, dist = _assign(c, m)
            sums += np.stack([np.bincount(cell, weights=m[:, i], minlength=k) for i in range(d)], axis=1)
            counts += np.bincount(cell, minlength=k)
            i = int(np.argmax(dist))
            if dist[i] > far:
                far, far_vec = float(dist[i]), m[i]
        rows = [(int(j), int(counts[j]), sums[j].tolist(), None, None) for j in range(k) if counts[j] > 0]
        if far_vec is not None:
            rows.append((-1, 0, None, far, far_vec.tolist()))
        yield pa.RecordBatch.from_pylist([dict(zip(found.names, row)) for row in rows], schema=found)

    found = pa.schema([("cell_id", pa.int32()), ("n", pa.int64()), ("s", pa.list_(pa.float64())), ("far", pa.float64()),
                       ("far_vec", pa.list_(pa.float64()))])
    out = vectors.select("embedding").mapInArrow(
        run, "cell_id int, n long, s array<double>, far double, far_vec array<double>"
    ).toPandas()
    part = out[out.cell_id >= 0]
    sums = np.zeros((k, d))
    counts = np.zeros(k, dtype=np.int64)
    for cid, n, s in zip(part.cell_id, part.n, part.s):
        sums[cid] += np.asarray(s)
        counts[cid] += n
    fars = out[out.cell_id < 0]
    far_vec = None if fars.empty else np.asarray(fars.sort_values("far", ascending=False).far_vec.iloc[0])
    return counts, sums, far_vec


def kmeans_cells(vectors: DataFrame, k: int = 64, seed: int = 7, max_iter: int = 100, max_passes: int = 10_000) -> DataFrame:
    """(cell_id, centroid, members): a k-means fixed point over the ``embedding`` column.

    MLlib's KMeans (k-means|| initialisation, distributed Lloyd iterations) finds
    the cells; exact Lloyd passes then run until the assignment no longer changes,
    with ties to the lower cell id and empty cells re-seeded at the farthest point,
    so that every vector lies in its nearest cell and every centroid is its cell's mean.
    Only k partial sums per task reach the driver.  More vectors need more passes, so
    ``max_passes`` only guards against a search without end.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = vectors.sparkSession
    vecs = vectors.select(F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull()
    )
    k = min(k, vecs.select("embedding").distinct().limit(k).count())
    if k == 0:
        return spark.createDataFrame([], "cell_id int, centroid array<double>, members long")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(
        vecs.select(array_to_vector("embedding").alias("features"))
    )
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    if centers.shape[0] < k:
        extra = np.stack([np.asarray(r[0]) for r in vecs.distinct().limit(k).collect()])
        centers = np.vstack([centers, extra[: k - centers.shape[0]]])
    counts = None
    for _ in range(max_passes):
        counts, sums, far_vec = _lloyd_step(vecs, centers)
        empty = np.nonzero(counts == 0)[0]
        new = centers.copy()
        filled = counts > 0
        new[filled] = sums[filled] / counts[filled, None]
        if len(empty) and far_vec is not None:
            new[empty[0]] = far_vec
        moved = np.max(np.abs(new - centers)) if len(new) else 0.0
        centers = new
        if len(empty) == 0 and moved <= 1e-12:
            break
    else:
        raise RuntimeError(f"the cells still move after {max_passes} passes; raise max_passes")
    rows = [(int(i), centers[i].tolist(), int(counts[i])) for i in range(k)]
    return spark.createDataFrame(rows, "cell_id int, centroid array<double>, members long")


def sampled_cells(vectors: DataFrame, k: int = 64, sample: int = 20_000, passes: int = 15) -> DataFrame:
    """(cell_id, centroid): cells for approximate search, from k-means over at most ``sample`` vectors.

    The sample is chosen by hash of the chunk id, so it is the same in every run. Any cells give
    exact scores; better ones only let a search find more in as many probes.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("embedding").isNotNull()).orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(sample).select("embedding").toPandas()
    points = np.unique(_matrix(rows["embedding"]), axis=0)
    if not len(points):
        return spark.createDataFrame([], "cell_id int, centroid array<double>")
    centers = np.random.default_rng(7).permutation(points)[:k]
    for _ in range(passes):
        cell = _assign(centers, points)[0]
        held = np.bincount(cell, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, cell, points)
        centers = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centers)
    return spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cell_id int, centroid array<double>")


def with_members(cells: DataFrame, assigned: DataFrame) -> DataFrame:
    """Add ``members``, how many assigned rows each cell holds."""
    held = assigned.groupBy("cell_id").agg(F.count("*").alias("members"))
    return cells.join(held, "cell_id", "left").na.fill(0, ["members"])


def assign_cells(collection: DataFrame, cells: DataFrame) -> DataFrame:
    """Each collection row with the cell_id of its nearest centroid."""
    spark = collection.sparkSession
    pdf = cells.orderBy("cell_id").toPandas()
    centers = _matrix(pdf["centroid"])
    bc = spark.sparkContext.broadcast(centers)

    def run(batches):
        c = bc.value
        for part in batches:
            m = _matrix(part["embedding"])
            cell = _assign(c, m)[0] if m.shape[0] else np.zeros(0, dtype=np.int64)
            yield part.assign(cell_id=cell.astype("int32"))

    schema = collection.select("chunk_id", "embedding").schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return collection.select("chunk_id", "embedding").mapInPandas(run, f"{schema}, cell_id int")


def knn_approx(assigned: DataFrame, cells: DataFrame, queries: DataFrame, k: int = 6, n_probe: int = 28,
               max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """About the k nearest chunks per question, scoring only chunks in the question's n_probe nearest cells.

    Vectors are scored where they are stored and never shuffled, so a large cell is the work of as many
    tasks as its files have splits.
    """
    spark = assigned.sparkSession
    cpdf = cells.orderBy("cell_id").toPandas()
    centers = _matrix(cpdf["centroid"])
    n_cells = centers.shape[0]
    if not n_cells:
        return spark.createDataFrame([], "query_id long, chunk_id string, score double, rank int")
    parts = []
    for qids, qmat in collect_query_blocks(queries, max_broadcast_bytes):
        order = np.argsort(_assign_dist(centers, qmat), axis=1, kind="stable")
        members = cpdf["members"].to_numpy()
        # Probe n_probe cells, or more when they hold fewer than k chunks together.
        enough = np.argmax(np.cumsum(members[order], axis=1) >= k, axis=1) + 1
        depth = np.maximum(np.minimum(n_probe, n_cells), enough)
        probed = np.arange(n_cells)[None, :] < depth[:, None]
        by_cell = {c: np.nonzero(((order == c) & probed).any(axis=1))[0] for c in range(n_cells)}
        bq = spark.sparkContext.broadcast((qids, qmat, by_cell))
        parts.append(assigned.where(F.col("embedding").isNotNull()).select("cell_id", "chunk_id", "embedding")
                     .sortWithinPartitions("chunk_id").mapInArrow(_nearest(bq, k), CANDIDATE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], "query_id long, chunk_id string, score double, rank int")
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    return rank_candidates(cands, k)


def _assign_dist(centers: np.ndarray, mat: np.ndarray) -> np.ndarray:
    return (mat * mat).sum(1)[:, None] - 2 * mat @ centers.T + (centers * centers).sum(1)[None, :]
