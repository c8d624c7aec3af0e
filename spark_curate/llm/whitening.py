"""Whitening of embeddings by an exact covariance, counted on bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored, with_arrow_columns
from spark_curate.llm.vectors import as_matrix, is_finite, usual_length

#: Entries become whole numbers: steps of 1/64 above an origin.
STEPS = 64
ORIGIN = 1_000_000

#: Entries beyond this bound count as the bound, so that they stay whole numbers.
LARGEST = 2.0**40


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` distinct vectors, their ``sums``, and one scaled component per column."""

    n: int
    sums: list[int]
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """``n`` times the distance of every point from the mean, exactly."""
        mean = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        apart = points - mean
        bound = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        kind = np.int64 if len(self.sums) * bound**2 < 2**63 else object
        return apart.astype(kind) * self.n - rest

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.components


def grid_points(df: DataFrame, vector: str, points: str = "points") -> DataFrame:
    """Add every vector as whole numbers; rows whose vector is null or not finite are left out.

    Vectors of another length than most are left out too.
    """
    usable = df.where(is_finite(vector))
    length = usual_length(usable, vector)
    bounded = F.transform(vector, lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)))
    return usable.where(F.size(vector) == length).withColumn(
        points, F.transform(bounded, lambda c: F.floor(c * STEPS) + ORIGIN))


def bit_plane_products(points: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of every two columns.

    Each column is shifted to start at 0 and cut into bit planes, packed across rows. Two planes have
    as many common ones as their AND has bits; weighted by the planes' powers of two these counts add
    up to the products of the shifted columns, and the shift is then taken back.
    """
    rows, columns = points.shape
    low = points.min(axis=0)
    shifted = (points - low).astype(np.uint64)
    n_planes = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((n_planes * columns, -(-rows // 64) * 8), np.uint8)
    for b in range(n_planes):
        bits = ((shifted >> np.uint64(b)) & np.uint64(1)).astype(np.uint8)
        planes[b * columns:(b + 1) * columns, :-(-rows // 8)] = np.packbits(bits, axis=0).T
    words = planes.view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for p, plane in enumerate(words):
        common[p, p:] = np.bitwise_count(words[p:] & plane).sum(axis=1, dtype=np.int64)
    common = np.triu(common) + np.triu(common, 1).T
    kind = np.int64 if 2 * n_planes + rows.bit_length() < 62 else object
    products, sums = np.zeros((columns, columns), kind), np.zeros(columns, kind)
    for a in range(n_planes):
        here = slice(a * columns, (a + 1) * columns)
        sums += np.diag(common[here, here]).astype(kind) << a
        for b in range(n_planes):
            products += common[here, b * columns:(b + 1) * columns].astype(kind) << (a + b)
    low, sums = low.astype(object), sums.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def exact_products(points: DataFrame, length: int) -> np.ndarray:
    """Sums of products over a whole column of whole-number vectors, with a column of ones appended.

    The last column so holds the sums, and its last entry the number of rows. Tasks return one number for
    every two columns, which are added up before they reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                matrix = as_matrix(batch.column(0), length)
                total = total + bit_plane_products(np.column_stack([matrix, np.ones(len(matrix), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(length + 1)
            values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "v"])

    whole = np.zeros((length + 1, length + 1), object)
    for i, j, v in points.mapInArrow(run, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v")).collect():
        whole[i, j] = whole[j, i] = int(v)
    return whole


def fit_whitening(points: DataFrame, column: str = "points", most: int = 16) -> Whitening | None:
    """Components of the distinct vectors in ``column``, the ones that explain most first.

    The covariance is centred while its entries are whole numbers and is rounded once. Directions in
    which the vectors do not vary have no component, so fewer than ``most`` may come back. None means
    that no vector varies at all.
    """
    distinct = stored(points.select(column).distinct(), "distinct_points")
    length = usual_length(distinct, column)
    products = exact_products(distinct, length)
    n, sums = products[-1, -1], products[-1, :-1]
    if not n:
        return None
    covariance = ((n * products[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > max(values.max(), 0) * length * np.finfo(float).eps][:most]
    if not len(order):
        return None
    fitted = Whitening(n, list(sums), vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance))
    return Whitening(n, fitted.sums, fitted.components, fitted.explained, _identity_error(distinct, fitted))


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    length, k = fitted.components.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            made = fitted.whitened(fitted.centred(as_matrix(batch.column(0), length)))
            made = np.column_stack([made, np.ones(len(made))])
            total += made.T @ made
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "v"])

    cells = distinct.mapInArrow(run, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).orderBy("cell").collect()
    total = np.array([c["v"] for c in cells]).reshape(k + 1, k + 1) / fitted.n
    means = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(means, means) - np.eye(k)).max())


def whiten(points: DataFrame, fitted: Whitening, column: str = "points") -> DataFrame:
    """Add ``whitened``, one number per component, and ``deviation``, the exact squared distance from the mean.

    The deviation is that of ``n`` times the vector, as a whole number.
    """
    length = len(fitted.sums)

    def compute(batch: pa.RecordBatch) -> list:
        centred = fitted.centred(as_matrix(batch.column(column), length))
        deviation = pa.array([Decimal(int(v)) for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
        made = fitted.whitened(centred)
        ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
        return [deviation, pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))]

    return with_arrow_columns(points, "deviation decimal(38,0), whitened array<double>", compute)
