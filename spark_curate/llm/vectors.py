"""What the embedding operators take as a vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether the vector has entries and all of them are finite numbers; false for null."""
    entries = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(entries & (F.size(vector) > 0), F.lit(False))


def usual_length(df: DataFrame, vector: str) -> int:
    """The commonest number of entries, the larger one on ties; 0 for an empty table."""
    row = df.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """One row per vector; all vectors have ``length`` entries and none is null."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
