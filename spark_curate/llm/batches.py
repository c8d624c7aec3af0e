"""Shared plumbing: columns computed batch by batch in Arrow, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spark_curate.session import Workspace


#: Rows turned into Python objects at once; a Spark batch holds up to 10,000.
ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS))


def with_batch_columns(df: DataFrame, reads: list[str], adds: str, compute: Callable[..., list]) -> DataFrame:
    """Add the columns ``adds`` (a DDL schema) that ``compute`` makes from the columns ``reads``.

    ``compute`` gets one Python list per column read and returns one list per column added.
    Spark bounds a batch by rows and bytes, so memory does not depend on the table's size.
    Other columns pass through; one that bears an added name is replaced.
    """
    added = StructType.fromDDL(adds)
    names = {f.name.lower() for f in added}
    kept = [f.name for f in df.schema if f.name.lower() not in names]
    schema = StructType([f for f in df.schema if f.name in kept] + list(added))
    types = [_arrow_type(f.dataType.typeName()) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = compute(*(batch.column(c).to_pylist() for c in reads))
            arrays = [batch.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + [f.name for f in added])

    return df.mapInArrow(run, schema)


def _arrow_type(name: str) -> pa.DataType | None:
    return {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "binary": pa.binary(),
            "boolean": pa.bool_(), "double": pa.float64(),
            "array": pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))}[name]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the cluster's shared folder and read it back.

    The result no longer depends on the executors that computed it.
    """
    spark = df.sparkSession
    path = Workspace(spark).staging(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_arrow_columns(df: DataFrame, adds: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Add the columns ``adds`` (a DDL schema) that ``compute`` makes from whole Arrow batches.

    Other columns pass through; one that bears an added name is replaced.
    """
    added = StructType.fromDDL(adds)
    names = {f.name.lower() for f in added}
    kept = [f.name for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(c) for c in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(arrays, names=kept + [f.name for f in added])

    return df.mapInArrow(run, StructType([f for f in df.schema if f.name in kept] + list(added)))


def runs_of_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys``, from rows sorted by them; a run may span batches.

    The keys must be integers that are never null. One run has to fit in memory.
    """
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((table[:, 1:] != table[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if waiting and (table[:, 0] != last).any():
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
        last = table[:, -1]
    if waiting:
        yield pa.Table.from_batches(waiting)
