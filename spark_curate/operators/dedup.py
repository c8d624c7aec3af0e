"""Deduplication that survives hot keys.

Both operators are aggregations, not windows: ``min`` of a struct led by the
order column picks the survivor, and Spark folds it map-side before the
shuffle, so a key that holds a third of all rows (null ids, for example) is
reduced to one row per map task instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.schema import FIELDS


def dedup_by_key(df: DataFrame, keys=("request_id",), order_by: str = "row_seq", columns=None) -> DataFrame:
    """One row per key (nulls form one group): the row with the smallest ``order_by``, unchanged."""
    columns = list(columns or [c for c in df.columns])
    rest = [c for c in columns if c != order_by]
    first = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*[F.col(f"_first.{c}").alias(c) for c in columns])


def dedup_exact(df: DataFrame, columns=FIELDS, order_by: str = "row_seq") -> DataFrame:
    """One row per group of rows equal in ``columns`` (null equals null), with the smallest ``order_by``."""
    return df.groupBy(*columns).agg(F.min(order_by).alias(order_by)).select(order_by, *columns)
