"""Batch profiles: nulls per column and surplus rows and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.schema import FIELDS


def profile_table(df: DataFrame, columns=FIELDS) -> DataFrame:
    """One row per column: column_name, position, null_count, row_count, column_count.

    All counts come from one aggregate pass, then unpivot into rows.
    """
    cols = list(columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name",
        "e.position",
        "e.null_count",
        F.col("_rows").alias("row_count"),
        F.lit(len(cols)).alias("column_count"),
    )


def profile_duplicates(df: DataFrame, columns=FIELDS, key: str = "request_id") -> DataFrame:
    """surplus_rows (rows beyond the first of each whole-row group) and surplus_ids (same per key).

    Each is a two-level aggregation with map-side combining, so hot groups stay cheap.
    """
    rows = (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))
    )
    ids = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_ids"))
    )
    return rows.select("surplus_rows", ids.select("surplus_ids").scalar().alias("surplus_ids"))
