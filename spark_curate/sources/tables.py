"""Layer tables: overwrite, scan and schema-enforced append, guarded against overwriting their own input.

Plain Parquet has no transaction log, so two rules replace what a table format
would enforce: a write is refused before anything changes when its target holds a
file that its own plan reads (Spark would otherwise delete the input and then
fail), and an append is checked against the stored schema first, because a
Parquet append silently accepts extra columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OwnInputError(RuntimeError):
    """The target of a write holds files that the written DataFrame reads."""


class SchemaMismatchError(RuntimeError):
    """An appended batch does not fit the stored table's schema."""


def qualified_path(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """``path`` with its file system's scheme and host and without escapes, as Hadoop resolves it.

    ``encoded`` is for paths in URL form, as Spark lists input files.
    """
    jvm = spark._jvm
    found = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise OwnInputError when any input file of ``df`` is ``path`` or lies under it."""
    spark = df.sparkSession
    target = qualified_path(spark, path).rstrip("/") + "/"
    for f in df.inputFiles():
        if (qualified_path(spark, f, encoded=True) + "/").startswith(target):
            raise OwnInputError(f"refusing to overwrite {path}: the data being written reads {f}")


def table_overwrite(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the whole contents of the table at ``path``."""
    refuse_own_input(df, path)
    df.write.format(format).mode("overwrite").save(path)


def table_scan(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The table's current contents, with the schema it was written with."""
    return spark.read.format(format).load(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset."""
    table_overwrite(df, path, "parquet")


def stored_schema(spark: SparkSession, path: str, format: str = "parquet") -> T.StructType | None:
    """The schema of the table at ``path``; None if nothing is there. Any other failure to read it is raised."""
    try:
        return spark.read.format(format).load(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    return source == target or isinstance(source, T.NullType)


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Match columns by name: refuse extra or incompatible columns, null-fill missing ones."""
    have = {f.name: f.dataType for f in df.schema.fields}
    extra = [c for c in have if c not in target.fieldNames()]
    if extra:
        raise SchemaMismatchError(f"batch has columns the table lacks: {extra}")
    cols = []
    for f in target.fields:
        if f.name in have:
            if not _compatible(have[f.name], f.dataType):
                raise SchemaMismatchError(
                    f"column {f.name} is {have[f.name].simpleString()}, the table holds {f.dataType.simpleString()}"
                )
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_enforced(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Append ``df``; a batch that does not fit the stored schema raises and writes nothing."""
    target = stored_schema(df.sparkSession, path, format)
    if target is None:
        df.write.format(format).mode("append").save(path)
        return
    aligned = align_to_schema(df, target)
    refuse_own_input(aligned, path)
    aligned.write.format(format).mode("append").save(path)


# A split layer keeps its rows in folders by key: how many parts there are, and which one a folder holds.
SPLIT_COLUMNS = ["split_of", "split_no"]
SPLIT_FIELDS = [T.StructField(c, T.IntegerType()) for c in SPLIT_COLUMNS]


def _split(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Rows with their part; those without a key are dealt by all their values, so they don't pile up in one part."""
    dealt_by = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*df.columns))
    return df.withColumns({"split_of": F.lit(parts), "split_no": F.pmod(dealt_by, F.lit(parts)).cast("int")})


def _write_parts(df: DataFrame, path: str, mode: str) -> None:
    # rebalancing brings each part together, but leaves a very large one with several tasks
    (df.hint("rebalance", "split_no").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*SPLIT_COLUMNS).parquet(path))


def write_split(df: DataFrame, path: str, key: str, parts: int) -> None:
    """Replace the layer at ``path``, split by ``key`` into ``parts``; choose as many as keep one below a few hundred MB."""
    refuse_own_input(df, path)
    _write_parts(_split(df, key, parts), path, "static")


def scan_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a split layer, which may have none."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def update_split(source: DataFrame, path: str, key: str, staging: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Apply ``merge(stored rows, source)`` to a split layer, reading and rewriting only the parts that ``source`` touches.

    ``source`` has the layer's columns in its order, and ``merge`` drops no rows.  The new parts are
    written to ``staging`` first.  If ``merge`` fails, the layer is as before; if replacing the parts is
    interrupted, the staged ones are whole and can be written again.
    """
    spark = source.sparkSession
    stored = spark.read.schema(T.StructType([*source.schema.fields, *SPLIT_FIELDS])).parquet(path)
    some_row = stored.select("split_of").first()
    parts = some_row["split_of"] if some_row else 1
    touched = [r["split_no"] for r in _split(source, key, parts).select("split_no").distinct().collect()]
    if touched:
        merged = merge(stored.where(F.col("split_no").isin(touched)).drop(*SPLIT_COLUMNS), source)
        table_overwrite(_split(merged, key, parts), staging)
        _write_parts(table_scan(spark, staging), path, "dynamic")
