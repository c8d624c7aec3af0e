"""Shards by jump consistent hashing, with a gapless place for every row inside its shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored

#: Most groups of one shard that are numbered on their own; bounds the table of offsets.
NUMBERING_GROUPS = 4096


def jump_shards(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, and among one more: a struct (shard, grown_shard).

    The key's own random sequence gives the shard counts at which it would move; the last one
    below the number of shards is its shard. So appending a shard moves only the rows that land
    in it, and no ring or table is kept. Null is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    step = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("grown_shard"), F.lit(0.0).alias("next"))

    def jump(at: Column, i: Column) -> Column:
        landed = at["next"].cast("int")
        uniform = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(float(1 << 31))
        return F.when(at["next"] > shards, at).otherwise(F.struct(
            F.when(at["next"] < shards, landed).otherwise(at["shard"]).alias("shard"),
            landed.alias("grown_shard"),
            F.least(F.floor((landed + 1) / uniform).cast("double"), F.lit(float(shards + 1))).alias("next")))

    # every jump goes up by one at least, so this many steps always suffice
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), step, jump)


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, which counts from 0 in each shard.

    Rows with equal keys share a shard. Slots are numbered in groups of input partition and
    shard and then shifted by the sizes of the groups before, so neither a large shard nor a
    frequent key is gathered in one task. Slots are unique and gapless; their order is free.
    """
    placed = df.withColumn("_jump", jump_shards(F.col(key), shards)).select(
        *[c for c in df.columns if c.lower() not in ("shard", "grown_shard", "slot")],
        F.col("_jump.shard").alias("shard"), F.col("_jump.grown_shard").alias("grown_shard"),
        (F.spark_partition_id() % NUMBERING_GROUPS).alias("_group"))
    # stored, as a recomputed partition could otherwise be numbered anew
    placed = stored(placed, "sharded")
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_group").agg(F.count("*").alias("_rows"))
               .select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    numbered = placed.withColumn(
        "_place", F.row_number().over(Window.partitionBy("shard", "_group").orderBy(F.xxhash64(key))) - 1)
    return (numbered.join(offsets, ["shard", "_group"])
            .withColumn("slot", F.col("_offset") + F.col("_place")).drop("_group", "_place", "_offset"))
