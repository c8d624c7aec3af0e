from pyspark.sql import functions as F

from spark_curate.llm.sharding import assign_shards


def test_shards_are_even_and_growth_moves_rows_only_into_the_new_shard(spark):
    rows = assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), "doc_id", 10)
    sizes = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert sorted(sizes) == list(range(10))
    assert all(1800 < n < 2200 for n in sizes.values())
    moved = rows.where("shard != grown_shard")
    assert [r[0] for r in moved.select("grown_shard").distinct().collect()] == [10]
    assert 1600 < moved.count() < 2050
    again = assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), "doc_id", 11)
    assert again.join(rows, "doc_id").where(again["shard"] != rows["grown_shard"]).count() == 0


def test_slots_count_up_without_gaps_for_nulls_and_frequent_keys(spark):
    keys = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("key"),
                                    F.lit("x").alias("slot"), F.lit("y").alias("_rows"))
    found = assign_shards(keys.repartition(4), "key", 5)
    assert found.columns.count("slot") == 1
    assert found.count() == 5000
    for r in found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect():
        assert r["n"] == r["d"] == r["m"] + 1
    assert found.where("key = 7").select("shard").distinct().count() == 1
    assert found.where("key is null").select("shard").distinct().count() == 1


def test_one_shard_and_empty_table(spark):
    table = spark.range(5).withColumnRenamed("id", "doc_id")
    assert {r["shard"] for r in assign_shards(table, "doc_id", 1).collect()} == {0}
    assert assign_shards(table.limit(0), "doc_id", 3).count() == 0
