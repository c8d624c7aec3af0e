"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_curate.llm.batches import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); the root is the component's smallest node.

    Each round first links all larger neighbours of a node to its smallest neighbour, then all
    smaller ones, until every node is linked to its root alone. Rounds grow with the logarithm of
    the nodes. Every round is stored, so a lost executor costs one round at most. Links are shuffled
    and never broadcast, so what the driver holds does not grow with them.
    """
    flat = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := _signature(flat)) != before:
        before = now
        both = flat.union(flat.select(F.col("root"), F.col("node")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.hint("merge").join(nearest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.hint("merge").join(least, "node")
        flat = stored(smaller.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
                      .union(least.select("node", "least")).distinct(), "links")
    return flat


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
