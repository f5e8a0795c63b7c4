"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable), for every node with an edge.

    ``edges`` has two long columns. Each pass links every node's larger
    neighbours, then its smaller ones, to the smallest of them, until only
    stars are left; a chain of n nodes takes about log2(n) passes. A node with
    very many edges is summed up before each shuffle, and its joins can be
    split. Every pass is written below ``spark.checkpoint.dir``.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    first, second = edges.columns
    pairs = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a <> b")
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        pairs.distinct().write.parquet(path)
        pairs = spark.read.parquet(path)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, step = state, step + 1
        pairs = _link_smaller(_link_larger(pairs))


def _link_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
    linked = pairs.join(smallest, "a")
    return (
        linked.where("b <> m")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(smallest.select("a", F.col("m").alias("b")))
    )
