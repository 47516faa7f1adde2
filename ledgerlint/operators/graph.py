"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every round links all neighbours of a node to the smallest of them, in turn
    for larger and for smaller neighbours, until nothing changes.  Each round is
    written, so its cost does not depend on the rounds before.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "links")
        df.distinct().write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    while True:
        both_ways = edges.unionAll(edges.select("b", "a"))
        near = both_ways.join(both_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "a")
        larger, _ = written(near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        near = larger.join(larger.groupBy("a").agg(F.min("b").alias("least")), "a")
        moved = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, now = written(moved.unionAll(near.select("a", F.col("least").alias("b"))).where("a != b"))
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(members.select("component", "component").distinct())
