"""Connected components of links between rows, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import scratch_dir


def _star(links: DataFrame, least: DataFrame, keep_node: bool) -> DataFrame:
    """Link the far ends of a node's links to the smallest node around it."""
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if keep_node:
        moved = moved.union(least.select("a", F.col("root").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for all ends of the links (two long columns).

    Two steps alternate until nothing changes: every node's larger neighbours are
    linked to the smallest node around it, then its smaller neighbours are. Both
    need a minimum per node, which is combined before the shuffle, and a join that
    can be split where one node has very many links. Each round is written to the
    shared scratch folder, so a lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, scratch_dir(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    before, number = None, 0
    while True:
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, number = state, number + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        links = _star(both.filter("b > a"), least, keep_node=True)
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = _star(links, least, keep_node=True)
