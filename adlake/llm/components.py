"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlake.llm.storage import written


def components(links: DataFrame, work: str) -> DataFrame:
    """For each item that has a link the smallest item reachable from it: (item, component).

    `links` has a and b. Alternating steps hook larger neighbours, then smaller ones, to each item's smallest
    neighbour until nothing changes; every step is a written table, and none gathers an item's neighbours.
    """
    edges = written(_directed(links.filter("a != b")), work, "links-0")
    step, before = 0, None
    while True:
        step += 1
        # Larger neighbours of each item go to its smallest neighbour, or to itself.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Read from a table, the join can split the links of an item that has very many.
        low = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), work, f"low-{step}")
        large = _directed(both.filter("b > a").join(low, "a").select("b", "low").toDF("a", "b"))
        # Each item and its smaller neighbours go to the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("b", "low").toDF("a", "b").union(low.toDF("a", "b"))
        edges = written(_directed(small), work, f"links-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )


def _directed(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger item to its smaller one."""
    return pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
