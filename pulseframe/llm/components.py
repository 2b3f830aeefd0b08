"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: bigint); root is the smallest node that it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller ones are.
    Paths shrink by a factor each time, and no step gathers a node's
    neighbours in one place: a hub is reduced before the shuffle and its links
    meet it in a join that splits. Each round is stored, so plans stay short.
    """
    edges = stored(_oriented(links), "links")
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Every link once, from the larger node `a` to the smaller `b`."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return larger.where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(linked.unionByName(least.select("a", F.col("low").alias("b"))))
