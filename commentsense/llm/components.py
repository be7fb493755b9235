"""Connected components of a large link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # A plain table, so that Spark can split the partition of a node with very many links.
    least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    beside = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), "least")
    return beside.unionByName(least).select("a", F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Links may repeat, point
    either way or join a node to itself; a node without another one is left
    out. Each round is written to the shared checkpoint folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = stored(_small_star(_large_star(links)).where("a != b").distinct(), "links")
