"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select("high", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("high").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def connect(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round ties every node to the smallest neighbour of its neighbours,
    alternately from the large and the small side, so chains shorten by half
    and links never outnumber those given. Rows where a equals b are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    while not _settled(edges):
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        # Larger neighbours of each node go to the smallest node near it ...
        star = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        # ... and then each node's smaller neighbours, and the node, to the smallest of them.
        smallest = star.groupBy("high").agg(F.min("low").alias("least"))
        star = star.join(smallest, "high")
        edges = (
            star.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(star.select("high", F.col("least").alias("low")))
            .where("high != low")
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
