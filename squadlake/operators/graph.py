"""Connected components, found with joins and aggregations.

Links are rewired in rounds until every node points at the smallest node it can reach: first each
node's larger neighbours are linked to its smallest neighbour, then its smaller ones (the alternating
"large star, small star" scheme). The number of rounds grows with the logarithm of the longest chain.
Each round is stored in the shared folder, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.session import new_work_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as stored, and a mark that changes if they change."""
    path = new_work_dir(links.sparkSession, "component-links")
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.hash("b", "a").cast("long")))
    return links, tuple(mark.first())


def link_components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs (a, b) of linked nodes. Returns (node, component) for every linked node;
    ``component`` is the smallest node that can be reached, through chains of any length.

    Pairs may repeat and stand in either order. Pairs with a NULL or twice the same node link nothing.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("ok"))
    links, mark = _stored(pairs.where("ok").select("a", "b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        small = small.select(F.col("l.a").alias("a"), F.col("l.m").alias("b")).where("a != b").distinct()
        links, now = _stored(small)
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(memberships: DataFrame, node: str = "team_id", via: str = "player_id") -> DataFrame:
    """``memberships`` holds (node, via) pairs. Returns (node, component, size) for every node that
    shares a ``via`` value with another node; ``component`` is the smallest node id in its component.

    Each ``via`` value links its nodes to the smallest of them, so k nodes make k links, not k^2.
    """
    pairs = memberships.select(F.col(node).alias("a"), F.col(via).alias("via")).distinct()
    links = pairs.join(pairs.groupBy("via").agg(F.min("a").alias("b")), "via").select("a", "b")
    found = link_components(links)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias(node), "component", "size")
