"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import cut


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour above a node on the node's lowest neighbour, or on the node itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbours(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and all its lower neighbours on the lowest of them. Links point from high to low."""
    low = _lowest_neighbours(links)
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the lowest node reachable, for every node with a link to another.

    ``links`` has two columns of one orderable type; direction, repeats, links
    to itself and links with a NULL end don't matter. Large-star and small-star
    steps alternate until the links form one star per component, which takes a
    number of steps that grows with the logarithm of the longest path. Each
    step holds at most as many links as the input.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a) != F.col(b)).distinct()
    links, before = cut(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        links, before = cut(_small_star(_large_star(links))), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
