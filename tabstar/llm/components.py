"""Connected components of a link table, kept in Spark from end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize


def _neighbours(links: DataFrame) -> DataFrame:
    """Every link in both directions, beside the smallest neighbour of its first node."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a")


def _star(links: DataFrame) -> DataFrame:
    """Link larger neighbours, then smaller ones, to the least node of each neighbourhood."""
    large = _neighbours(links).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    small = large.groupBy("a").agg(F.min("b").alias("least"))
    moved = large.join(small, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(small.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each pass shortens all paths to the smallest node, so the number of passes grows with the
    logarithm of the longest chain. Passes are checkpointed. Nodes without a link don't appear.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = materialize(_star(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
