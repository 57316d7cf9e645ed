"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.relational import materialize

#: A node with over one in so many links is a hub; so there are at most twice as many hubs.
HUB_LINKS = 1000


def _with_least(rows: DataFrame, links: int) -> DataFrame:
    """Add to each row (a, b) the smallest b of its a as ``m``.

    Rows of hubs are dealt to tasks by their b and get ``m`` from a broadcast table of
    at most 2 * HUB_LINKS rows, so no task receives all neighbours of a hub.
    """
    least = rows.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hubs = least.where(F.col("n") * HUB_LINKS > links).select("a", F.col("m").alias("_hub"))
    rows = rows.join(F.broadcast(hubs), "a", "left")
    rows = rows.withColumn("_key", F.when(F.col("_hub").isNull(), F.col("a")).otherwise(F.xxhash64("b")))
    rows = rows.join(least.select(F.col("a").alias("_key"), "m"), "_key", "left")
    return rows.select("a", "b", F.coalesce("_hub", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) as one row (node, root) per node that isn't the smallest of its component.

    Each round hangs the neighbours of a node on the smallest of them, first the larger
    ones, then the smaller ones, until every component is a star. Rounds grow with the
    logarithm of the longest chain; each is written once and read back.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both, state[0]).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smaller = _with_least(larger, state[0]).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(smaller.select("e.*").where("a <> b").distinct())
