"""Connected components of a table of links, by repeated hooking to the lowest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import saved


def lowest_reachable(links: DataFrame) -> DataFrame:
    """Map every node that has a link to the lowest node it can reach.

    ``links`` has two columns of the same orderable type, in either order;
    nulls and self-links are ignored.  Returns ``node, lowest``; nodes without
    links are absent.

    Each round links all neighbours of a node to the lowest of them, which
    halves the distances, until only stars are left.  The links stay a
    distributed table; no round holds a node's neighbours together.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lowest"))
                  .distinct(), "links")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.select("node", F.col("lowest").alias("other")).union(
            edges.select(F.col("lowest").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("lowest"))
        hooked = both.join(lowest, "node").select(F.col("other").alias("node"), "lowest")
        edges = saved(hooked.union(lowest).where("node > lowest").distinct(), "links")
    return edges.union(edges.select("lowest", "lowest").distinct())


def _summary(edges: DataFrame) -> tuple:
    """Count and hash sum: equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "lowest").cast("decimal(38,0)"))).first())
