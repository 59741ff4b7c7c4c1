"""Connected components of links between rows, as repeated joins over edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.stored import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node but the smallest ones.

    ``edges`` has columns a and b.  In each turn every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise, until only
    stars around the smallest nodes are left.  The number of turns grows with the
    logarithm of the longest chain.
    """
    known = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links"
    )
    state = _state(known)
    while state[0]:
        both = known.union(known.select("component", "node"))
        # Written first, so that the rows of a node with many neighbours can be split between tasks.
        least = stored(both.groupBy("node").agg(F.least(F.min("component"), "node").alias("least")), "links-least")
        larger = both.filter("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = stored(larger.distinct(), "links-larger")
        smallest = larger.join(larger.groupBy("node").agg(F.min("component").alias("least")), "node")
        moved = smallest.select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        known = stored(moved.filter("node <> component").distinct(), "links")
        before, state = state, _state(known)
        if state == before:
            break
    return known
