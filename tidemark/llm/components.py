"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def _state(links: DataFrame) -> tuple:
    """A digest that changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for the nodes in ``links(a, b)``: the smallest node of each one's component.
    The roots themselves have no row.

    Links are rewired in rounds until each node points at its root: first every node hands its
    larger neighbours to its smallest one, then its smaller ones.  Rounds grow with the logarithm
    of the number of nodes.  Each round's links are a table in the shared checkpoint folder.
    """
    now = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v"), "links")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        star = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        star = star.where("u != v").distinct()
        least = star.groupBy("u").agg(F.min("v").alias("least"))
        joined = star.join(least, "u")
        after = (
            joined.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v")))
            .distinct()
        )
        after = saved(after, "links")
        before, state, now = state, _state(after), after
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
