"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its smallest known
neighbour to its larger neighbours, then to its smaller ones.  The links turn
into stars around the smallest node of each component after a number of passes
that grows with the logarithm of the number of nodes.  A node with very many
links costs one row per link, never a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.llm.tables import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every node other than the smallest of its component.

    ``component`` is that smallest node.  Links to NULL or to the node itself are ignored.
    """
    big, small = F.greatest(a, b), F.least(a, b)
    now = _pass(links.where(F.col(a) != F.col(b)).select(big.alias("u"), small.alias("v")))
    seen = None
    while (state := _state(now)) != seen:
        seen = state
        if not state[0]:
            break
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        now = _pass(larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(least.select("u", F.col("m").alias("v"))))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _pass(links: DataFrame) -> DataFrame:
    return stored(links.distinct(), "components")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum("v")).first())
