"""Connected components of a link table, computed with joins and grouped minima.

Alternating "large star" and "small star" steps rewire every link towards the
smallest node that its end can see, until each component is a star around its
smallest node. A node with very many links only takes part in grouped minima
and in joins that adaptive execution can split; its links are never gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low <> least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, component)`` for every linked node but the smallest of each component.

    ``component`` is the smallest node that can be reached. Nodes that are
    absent (unlinked ones, and the smallest ones) are their own component.
    Links to itself and null ends are ignored; repeated links count once.
    """
    stars = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = _signature(stars)
    while before[0]:
        stars = staged(_small_star(_large_star(stars)), "links")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
