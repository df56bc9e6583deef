"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.session import cut_lineage


def _large_star(e: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour (or itself)."""
    both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): the smallest id that each linked node can reach; unlinked nodes are absent.

    The link table shrinks to stars whose centre is the root.  Each pass costs
    a few shuffles of the links, and the number of passes grows with the
    logarithm of the longest chain.  Every pass is written to the shared
    checkpoint folder.
    """
    e = cut_lineage(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now[0] == 0 or now == seen:
            return e.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                e.select(F.col("v"), F.col("v"))).distinct()
        seen = now
        e = cut_lineage(_small_star(_large_star(e).distinct()).distinct())
