"""Shards of near equal bytes from a k-d tree over text metadata.

A node of the tree is split at the weighted median of its widest dimension
until every leaf is one shard, so each shard covers a compact range of the
metadata.  Equal texts are one point of the tree and stay together, unless
they outweigh a tenth of a shard: then their rows are dealt into several points.

Medians are found by narrowing a histogram: each pass sums the bytes of 1024
ranges in each node and goes on inside the one that holds the median.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.operators.sequence import sequence_number
from wheelyard.session import cut_lineage

_BINS = 1024
_FINE = 0.002  # a range with this share of a node's bytes needs no further pass
_PLACES = 10 ** 12  # places among points of equal dimensions


def _medians(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, cut, cut_in): rows go left below ``cut``, and at it where ``cut_in``.

    ``nodes`` has total, goal (bytes for the left side) and the range lo .. hi of the key.
    """
    state = nodes.select("node", "total", "goal", "lo", "hi", F.lit(0).cast("long").alias("below"))
    done = None
    while True:
        along = (F.col("key") - F.col("lo")).cast("double") / F.greatest(F.col("hi") - F.col("lo"), F.lit(1)).cast("double")
        bins = F.least(F.lit(_BINS - 1), F.floor(along * _BINS))
        # one row for each node, and no more nodes than shards: points stay where they are and are summed first
        sums = points.join(F.broadcast(state), "node").where("key >= lo and key <= hi").groupBy(
            "node", "total", "goal", "below", bins.alias("bin")).agg(
            F.sum("bytes").alias("bytes"), F.min("key").alias("lo"), F.max("key").alias("hi"))
        upto = F.col("below") + F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        holds = sums.withColumn("upto", upto).where("upto >= goal").groupBy("node").agg(
            F.min(F.struct("bin", "total", "goal", "lo", "hi", "bytes", (F.col("upto") - F.col("bytes")).alias("below"))).alias("b")
        ).select("node", "b.*")
        holds = cut_lineage(holds)
        fine = (F.col("lo") == F.col("hi")) | (F.col("bytes") <= F.col("total") * _FINE)
        nearer = F.col("below") + F.col("bytes") - F.col("goal") <= F.col("goal") - F.col("below")
        found = holds.where(fine).select("node", F.when(nearer, F.col("hi")).otherwise(F.col("lo")).alias("cut"), nearer.alias("cut_in"))
        done = found if done is None else done.unionByName(found)
        state = holds.where(~fine).select("node", "total", "goal", "lo", "hi", "below")
        if state.isEmpty():
            return done


def kd_leaves(points: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """Add ``shard`` to points (dims, place, bytes): leaves of the tree from left to right.

    ``place``, from 0 to 10 ** 12 - 1, puts points of equal dimensions in order.
    """
    spread = points.agg(*[F.greatest(F.max(d).cast("double") - F.min(d), F.lit(1.0)).alias(d) for d in dims]).first()
    tree = points.withColumn("node", F.lit(0)).withColumn("leaves", F.lit(shards))
    depth = (shards - 1).bit_length()
    for _ in range(depth):
        # a node is named by its first shard and holds `leaves` shards
        open_nodes = tree.where("leaves > 1")
        widths = F.array(*[F.struct(((F.max(d).cast("double") - F.min(d)) / F.lit(float(spread[d] or 1))).alias("width"),
                                    F.lit(-i).alias("at")) for i, d in enumerate(dims)])
        widest = cut_lineage(open_nodes.groupBy("node").agg(
            F.sum("bytes").alias("total"), F.max("leaves").alias("n"), (-F.array_max(widths)["at"]).alias("dim")))
        key = F.element_at(F.array(*[F.col(d).cast("decimal(19,0)") for d in dims]), F.col("dim") + 1)
        key = (key * F.lit(_PLACES).cast("decimal(13,0)") + F.col("place")).cast("decimal(38,0)")
        keyed = open_nodes.join(F.broadcast(widest.select("node", "dim")), "node").select("node", key.alias("key"), "bytes")
        ranges = keyed.groupBy("node").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
        cuts = _medians(keyed, ranges.join(widest, "node").withColumn("goal", F.col("total") * F.floor(F.col("n") / 2) / F.col("n")))
        left = F.floor(F.col("leaves") / 2).cast("int")
        goes_left = (key < F.col("cut")) | ((key == F.col("cut")) & F.col("cut_in"))
        tree = cut_lineage(tree.join(F.broadcast(cuts.join(widest.select("node", "dim"), "node")), "node", "left").withColumn(
            "right", (F.col("leaves") > 1) & ~goes_left).select(
            *points.columns, F.when(F.col("right"), F.col("node") + left).otherwise(F.col("node")).alias("node"),
            F.when(F.col("leaves") == 1, 1).when(F.col("right"), F.col("leaves") - left).otherwise(left).alias("leaves")))
    return tree.withColumnRenamed("node", "shard").drop("leaves")


def shard_by_metadata(docs: DataFrame, dims: Mapping[str, Column], shards: int = 8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Shard and place of every row: (``id_col``, size, text_crc32, shard, slot).

    ``size`` is the UTF-8 bytes of the text plus 1; a null text has no bytes
    and the checksum 0.  ``dims`` are whole numbers from 0, taken from columns
    of ``docs``; null and negative values count as 0.  ``slot``
    numbers the rows of a shard from 0 without gaps.  Repeated rows keep a
    place each.
    """
    names = [f"dim{i}" for i in range(len(dims))]
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("checksum"),
        *[F.greatest(F.lit(0).cast("long"), c.cast("long")).alias(n)
          for n, c in zip(names, dims.values())]))
    total = rows.agg(F.sum("size")).first()[0] or 0
    point = ["checksum", "size", *names]
    heavy = rows.groupBy(*point).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).select(
        *point, F.when(F.col("n") > 1, F.ceil(F.col("bytes") / F.lit(max(1.0, total / shards / 10)))).otherwise(1).alias("pieces"))
    # only texts above a tenth of a shard have more than one piece: fewer than 10 * shards
    dealt = cut_lineage(rows.join(F.broadcast(heavy.where("pieces > 1")), point, "left").withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1)))).drop("pieces"))
    place = F.pmod(F.xxhash64("checksum", "piece"), F.lit(_PLACES))
    points = cut_lineage(dealt.groupBy(*point, "piece").agg(F.sum("size").alias("bytes")).withColumn("place", place))
    where = kd_leaves(points, names, shards).select(*point, "piece", "shard")
    parts = F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = cut_lineage(dealt.join(where, [*point, "piece"]).select(
        "id", "size", "checksum", "shard", F.pmod(F.xxhash64("id", F.lit(3)), parts).alias("part")))
    numbered = sequence_number(found, ["shard"], [F.col("part"), F.col("id")], "slot", [F.col("part")], "long")
    return numbered.select(F.col("id").alias(id_col), "size", F.col("checksum").alias("text_crc32"), "shard",
                           (F.col("slot") - 1).alias("slot"))
