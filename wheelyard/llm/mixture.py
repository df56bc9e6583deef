"""Token budgets for a tree of sources, and the texts that fill them.

A total budget runs down a tree (domain, language, source) by target weights.
What a branch cannot fill goes to its siblings first, and only what all
siblings together cannot fill goes to the branches beside their parent.  Each
source then fills its budget with whole epochs of its texts and a prefix of
one more epoch, in an order drawn anew for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.session import cut_lineage

NONE = "(none)"  # stands for null in a level of the tree
_PART = 5000  # texts of a leaf that are put in order together


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _shared_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Divide ``budget`` of each parent among its children by weight, none above its ``cap``.

    Children are filled in the order in which a rising level reaches their cap.
    Those below the final level get their cap, the others the level times weight.
    """
    order = Window.partitionBy(*parent).orderBy((F.col("cap") / F.col("weight")), *[c for c in nodes.columns if c.startswith("level")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # the level rises from child to child while caps are reached, and falls after that: the final level is the highest
    highest = F.max("__level").over(Window.partitionBy(*parent))
    return nodes.withColumn("__level", level).withColumn(
        "budget", F.greatest(F.lit(0.0), F.least("cap", highest * F.col("weight")))).drop("__level")


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], share: float,
                 epochs: float) -> DataFrame:
    """Tokens for every leaf: (levels, tokens, n, budget).

    ``supply`` has a row for each leaf with its ``tokens``.  A path from the top
    of the tree to a node names its weight, 1 where none is given; a weight of
    0 leaves a branch out.  The total is ``share`` of all tokens.  No leaf gives
    more than ``epochs`` times its tokens.
    """
    given = supply.sparkSession.createDataFrame(
        [("\x1f".join(k), float(v)) for k, v in weights.items()] or [("", 1.0)], "path string, given double")
    leaves = supply.where("tokens > 0").withColumn("cap", F.col("tokens") * float(epochs))
    for d in range(1, len(levels) + 1):
        path = F.concat_ws("\x1f", *levels[:d])
        leaves = leaves.withColumn("path", path).join(F.broadcast(given), "path", "left").withColumn(
            f"__w{d}", F.coalesce("given", F.lit(1.0))).drop("path", "given").where(F.col(f"__w{d}") > 0)
    leaves = cut_lineage(leaves)
    total = supply.agg((F.sum("tokens") * share).alias("budget"))
    budgets = None
    for d in range(1, len(levels) + 1):
        nodes = leaves.groupBy(*levels[:d]).agg(F.sum("cap").alias("cap"), F.first(f"__w{d}").alias("weight"))
        above = nodes.crossJoin(total) if budgets is None else nodes.join(budgets, list(levels[:d - 1]))
        budgets = _shared_out(above, levels[:d - 1]).select(*levels[:d], "budget")
    return leaves.select(*levels, "tokens", "n").join(budgets, list(levels))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], share: float = 0.8,
                epochs: int = 1, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of a mixture: (``id_col``, level columns, tokens, epoch, taken).

    ``levels`` are the levels of the tree from the top, as columns of ``docs``;
    null is the branch ``(none)``.  A text appears once for each epoch that uses
    it.  ``taken`` is the number of its leading tokens inside the budget, less
    than ``tokens`` only for the last text of a source.  Texts without words
    are never chosen.  Repeated rows are texts of their own.
    """
    names = [f"level{i}" for i in range(len(levels))]
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), *[F.coalesce(c.cast("string"), F.lit(NONE)).alias(n) for n, c in zip(names, levels.values())],
        word_count(F.col(text_col)).alias("tokens")))
    supply = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    budgets = cut_lineage(leaf_budgets(supply, names, weights, share, epochs).select(
        *names, F.floor(F.col("budget") / F.col("tokens") + 1e-12).cast("int").alias("whole"),
        F.round(F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-12) * F.col("tokens")).cast("long").alias("rest"),
        F.ceil(F.col("n") / _PART).alias("parts")))

    # each leaf's texts in the order of a hash that differs from epoch to epoch, cut into parts of even size
    place = F.xxhash64(F.lit(seed), "whole", "id")
    part = F.floor((place / F.lit(2.0 ** 64) + 0.5) * F.col("parts"))
    drawn = rows.where("tokens > 0").join(budgets, names).withColumn("place", place).withColumn("part", part)
    inner = Window.partitionBy(*names, "part").orderBy("place", "id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = drawn.groupBy(*names, "part").agg(F.sum("tokens").alias("size")).select(
        *names, "part", F.coalesce(F.sum("size").over(outer), F.lit(0)).alias("offset"))
    start = F.col("offset") + F.coalesce(F.sum("tokens").over(inner), F.lit(0))
    placed = drawn.join(offsets, [*names, "part"]).withColumn("start", start)
    last = F.greatest(F.lit(0), F.least(F.col("tokens"), F.col("rest") - F.col("start")))
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.col("whole")), lambda e: F.struct(
        e.alias("epoch"), F.when(e < F.col("whole"), F.col("tokens")).otherwise(last).alias("taken"))), lambda x: x["taken"] > 0)
    return placed.select(F.col("id").alias(id_col), *[F.col(n).alias(c) for n, c in zip(names, levels)], "tokens",
                         F.inline(uses))
