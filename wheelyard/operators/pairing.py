"""Which removed component each installed one took the place of, by the cheapest pairing of both sides.

At one visit up to four components of a group leave a carriage and up to four
arrive.  Pairing them by their order tears apart components that only moved to
another slot, or whose serial was mistyped.  Here every way to pair them is
weighed inside array expressions, so the table is grouped once and no pair of
rows is ever joined.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.functions.exprs import near_sql, serial_digits
from wheelyard.operators.changes import analysed_history
from wheelyard.operators.slots import unpivot_slots

SLOTS_OF_GROUP = 4
UNRELATED = 10  # more than the ways of four components between slots: serials decide first, then slots
ALONE = 100  # more than any four pairs: a component is left alone only where the other side has fewer

_PART = "struct<num:int,label:string,digits:string>"
_PLACES = f"sequence(0, {SLOTS_OF_GROUP - 1})"
_SAME = f"(n.digits = o.digits AND n.digits != '0' OR {near_sql('n.digits', 'o.digits')})"
_WAY = "CASE WHEN n.num = o.num THEN 0 WHEN (n.num + 1) div 2 = (o.num + 1) div 2 THEN 1 ELSE 2 END"
_COSTS = f"transform(installed, n -> transform(removed, o -> IF({_SAME}, 0, {UNRELATED}) + {_WAY}))"


def component_pairings(visits: DataFrame) -> DataFrame:
    """Components installed at a visit beside those removed since the visit before.

    Returns (carriage_code, visit_no, group, new_num, new_label, old_num,
    old_label, cost).  As many components as possible are paired, at the least
    total cost; equal totals go to the smaller slots.  Serials that are equal
    or differ by a typing error cost nothing, others ``UNRELATED``; another
    slot of the same truck adds 1, one of the other truck 2.  A component left
    without a partner has NULL on the other side and no cost.
    """
    rows = unpivot_slots(analysed_history(visits, scores=False), ["carriage_code", "visit_no"], ("action",))
    part, none = F.struct("num", "label", serial_digits("serial").alias("digits")), F.lit(None).cast(_PART)
    # a component removed after a visit belongs to the installations of the next one
    moved = rows.where(F.col("action").isin(1, 2, 3, 4)).select("carriage_code", "group", F.inline(F.array(
        F.struct(F.col("visit_no").alias("visit_no"), F.when(F.col("action") != 2, part).alias("new"), none.alias("old")),
        F.struct((F.col("visit_no") + 1).alias("visit_no"), none.alias("new"), F.when(F.col("action") != 1, part).alias("old")))))
    sides = moved.where("new is not null or old is not null").groupBy("carriage_code", "visit_no", "group").agg(
        F.sort_array(F.collect_list("new")).alias("installed"), F.sort_array(F.collect_list("old")).alias("removed"))

    ways = ", ".join(f"array({', '.join(map(str, p))})" for p in permutations(range(SLOTS_OF_GROUP)))
    total = f"aggregate({_PLACES}, 0, (sum, i) -> sum + coalesce(get(get(costs, i), way[i]), "\
            f"IF(i < size(installed) OR way[i] < size(removed), {ALONE}, 0)))"
    best = sides.withColumn("costs", F.expr(_COSTS)).withColumn(
        "way", F.expr(f"array_min(transform(array({ways}), way -> struct({total} AS total, way AS way))).way"))
    pairs = best.select("carriage_code", "visit_no", "group", F.expr(
        f"inline(transform({_PLACES}, i -> struct(get(installed, i) AS new, get(removed, way[i]) AS old, "
        "get(get(costs, i), way[i]) AS cost)))"))
    return pairs.where("new is not null or old is not null").select(
        "carriage_code", "visit_no", "group", F.col("new.num").alias("new_num"), F.col("new.label").alias("new_label"),
        F.col("old.num").alias("old_num"), F.col("old.label").alias("old_label"), "cost")
