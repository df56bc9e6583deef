"""What was known when: component events with the period in which the loaded visits supported them.

A late visit comes between two others and changes what they say about
components.  Each carriage's visits are therefore put in place in the order in
which they were loaded, and a visit gets a new version whenever the visit
before or after it changes.  Only numbers take part in that step; serials are
joined to the versions afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.config import GROUPS, SLOTS
from wheelyard.functions.exprs import component_label
from wheelyard.operators.changes import SERIALS, action_columns

_UNDATED = -(2 ** 31)


def _neighbour_versions(visits: pa.Table) -> pa.Table:
    """(order_number, loaded, before, after) for every change of a visit's neighbours; visits of one carriage."""
    rows = visits.sort_by([("loaded", "ascending")])
    loaded, day, order = (rows[c].to_numpy() for c in ("loaded", "day", "order_number"))
    placed: list[tuple[int, int]] = []
    out = []
    starts = np.flatnonzero(np.diff(loaded, prepend=loaded[:1] - 1))
    for a, b in zip(starts, [*starts[1:], len(loaded)]):  # visits loaded together become known together
        new = list(zip(day[a:b].tolist(), order[a:b].tolist()))
        for visit in new:
            insort(placed, visit)
        at = {i + step for i in (bisect_left(placed, v) for v in new) for step in (-1, 0, 1) if 0 <= i + step < len(placed)}
        out += [(placed[i][1], int(loaded[a]), placed[i - 1][1] if i else None, placed[i + 1][1] if i + 1 < len(placed) else None) for i in at]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], ["order_number", "loaded", "before", "after"])


def component_event_versions(visits: DataFrame) -> DataFrame:
    """One row for each component event and unbroken period in which it was known.

    ``known_from`` and ``known_until`` are load times; ``known_until`` is null
    for events that still hold.  The visits of a carriage meet in one task, as
    three numbers each.
    """
    kind = visits.schema["loaded_at"].dataType
    times = visits.select("carriage_code", "order_number", F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("loaded"),
                          F.coalesce(F.unix_date("repair_date_iso"), F.lit(_UNDATED)).cast("long").alias("day"))
    versions = times.groupBy("carriage_code").applyInArrow(
        _neighbour_versions, "order_number long, loaded long, before long, after long")
    serials = visits.select("order_number", F.array(*SERIALS).alias("serials"))
    known = versions.join(serials.toDF("before", "serials_before"), "before", "left").join(
        serials.toDF("after", "serials_after"), "after", "left").join(
        visits.select("order_number", "carriage_code", "repair_date_iso", *SERIALS,
                      *[component_label(s.maker, s.name, s.year).alias(f"{s.name}_label") for s in SLOTS]), "order_number")
    at, sets = 0, []
    for group, slots in GROUPS.items():
        for name, prefix in (("before", "p"), ("after", "n")):
            other = F.coalesce(f"serials_{name}", F.array(*SERIALS))  # the first and the last visit are compared with themselves
            sets.append(F.array_compact(F.slice(other, at + 1, len(slots))).alias(f"{prefix}_{group}"))
        at += len(slots)
    following = F.lead("loaded").over(Window.partitionBy("order_number").orderBy("loaded"))
    coded = known.select("*", *sets, following.alias("until")).select("*", *action_columns())
    # codes 1 and 2 are one event, an installation or a removal; 3 and 4 are both
    events = [F.when(F.col(f"{s.name}_action").isin(code, 3, 4), F.struct(
        F.lit(s.group).alias("group"), F.lit(s.num).alias("num"), F.lit(code).alias("event"), F.col(f"{s.name}_label").alias("label")))
        for s in SLOTS for code in (1, 2)]
    found = coded.select("order_number", "carriage_code", "repair_date_iso", "loaded", "until",
                         F.inline(F.filter(F.array(*events), lambda e: e.isNotNull())))
    event = ["order_number", "group", "num", "event"]
    along = Window.partitionBy(*event).orderBy("loaded")
    begins = F.coalesce(F.lag("until").over(along) != F.col("loaded"), F.lit(True)).cast("int")
    periods = found.withColumn("begins", begins).withColumn("period", F.sum("begins").over(along)).groupBy(
        *event, "period", "carriage_code", "repair_date_iso", "label").agg(
        F.min("loaded").alias("known_from"), F.max_by(F.struct("until"), "loaded")["until"].alias("known_until"))
    return periods.select("order_number", "carriage_code", "repair_date_iso", "group", "num", "event", "label",
                          *[F.timestamp_micros(c).cast(kind).alias(c) for c in ("known_from", "known_until")])
