"""Carriages that damage may have reached through components that moved between them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.session import cut_lineage


def component_transfers(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """(carriage_code, left_on, to_carriage, arrived_on) for every stay that another one follows.

    A component leaves at the carriage's first visit after it was last seen
    there, at the latest when it is seen on the next carriage.
    """
    dates = visits.where("repair_date_iso is not null").select("carriage_code", F.col("repair_date_iso").alias("last_date_iso")).distinct()
    following = dates.withColumn("next_visit", F.lead("last_date_iso").over(
        Window.partitionBy("carriage_code").orderBy("last_date_iso")))
    after = stays.select("group", "label", (F.col("stay_no") - 1).alias("stay_no"), F.col("carriage_code").alias("to_carriage"),
                         F.col("first_date_iso").alias("arrived_on"))
    moved = stays.select("group", "label", "stay_no", "carriage_code", "last_date_iso").join(after, ["group", "label", "stay_no"])
    return moved.join(following, ["carriage_code", "last_date_iso"]).select(
        "carriage_code", F.least("next_visit", "arrived_on").alias("left_on"), "to_carriage", "arrived_on")


def damage_trace(stays: DataFrame, visits: DataFrame, carriage: int, since: _dt.date) -> DataFrame:
    """Every carriage that damage of ``carriage`` on the day ``since`` may have reached, the earliest day, and by how many arrivals.

    A component that is on an exposed carriage before it leaves takes the
    exposure to its next carriage.  Each pass follows only carriages whose
    day became earlier in the pass before.
    """
    moves = cut_lineage(component_transfers(stays, visits).where(F.col("left_on") > F.lit(since)))
    exposed = fresh = visits.sparkSession.createDataFrame([(carriage, since)], "carriage_code long, exposed_from date")
    while True:
        reached = fresh.join(moves, "carriage_code").where("exposed_from < left_on").groupBy(
            F.col("to_carriage").alias("carriage_code")).agg(F.min("arrived_on").alias("day"))
        state = cut_lineage(exposed.join(reached, "carriage_code", "full").select(
            "carriage_code", F.least("exposed_from", "day").alias("exposed_from"),
            F.coalesce(F.col("day") < F.col("exposed_from"), F.col("exposed_from").isNull()).alias("fresh")))
        exposed, fresh = state.drop("fresh"), state.where("fresh").drop("fresh")
        if fresh.isEmpty():
            break
    arrivals = exposed.join(moves, "carriage_code").where("exposed_from < left_on").groupBy(
        F.col("to_carriage").alias("carriage_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    return exposed.join(arrivals, "carriage_code", "left").select(
        "carriage_code", "exposed_from", F.coalesce("arrivals", F.lit(0)).alias("arrivals"))
