"""Stays of components: where each one was, from when to when, and where it went next.

A placeholder serial such as '0' can label a large share of all slots, so no
step sorts a whole component in one task.  Runs are found inside one day of a
component; days are then chained by a table with one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.functions.exprs import has_digit
from wheelyard.operators.slots import visit_slots_long

COMPONENT = ("group", "label")


def component_stays(visits: DataFrame) -> DataFrame:
    """Successive stays of every component (group, label) on carriages.

    A stay is an unbroken run of sightings on one carriage, in the order of
    date and load number.  Undated visits and serials without a digit take no
    part.  ``next_carriage_code`` is NULL for the latest stay.
    """
    # sent once by component and day, for the runs of a day and for its place among the days
    seen = (visit_slots_long(visits).where(has_digit("serial") & F.col("repair_date_iso").isNotNull())
            .select(*COMPONENT, "repair_date_iso", "order_number", "carriage_code").repartition(*COMPONENT, "repair_date_iso"))
    day = Window.partitionBy(*COMPONENT, "repair_date_iso").orderBy("order_number", "carriage_code")
    moved = F.coalesce(F.lag("carriage_code").over(day) != F.col("carriage_code"), F.lit(True))
    runs = (seen.select("*", moved.cast("int").alias("moved"), F.lead("carriage_code").over(day).alias("follows"))
            .withColumn("run", F.sum("moved").over(day)))

    at = F.struct("order_number", "carriage_code")
    days = runs.groupBy(*COMPONENT, "repair_date_iso").agg(
        F.min(at)["carriage_code"].alias("first"), F.max(at)["carriage_code"].alias("last"), F.max("run").alias("runs"))
    timeline = Window.partitionBy(*COMPONENT).orderBy("repair_date_iso")
    goes_on = F.coalesce(F.lag("last").over(timeline) == F.col("first"), F.lit(False)).cast("int")
    days = days.select(*COMPONENT, "repair_date_iso", "runs", goes_on.alias("goes_on"),
                       F.lead("first").over(timeline).alias("next_day"))
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(timeline) - F.col("runs")  # stays before this day's first run
    days = days.select(*COMPONENT, "repair_date_iso", earlier.alias("earlier"), "next_day")

    follows = F.coalesce("follows", "next_day")
    return (runs.join(days, [*COMPONENT, "repair_date_iso"])
            .groupBy(*COMPONENT, (F.col("earlier") + F.col("run")).cast("int").alias("stay_no"), "carriage_code")
            .agg(F.min("repair_date_iso").alias("first_date_iso"), F.max("repair_date_iso").alias("last_date_iso"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.max(F.when(follows != F.col("carriage_code"), follows)).alias("next_carriage_code"))
            .select(*COMPONENT, "stay_no", "carriage_code", "first_date_iso", "last_date_iso", "sightings",
                    "next_carriage_code"))
