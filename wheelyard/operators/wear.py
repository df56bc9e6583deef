"""Wear of wheel rims over time, and how long wheel sets of each maker stay in service."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard import config
from wheelyard.functions.exprs import has_digit

NEW_RIM = 70  # mm; a rim this thick after a thinner one was replaced


def wheel_wear_trend(sightings: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Least-squares wear line of every rim, one for each period between rim replacements.

    ``sightings`` are those of :func:`wheelsets.wheelset_sightings`.  Rims of one day are
    averaged, so a wheel set has at most one value for each day, whatever number of
    rows carries its label.  ``rim_expected`` is the line's value on ``as_of``, for the
    latest period only.  One value gives no line.
    """
    rims = F.array(F.struct(F.lit("r").alias("side"), F.col("r_rim").alias("rim")), F.struct(F.lit("l").alias("side"), F.col("l_rim").alias("rim")))
    days = sightings.where(has_digit("axis_number") & F.col("repair_date_iso").isNotNull()).select(
        "axis", "repair_date_iso", F.inline(rims)).where("rim is not null").groupBy("axis", "side", "repair_date_iso").agg(
        F.avg("rim").alias("rim"))
    order = Window.partitionBy("axis", "side").orderBy("repair_date_iso")
    before = F.lag("rim").over(order)
    starts = before.isNull() | ((F.col("rim") >= NEW_RIM) & (before < NEW_RIM))
    day = F.unix_date("repair_date_iso")
    periods = days.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(order).cast("int")).groupBy(
        "axis", "side", "period").agg(
        F.min("repair_date_iso").alias("first_date_iso"), F.max("repair_date_iso").alias("last_date_iso"),
        F.count(F.lit(1)).alias("measurements"), F.regr_slope("rim", day).alias("slope"),
        F.avg("rim").alias("rim"), F.avg(day).alias("day"))
    slope = F.when(F.col("measurements") > 1, F.col("slope"))
    latest = F.lead("period").over(Window.partitionBy("axis", "side").orderBy("period")).isNull()
    expected = F.col("rim") + slope * (F.unix_date(F.lit(as_of)) - F.col("day"))
    return periods.select("axis", "side", "period", "first_date_iso", "last_date_iso", "measurements",
                          (slope * -365).alias("mm_per_year"), F.when(latest, expected).alias("rim_expected"))


def wheelset_survival(lifetimes: DataFrame) -> DataFrame:
    """Share of each maker's wheel sets still in service at every age at which one was removed (Kaplan-Meier).

    ``lifetimes`` are those of :func:`wheelsets.wheelset_lifetime`, counted or not.  A wheel set counts
    once, up to its first removal; sets still running count as at risk up to their
    present age.  Sets without a serial or with a negative age are left out.
    """
    sets = lifetimes.where(~F.col("axis").contains("--")).groupBy("axis").agg(
        F.min("end_date_iso").alias("end_date_iso"), F.min("e_date_iso").alias("e_date_iso"), F.min("start_date_iso").alias("start_date_iso"))
    ages = sets.select(F.substring_index("axis", "-", 1).alias("maker"), F.datediff("e_date_iso", "start_date_iso").alias("days"),
                       F.col("end_date_iso").isNotNull().cast("long").alias("removed")).where("days >= 0").groupBy("maker", "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("removed").alias("removed"))
    at_risk = F.sum("n").over(Window.partitionBy("maker").orderBy(F.desc("days")))
    by_age = Window.partitionBy("maker").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.withColumn("at_risk", at_risk).where("removed > 0").select(
        "maker", "days", "at_risk", "removed", F.product(1 - F.col("removed") / F.col("at_risk")).over(by_age).alias("survival"))
