"""Planning and data-quality summaries over the analysed visit history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.config import SLOTS
from wheelyard.functions.exprs import has_digit, lead_int
from wheelyard.operators.slots import _events, analysed_slots


def replacements_by_site_year(history: DataFrame) -> DataFrame:
    """Installations and removals per repair site, year and component group (analysed history)."""
    ev = _events(analysed_slots(history)).where(F.col("repair_date_iso").isNotNull())
    agg = ev.groupBy(lead_int("factory").alias("site_code"),
                     F.year("repair_date_iso").alias("year"), "group").agg(
        F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("bigint").alias("installed"),
        F.sum(F.when(F.col("event") == 2, 1).otherwise(0)).cast("bigint").alias("removed"))
    return agg


def typo_rate_by_site(history: DataFrame) -> DataFrame:
    """Share of filled slots per site whose serial looks mistyped against neighbouring visits."""
    slots = history.select(lead_int("factory").alias("site_code"), F.inline(F.array(*[
        F.struct(has_digit(s.name).alias("filled"), F.col(f"{s.name}_err").alias("err"))
        for s in SLOTS])))
    agg = slots.where(F.col("filled")).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("filled"),
        F.sum(F.when(F.col("err") > 0, 1).otherwise(0)).cast("bigint").alias("suspect"))
    return agg.select("site_code", "filled", "suspect",
                      (F.col("suspect") / F.col("filled")).alias("rate"))
