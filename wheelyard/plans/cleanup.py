"""The cleaning job: bad dates go to quarantine, repeated loads go, evident typing errors are corrected."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.config import SLOTS
from wheelyard.functions.exprs import has_digit, lead_int, near_sql, serial_digits
from wheelyard.operators.changes import SERIALS, analysed_history, computed_columns
from wheelyard.operators.visits import attach_neighbours, date_problem, number_visits
from wheelyard.plans.analysis import write_history
from wheelyard.session import cut_lineage


@dataclass
class Cleanup:
    """Results of one cleaning run."""

    quarantine: DataFrame  # visits with a bad date, with the ``problem``
    repeats: DataFrame     # dropped loads: order_number, and kept_order_number that stays
    history: DataFrame     # remaining visits, corrected and analysed; ``{slot}_stored`` are the serials before


def corrected_serials(visits: DataFrame) -> DataFrame:
    """Number, carriage, date and serials of visits, evidently mistyped serials replaced; ``{slot}_stored`` keeps what was there.

    A serial is mistyped when the previous and the next visit of the carriage
    agree on another one in the same slot, and the two look alike or differ
    only in leading zeros.  Stored serials decide, never corrected ones.
    """
    numbered = number_visits(visits.select("order_number", "carriage_code", "repair_date_iso", *SERIALS))
    around = attach_neighbours(numbered, SERIALS)
    digits = around.select("*", *[serial_digits(c).alias(f"{c}__d") for s in SERIALS for c in (s, f"prev_{s}")])
    fixes = []
    for s in SERIALS:
        own, other = f"`{s}__d`", f"`prev_{s}__d`"
        wrong = ((F.col(f"prev_{s}") == F.col(f"next_{s}")) & (F.col(s) != F.col(f"prev_{s}"))
                 & has_digit(s) & has_digit(f"prev_{s}") & F.expr(f"({own} = {other} OR {near_sql(own, other)})"))
        fixes.append(F.when(wrong, F.col(f"prev_{s}")).otherwise(F.col(s)).alias(s))
    return digits.select("order_number", "carriage_code", "repair_date_iso", *fixes, *[F.col(s).alias(f"{s}_stored") for s in SERIALS])


def clean_history(visits: DataFrame) -> Cleanup:
    """Clean a stored visit history, renumber it and code its component changes again."""
    visits = visits.drop(*computed_columns())
    judged = visits.withColumn("problem", date_problem())
    dated = judged.where(F.col("problem").isNull()).drop("problem")
    # of equal visits the smallest load number stays
    site_code, type_code = lead_int("factory").alias("site"), lead_int("repair_type").alias("type")
    kept = cut_lineage(dated.groupBy("carriage_code", "repair_date", type_code, site_code)
                       .agg(F.min("order_number").alias("kept_order_number")))
    remaining = dated.join(kept.select(F.col("kept_order_number").alias("order_number")), "order_number", "left_semi")
    loads = dated.select("order_number", "carriage_code", "repair_date", type_code, site_code)
    same = [loads[c].eqNullSafe(kept[c]) for c in ("carriage_code", "repair_date", "type", "site")]
    repeats = loads.join(kept, [*same, loads["order_number"] > kept["kept_order_number"]]).select(
        "order_number", "kept_order_number")
    # only the narrow columns are written between; whole visits meet corrections and codes once
    history = analysed_history(dated, scores=False, serials=cut_lineage(corrected_serials(remaining)))
    return Cleanup(judged.where(F.col("problem").isNotNull()), repeats, history)


def slot_changes(history: DataFrame) -> DataFrame:
    """One row per slot of a cleaned history: stored serial, corrected serial and change code."""
    return history.select("order_number", "carriage_code", "visit_no", F.inline(F.array(*[
        F.struct(F.lit(s.name).alias("slot"), F.col(f"{s.name}_stored").alias("serial"),
                 F.col(s.name).alias("corrected_serial"), F.col(f"{s.name}_action").alias("action")) for s in SLOTS])))


def write_cleanup(result: Cleanup, folder: str) -> None:
    """Write the quarantine, the dropped loads and the cleaned history as new tables under ``folder``."""
    result.quarantine.write.parquet(os.path.join(folder, "visit_quarantine.parquet"))
    result.repeats.write.parquet(os.path.join(folder, "dropped_loads.parquet"))
    write_history(result.history, os.path.join(folder, "repair_visits.parquet"))
