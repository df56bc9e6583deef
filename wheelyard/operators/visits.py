"""Visit history: numbering, neighbours, per-carriage summaries and checks.

Every comparison of a visit with the one before and after it relies on the
visit number: 1..n per carriage by date (undated visits first), ties broken
by load number.  Neighbours then meet in short runs of numbers, so no step
groups a whole carriage into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelyard import config
from wheelyard.functions.exprs import lead_int, window_start
from wheelyard.operators.sequence import date_coarse, sequence_number, undated_split

# visits of a carriage that are compared with their neighbours in one group
RUN = 1024


def visit_order() -> list:
    """Visit order inside a carriage: date (undated first), then load number."""
    return [F.col("repair_date_iso").asc_nulls_first(), F.col("order_number").asc()]


def number_visits(visits: DataFrame, out: str = "visit_no", ties: tuple[str, ...] = ()) -> DataFrame:
    """Number every visit row in ``out`` (int, 1 = earliest); earlier numbers are replaced.

    ``ties`` are further columns that order visits of one date and load number.
    """
    return sequence_number(visits.drop(out), ["carriage_code"], [*visit_order(), *[F.col(c).asc() for c in ties]], out,
                           [date_coarse("repair_date_iso"), undated_split("repair_date_iso", "order_number")])


def visit_numbers(visits: DataFrame) -> DataFrame:
    """(order_number, carriage_code, visit_no) for every visit row."""
    return number_visits(visits.select("order_number", "carriage_code", "repair_date_iso")) \
        .select("order_number", "carriage_code", "visit_no")


def in_runs(numbered: DataFrame) -> DataFrame:
    """Numbered visits with ``__run``: each visit once, and the first and last of a run also in the run beside it."""
    no = F.col("visit_no")
    runs = F.array_distinct(F.array(*[F.floor((no + step) / RUN) for step in (0, -1, 1)]))
    return numbered.select("*", F.explode(runs).alias("__run"))


def attach_neighbours(numbered: DataFrame, cols: list[str] | None = None,
                      prefix_prev: str = "prev_", prefix_next: str = "next_",
                      made: Sequence[Column] = ()) -> DataFrame:
    """Each numbered visit with columns of its predecessor and successor of the same carriage.

    ``cols`` are copied from the neighbours with the given prefixes
    (default: ``order_number``); missing neighbours give NULLs.  ``made`` are
    named columns computed from a visit's own columns after the shuffle, so
    that only what they are made of travels; ``cols`` may name them too.

    The visits of a carriage meet in runs of ``RUN`` numbers (:func:`in_runs`),
    so no carriage gathers in one task and nearly every visit is sent once.
    """
    cols = cols or ["order_number"]
    met = (in_runs(numbered)
           .repartition("carriage_code", "__run").sortWithinPartitions("carriage_code", "__run", "visit_no")
           .select("*", *made))
    along = Window.partitionBy("carriage_code", "__run").orderBy("visit_no")
    out = met.select("*", *[F.lag(c).over(along).alias(prefix_prev + c) for c in cols],
                     *[F.lead(c).over(along).alias(prefix_next + c) for c in cols])
    return out.where(F.col("__run") == F.floor(F.col("visit_no") / RUN)).drop("__run")


def visit_neighbours(visits: DataFrame) -> DataFrame:
    """Every visit with its carriage's previous and next visit and a last-visit flag.

    Numbers are contiguous, so a visit is the last one exactly when it has no
    successor; no per-carriage maximum has to be joined back.
    """
    numbered = number_visits(visits.select("order_number", "carriage_code", "repair_date_iso"))
    out = attach_neighbours(numbered)
    return out.select(
        "order_number", "carriage_code", "visit_no",
        F.col("prev_order_number"), F.col("next_order_number"),
        F.col("next_order_number").isNull().alias("is_last"))


def carriage_last_visit(visits: DataFrame) -> DataFrame:
    """Per carriage: number of visits and the values of its highest-numbered visit.

    The highest number is the greatest (date, order_number) with undated
    visits lowest, so a partial aggregate finds it without numbering.
    """
    last = F.max(F.struct(
        F.col("repair_date_iso").isNotNull().alias("dated"),
        F.col("repair_date_iso"), F.col("order_number"),
        F.col("repair_type"), F.col("factory")))
    agg = visits.groupBy("carriage_code").agg(F.count(F.lit(1)).alias("visits"), last.alias("l"))
    return agg.select(
        "carriage_code", "visits",
        F.col("l.order_number").alias("last_order_number"),
        F.col("l.repair_date_iso").alias("last_repair_date_iso"),
        F.col("l.repair_type").alias("last_repair_type"),
        F.col("l.factory").alias("last_factory"))


def date_problem() -> Column:
    """'unparseable' or 'mismatch' for a visit with a bad date text, else NULL."""
    text = F.col("repair_date")
    shaped = F.coalesce(text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.lit(False))
    parsed = F.when(shaped, F.try_to_date(text, "dd.MM.yyyy"))
    # to_date accepts some impossible days leniently: require an exact round trip
    valid = parsed.isNotNull() & (F.date_format(parsed, "dd.MM.yyyy") == text)
    return (F.when(~valid, F.lit("unparseable"))
            .when(F.col("repair_date_iso").isNull() | (F.col("repair_date_iso") != parsed), F.lit("mismatch")))


def visit_date_check(visits: DataFrame) -> DataFrame:
    """Visits whose date text is not a real dd.mm.yyyy date or disagrees with the date column."""
    return (visits.select("order_number", "carriage_code", "repair_date", "repair_date_iso",
                          date_problem().alias("problem"))
            .where(F.col("problem").isNotNull()))


def repeated_visits(visits: DataFrame) -> DataFrame:
    """Visits loaded more than once: same carriage, date text, int type and int site."""
    keyed = visits.select(
        "carriage_code", "repair_date",
        lead_int("repair_type").alias("repair_type"),
        lead_int("factory").alias("factory"), "order_number")
    grouped = keyed.groupBy("carriage_code", "repair_date", "repair_type", "factory").agg(
        F.count(F.lit(1)).alias("loads"),
        F.array_sort(F.collect_list("order_number")).alias("order_numbers"))
    return grouped.where(F.col("loads") > 1)


def visits_between_marks(visits: DataFrame, as_of: _dt.date = config.AS_OF,
                         numbered: DataFrame | None = None) -> DataFrame:
    """Per carriage, visits since the last major repair older than two months.

    m1 = highest number of a major visit older than the cutoff, m2 = highest
    number of any major visit, m3 = highest number.  The count is m3 - m1 when
    no major visit followed m1, m2 - m1 - 1 otherwise; counts below 3 are
    dropped.  One partial aggregate computes all three maxima.
    """
    if numbered is None:
        numbered = number_visits(visits.select("order_number", "carriage_code",
                                               "repair_date_iso", "repair_type"))
    cutoff = window_start(as_of, config.MAJOR_AGE_MONTHS)
    major = lead_int("repair_type").isin(*config.MAJOR_REPAIR_TYPES)
    agg = numbered.groupBy("carriage_code").agg(
        F.max(F.when(major & (F.col("repair_date_iso") < cutoff), F.col("visit_no"))).alias("m1"),
        F.max(F.when(major, F.col("visit_no"))).alias("m2"),
        F.max("visit_no").alias("m3"))
    m1, m2, m3 = F.col("m1"), F.col("m2"), F.col("m3")
    amount = (F.when((m2 == m1) & (m3 != m2), m3 - m1)
              .when(m2 != m1, m2 - m1 - 1))
    amount = F.when(amount.isin(0, 1, 2), F.lit(None)).otherwise(amount)
    return (agg.where(m1.isNotNull())
            .select("carriage_code", m1.cast("int").alias("repair_max1"),
                    amount.cast("int").alias("repairs_amount"))
            .where(F.col("repairs_amount").isNotNull()))


def visit_sequence_tag(visits: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Tag visits of a carriage's run since its last major repair with the run length."""
    numbered = number_visits(visits.select("order_number", "carriage_code",
                                           "repair_date_iso", "repair_type"))
    marks = visits_between_marks(visits, as_of, numbered)
    joined = numbered.join(marks, "carriage_code")
    inside = ((F.col("visit_no") >= F.col("repair_max1"))
              & (F.col("visit_no") <= F.col("repair_max1") + F.col("repairs_amount")))
    return joined.select("order_number",
                         F.when(inside, F.col("repairs_amount")).cast("int").alias("repair_seq"))


def visit_intervals(visits: DataFrame, carriages: DataFrame) -> DataFrame:
    """Days between consecutive visits of a carriage, summarised per carriage type."""
    numbered = number_visits(visits.select("order_number", "carriage_code", "repair_date_iso"))
    pairs = attach_neighbours(numbered, ["repair_date_iso"])
    days = F.datediff(F.col("repair_date_iso"), F.col("prev_repair_date_iso"))
    gaps = pairs.select("carriage_code", days.alias("days")).where(F.col("days").isNotNull())
    # partial aggregate per carriage first, then per type: the type join sees one row per carriage
    per_carriage = gaps.groupBy("carriage_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("s"),
        F.max("days").alias("mx"), F.sum(F.when(F.col("days") == 0, 1).otherwise(0)).alias("z"))
    typed = per_carriage.join(carriages.select("carriage_code", "type"), "carriage_code", "left")
    return typed.groupBy("type").agg(
        F.sum("n").alias("intervals"),
        (F.sum("s") / F.sum("n")).alias("mean_days"),
        F.max("mx").cast("int").alias("max_days"),
        F.sum("z").cast("bigint").alias("same_day"))


def first_visit_exclusions(visits: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Order numbers of first-visit rows left out of wheel-set lifetimes.

    A carriage's first visit date d1 is set aside when its second visit is
    more than four calendar years later or missing; every visit of that
    carriage dated d1 is excluded.
    """
    if numbered is None:
        numbered = number_visits(visits.select("order_number", "carriage_code", "repair_date_iso"))
    firsts = numbered.where(F.col("visit_no") <= 2).groupBy("carriage_code").agg(
        F.max(F.when(F.col("visit_no") == 1, F.col("repair_date_iso"))).alias("d1"),
        F.max(F.when(F.col("visit_no") == 2, F.col("repair_date_iso"))).alias("d2"))
    gap = F.year("d2") - F.year("d1")
    affected = firsts.where(gap.isNull() | (gap > config.FIRST_VISIT_GAP_YEARS)) \
        .where(F.col("d1").isNotNull()).select("carriage_code", "d1")
    # (carriage, date) is a narrow key: only the visits on d1 meet
    v = numbered.select("order_number", "carriage_code", "repair_date_iso")
    return v.join(affected, (v["carriage_code"] == affected["carriage_code"])
                  & (v["repair_date_iso"] == affected["d1"]), "left_semi").select("order_number")
