"""Column expressions shared by the jobs.

All of them are built from Spark SQL built-ins so that they run inside
whole-stage code generation (or, for the array lambdas, inside the JVM) and
never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_int(c: str | Column) -> Column:
    """Leading integer of a code: optional spaces, sign, digits.

    Codes are text and may be padded ('03', '0123') or carry words; they are
    compared as numbers.  No leading digits gives 0, NULL stays NULL.
    """
    c = col(c)
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))


def padded_code(c: str | Column, width: int = 4, pattern: str = r"^[0-9]+") -> Column:
    """Last ``width`` characters of zeros followed by the first match of ``pattern``.

    Gives the register form of a site code ('123' -> '0123').  NULL when the
    text is NULL or has no match.
    """
    c = col(c)
    found = F.regexp_substr(c, F.lit(pattern))
    return F.substring(F.concat(F.lit("0" * width), found), -width, width)


def paren_code(c: str | Column, width: int = 4) -> Column:
    """Zero-padded digits of the first '(digits)' group, NULL if there is none."""
    c = col(c)
    group = F.regexp_substr(c, F.lit(r"\([0-9]+\)"))
    digits = F.regexp_substr(group, F.lit(r"[0-9]+"))
    return F.substring(F.concat(F.lit("0" * width), digits), -width, width)


def has_digit(c: str | Column) -> Column:
    """True when the text holds a digit; NULL text counts as no digit."""
    return F.coalesce(col(c).rlike("[0-9]"), F.lit(False))


def blank(c: str | Column) -> Column:
    """True for NULL or text made only of white space."""
    c = col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def component_label(maker: str | Column, serial: str | Column, year: str | Column) -> Column:
    """'maker-serial-yy' with NULL parts as empty text (yy = last two characters of year)."""
    def part(x: Column) -> Column:
        return F.coalesce(x, F.lit(""))
    y = col(year)
    yy = F.when(y.isNull(), F.lit("")).otherwise(F.substring(y, -2, 2))
    return F.concat(part(col(maker)), F.lit("-"), part(col(serial)), F.lit("-"), yy)


def rim_pair(r: str | Column, left: str | Column) -> Column:
    """Wheel rims as 'right-left' text; NULL when either side is missing."""
    return F.concat(col(r).cast("string"), F.lit("-"), col(left).cast("string"))


def window_start(as_of, months: int) -> Column:
    """``as_of`` minus ``months`` months, clamped to the end of a shorter month."""
    return F.add_months(F.lit(as_of).cast("date"), -months)


# --- serial near-miss -------------------------------------------------------

def serial_digits(c: str | Column) -> Column:
    """Digits of a serial without leading zeros; '0' when nothing is left.

    This is the form in which serials are compared for typing errors, so
    '00123' and '123' are the same serial there.
    """
    d = F.regexp_replace(F.regexp_replace(col(c), "[^0-9]", ""), "^0+", "")
    return F.coalesce(F.nullif(d, F.lit("")), F.lit("0"))


def near_sql(a: str, b: str) -> str:
    """SQL text of the rule: normalised serial ``b`` looks like a typing error of ``a``.

    ``a`` and ``b`` are SQL expressions holding :func:`serial_digits` values
    (column names, lambda variables or struct fields).  They are near when
    they differ and either have equal length with one differing digit or
    with two differing positions holding swapped digits; or differ in length
    by one or two with the extra digits all in front, all behind or one on
    each side; or differ in length by one with one extra inner digit.
    Written as SQL text so that a whole per-slot expression reaches the JVM
    in one call.
    """
    la, lb = f"length({a})", f"length({b})"
    lg = f"(CASE WHEN {la} >= {lb} THEN {a} ELSE {b} END)"
    sh = f"(CASE WHEN {la} >= {lb} THEN {b} ELSE {a} END)"
    diff_pos = f"filter(sequence(1, {la}), k -> substr({a}, k, 1) != substr({b}, k, 1))"
    swapped = (f"(size({diff_pos}) = 2 AND "
               f"array_sort(transform({diff_pos}, k -> substr({a}, k, 1))) = "
               f"array_sort(transform({diff_pos}, k -> substr({b}, k, 1))))")
    # a swap of two digits is two substitutions, so only distance 2 needs the position test
    lev = f"levenshtein({a}, {b}, 2)"
    same_len = f"(CASE {lev} WHEN 1 THEN true WHEN 2 THEN {swapped} ELSE false END)"
    dl = f"abs({la} - {lb})"
    other_len = (f"({dl} <= 2 AND (endswith({lg}, {sh}) OR startswith({lg}, {sh}) "
                 f"OR ({dl} = 2 AND substr({lg}, 2, length({sh})) = {sh}) "
                 f"OR ({dl} = 1 AND levenshtein({lg}, {sh}, 1) = 1)))")
    return f"({a} != {b} AND CASE WHEN {la} = {lb} THEN {same_len} ELSE {other_len} END)"


def near(a: str, b: str) -> Column:
    """Column form of :func:`near_sql` for two columns of normalised serials."""
    return F.expr(near_sql(f"`{a}`", f"`{b}`"))
