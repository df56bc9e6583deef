"""Change codes and serial near-miss scores of every component slot.

For visit v and component group G, P is the set of G serials of v's
predecessor and N of its successor; the first visit uses its own serials as
P and the last its own as N.  NULL serials are never members.

* action = pa + na with pa = -1 (no digit) / 0 (serial in P) / 1, and
  na = -1 / 0 (in N) / 2.  So 0 = unchanged, 1 = installed at v, 2 = removed
  after v, 3 = seen only at v, -2 = empty slot.  When every slot of G is 3 the
  whole set was seen once and all become 4.
* err counts, for P and N separately, the member serials that look like a
  typing error of the slot's serial (0 for a direction where it is found
  exactly).

Neighbour serial sets are small arrays of structs, made where a visit meets its
neighbours; the per-slot logic runs as array lambdas inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelyard.config import GROUPS, SLOTS
from wheelyard.functions.exprs import has_digit, near_sql, serial_digits
from wheelyard.operators.visits import attach_neighbours, number_visits

SERIALS = [s.name for s in SLOTS]


def _members(group: str, digits: bool) -> Column:
    """Non-null serials of a group at one visit as array<struct<slot, serial[, digits, has_digit]>>."""
    items = []
    for s in GROUPS[group]:
        parts = [F.lit(s.name).alias("slot"), F.col(s.name).alias("serial")]
        if digits:
            parts += [serial_digits(s.name).alias("digits"), has_digit(s.name).alias("has_digit")]
        items.append(F.struct(*parts))
    return F.filter(F.array(*items), lambda e: e["serial"].isNotNull())


def _plain(members: str) -> Column:
    """Serial strings of a member array (for exact membership with array_contains)."""
    return F.expr(f"transform({members}, e -> e.serial)")


def _neighbour_frame(visits: DataFrame, carry: tuple[str, ...] = (), digits: bool = True,
                     ties: tuple[str, ...] = ()) -> DataFrame:
    """Numbered visits with own, predecessor and successor serial sets per group.

    Per group g: ``p_g`` / ``n_g`` are the plain serial arrays compared with
    (own serials at the ends) and ``pm_g`` / ``nm_g`` the members themselves;
    ``prev_mem_g`` / ``next_mem_g`` are the real neighbours' members (NULL
    when there is no such neighbour).  With ``digits`` the members carry
    their digit form, computed once per visit after the neighbour shuffle;
    change codes alone do without it.
    """
    keys = ("order_number", "carriage_code", "repair_date_iso")
    base = visits.select(*keys, *SERIALS, *[c for c in dict.fromkeys([*carry, *ties]) if c not in keys])
    numbered = number_visits(base, ties=ties)
    mems = [f"mem_{g}" for g in GROUPS]
    joined = attach_neighbours(numbered.select("order_number", "carriage_code", "visit_no", *carry, *SERIALS),
                               ["order_number", *mems], made=[_members(g, digits).alias(f"mem_{g}") for g in GROUPS])
    first = F.col("visit_no") == 1
    last = F.col("next_order_number").isNull()
    ends = []
    for g in GROUPS:
        own = F.col(f"mem_{g}")
        ends.append(F.when(first, own).otherwise(F.col(f"prev_mem_{g}")).alias(f"pm_{g}"))
        ends.append(F.when(last, own).otherwise(F.col(f"next_mem_{g}")).alias(f"nm_{g}"))
    framed = joined.select(
        "order_number", "carriage_code", "visit_no", "prev_order_number", "next_order_number",
        *carry, *SERIALS, *[f"prev_mem_{g}" for g in GROUPS], *[f"next_mem_{g}" for g in GROUPS], *ends)
    cols = []
    for g in GROUPS:
        cols += [_plain(f"pm_{g}").alias(f"p_{g}"), _plain(f"nm_{g}").alias(f"n_{g}"),
                 _plain(f"prev_mem_{g}").alias(f"prev_set_{g}"), _plain(f"next_mem_{g}").alias(f"next_set_{g}")]
    return framed.select("*", *cols)


def action_columns(groups: tuple[str, ...] = tuple(GROUPS)) -> list[Column]:
    """``{slot}_action`` from the serials of a visit and the serial arrays ``p_{group}`` and ``n_{group}`` of its neighbours."""
    out = []
    for g in groups:
        raw = {}
        for s in GROUPS[g]:
            x = f"`{s.name}`"
            filled = f"coalesce({x} rlike '[0-9]', false)"
            raw[s.name] = (f"(CASE WHEN NOT {filled} THEN -1 WHEN array_contains(p_{g}, {x}) THEN 0 ELSE 1 END"
                           f" + CASE WHEN NOT {filled} THEN -1 WHEN array_contains(n_{g}, {x}) THEN 0 ELSE 2 END)")
        all_three = " AND ".join(f"{c} = 3" for c in raw.values())
        out += [F.expr(f"CAST(CASE WHEN {all_three} THEN 4 ELSE {c} END AS INT)").alias(f"{name}_action") for name, c in raw.items()]
    return out


def analyse_visits(visits: DataFrame, carry: tuple[str, ...] = (), scores: bool = True,
                   ties: tuple[str, ...] = ()) -> DataFrame:
    """Per visit: visit_no, neighbours, and ``{slot}_action`` (and ``{slot}_err``) for all ten slots.

    ``carry`` names further visit columns to keep in the result; without
    ``scores`` only change codes are computed.  ``ties`` order visits that
    share date and load number.  The per-slot expressions are
    SQL text so that each reaches the JVM in one call.
    """
    nb = _neighbour_frame(visits, tuple(carry), digits=scores, ties=tuple(ties))
    if scores:
        nb = nb.select("*", *[serial_digits(s).alias(f"{s}__d") for s in SERIALS])
    out = []
    for g, slots in GROUPS.items():
        for s in slots:
            x = f"`{s.name}`"
            filled = f"coalesce({x} rlike '[0-9]', false)"
            near = near_sql(f"`{s.name}__d`", "e.digits")
            per_dir = [f"(CASE WHEN array_contains({kind}_{g}, {x}) THEN 0 "
                       f"ELSE size(filter({kind}m_{g}, e -> e.has_digit AND {near})) END)"
                       for kind in ("p", "n")]
            if scores:
                out.append(F.expr(f"CAST(CASE WHEN NOT {filled} THEN 0 ELSE {per_dir[0]} + {per_dir[1]} END AS INT)")
                           .alias(f"{s.name}_err"))
        out += action_columns((g,))
    return nb.select("order_number", "carriage_code", "visit_no", "prev_order_number",
                     "next_order_number", *carry, *SERIALS, *out)


def computed_columns() -> list[str]:
    """Columns that the analysis adds to a stored history and replaces when it runs again."""
    return ["visit_no", "is_last", *[f"{s}_{f}" for s in SERIALS for f in ("action", "err")]]


def analysed_history(visits: DataFrame, scores: bool = True, serials: DataFrame | None = None) -> DataFrame:
    """The visit history with its analysis written back: every visit column plus
    visit_no, is_last and ``{slot}_action`` / ``{slot}_err`` (the latter only with ``scores``).

    The analysis runs on the narrow key and serial columns; the wide rows meet
    it once, on the unique order number.  ``serials`` has these narrow columns
    if they differ from the stored ones, and any new columns; they replace the
    stored ones, and visits that it lacks are left out.
    """
    kept = () if serials is None else tuple(c for c in serials.columns if c not in visits.columns)
    a = analyse_visits(visits if serials is None else serials, carry=kept, scores=scores)
    found = ("action", "err") if scores else ("action",)
    codes = a.select("order_number", "visit_no", F.col("next_order_number").isNull().alias("is_last"),
                     *[F.col(f"{s.name}_{f}") for s in SLOTS for f in found], *(() if serials is None else (*SERIALS, *kept)))
    return visits.drop(*computed_columns(), *(() if serials is None else SERIALS)).join(codes, "order_number")


def slot_rows(analysed: DataFrame, fields: list[str]) -> Column:
    """inline() argument turning the wide per-slot columns into one row per slot."""
    rows = []
    for s in SLOTS:
        parts = [F.lit(s.name).alias("slot"), F.col(s.name).alias("serial")]
        for f in fields:
            parts.append(F.col(f"{s.name}_{f}").alias(f))
        rows.append(F.struct(*parts))
    return F.inline(F.array(*rows))


def component_changes(visits: DataFrame, analysed: DataFrame | None = None) -> DataFrame:
    """One row per visit and slot with its change code."""
    a = analysed if analysed is not None else analyse_visits(visits, scores=False)
    return a.select("order_number", "carriage_code", "visit_no", slot_rows(a, ["action"]))


def serial_near_miss(visits: DataFrame, analysed: DataFrame | None = None) -> DataFrame:
    """One row per visit and slot with its near-miss score."""
    a = analysed if analysed is not None else analyse_visits(visits)
    return a.select("order_number", slot_rows(a, ["err"]))


def serial_typo_candidates(visits: DataFrame) -> DataFrame:
    """Each suspected mistyped serial with the neighbour-visit serial it probably should be.

    Only real neighbours take part (the first visit has no 'prev' rows, the
    last no 'next' rows).  A slot whose serial is found exactly in the
    neighbour's group gives no row for that direction.  Hit lists are built
    per slot in the wide row; only the (usually empty) hits are exploded.
    """
    nb = _neighbour_frame(visits)
    nb = nb.select("*", *[serial_digits(s).alias(f"{s}__d") for s in SERIALS])
    per_slot = []
    for s in SLOTS:
        x = f"`{s.name}`"
        near = near_sql(f"`{s.name}__d`", "e.digits")
        for direction, prefix in (("prev", "prev_"), ("next", "next_")):
            members = f"{prefix}mem_{s.group}"
            hits = F.expr(
                f"CASE WHEN {prefix}order_number IS NOT NULL AND coalesce({x} rlike '[0-9]', false) "
                f"AND NOT array_contains({prefix}set_{s.group}, {x}) "
                f"THEN filter({members}, e -> e.has_digit AND {near}) END")
            per_slot.append(F.struct(
                F.lit(s.name).alias("slot"), F.col(s.name).alias("serial"),
                F.col(f"{prefix}order_number").alias("neighbour_order_number"),
                F.lit(direction).alias("direction"), hits.alias("hits")))
    long = nb.select("order_number", F.inline(F.array(*per_slot))).where(F.size("hits") > 0)
    return long.select(
        "order_number", "slot", "serial", "neighbour_order_number",
        F.explode("hits").alias("h"), "direction").select(
        "order_number", "slot", "serial", "neighbour_order_number",
        F.col("h.slot").alias("neighbour_slot"), F.col("h.serial").alias("neighbour_serial"),
        "direction")
