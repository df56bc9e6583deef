"""Slot layout of a visit row and the default parameters of the reports."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Slot:
    """One component position of a visit row and the columns that describe it."""

    name: str          # serial column, also the slot's name in long outputs
    group: str         # 'axis', 'frame' or 'beam'
    num: int           # ordinal of the slot inside its group
    maker: str
    year: str
    rims: tuple[str, str, str, str] | None = None  # r_rim, l_rim, r_ridge, l_ridge


def _axle(nn: str, num: int) -> Slot:
    return Slot(f"axis{nn}", "axis", num, f"axis_manufacturer{nn}", f"axis_year{nn}",
                (f"r_rim{nn}", f"l_rim{nn}", f"r_ridge{nn}", f"l_ridge{nn}"))


# The ten slots of a visit.  Axles are truck/side 11, 12, 21, 22; the left frame
# of a truck is numbered before the right one; beams follow the truck.
SLOTS: tuple[Slot, ...] = (
    _axle("11", 1), _axle("12", 2), _axle("21", 3), _axle("22", 4),
    Slot("r_frame1", "frame", 2, "right_frame1_manufacturer", "r_frame1_year"),
    Slot("l_frame1", "frame", 1, "left_frame1_manufacturer", "l_frame1_year"),
    Slot("r_frame2", "frame", 4, "right_frame2_manufacturer", "r_frame2_year"),
    Slot("l_frame2", "frame", 3, "left_frame2_manufacturer", "l_frame2_year"),
    Slot("beam1", "beam", 1, "beam1_manufacturer", "beam1_year"),
    Slot("beam2", "beam", 2, "beam2_manufacturer", "beam2_year"),
)

GROUPS: dict[str, tuple[Slot, ...]] = {
    g: tuple(s for s in SLOTS if s.group == g) for g in ("axis", "frame", "beam")
}

# Visit columns as stored in the history (without computed columns).
VISIT_COLUMNS: tuple[str, ...] = (
    "order_number", "carriage_code", "repair_date", "repair_date_iso", "repair_type", "factory",
    *[c for nn in ("11", "12", "21", "22") for c in (
        f"axis{nn}", f"axis_year{nn}", f"axis_manufacturer{nn}",
        f"r_rim{nn}", f"l_rim{nn}", f"r_ridge{nn}", f"l_ridge{nn}")],
    *[c for t in ("1", "2") for c in (
        f"r_frame{t}", f"r_frame{t}_year", f"right_frame{t}_manufacturer",
        f"l_frame{t}", f"l_frame{t}_year", f"left_frame{t}_manufacturer",
        f"beam{t}", f"beam{t}_year", f"beam{t}_manufacturer")],
)

# Report defaults.  AS_OF replaces "today" so that reports are reproducible.
AS_OF = _dt.date(2025, 7, 1)
RECENT_MONTHS = 12          # replacement report window
MAJOR_AGE_MONTHS = 2        # a major repair counts once it is older than this
MAJOR_REPAIR_TYPES = (1, 2)  # depot and capital repair
RIM_LIMIT = 70              # rim thickness (mm) below which a wheel set is worn
FIRST_VISIT_GAP_YEARS = 4   # first visit ignored for lifetimes when visit 2 is later than this
