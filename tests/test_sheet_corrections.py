"""Sheet values that disagree with the stored visit, against a comparison of every sheet with every visit."""

from __future__ import annotations

import re

from wheelyard import queries


def whole(text):
    found = re.match(r"\s*([+-]?[0-9]+)", text or "")
    return None if text is None else int(found[1]) if found else 0


def names():
    """Visit column and sheet parameter of every component value."""
    for t in "12":
        for nn in (t + "1", t + "2"):
            yield from ((f"axis{nn}", f"axis_number{nn}"), (f"axis_year{nn}", f"axis_year{nn}"), (f"axis_manufacturer{nn}",) * 2)
            yield from ((f"{a}{nn}", f"{b}{nn}") for a, b in (("r_rim", "right_wheel_rim"), ("l_rim", "left_wheel_rim"),
                                                              ("r_ridge", "right_wheel_ridge"), ("l_ridge", "left_wheel_ridge")))
        for side in ("right", "left"):
            yield from ((f"{side[0]}_frame{t}", f"{side}_frame{t}_number"), (f"{side[0]}_frame{t}_year", f"{side}_frame{t}_year"),
                        (f"{side}_frame{t}_manufacturer",) * 2)
        yield from ((f"beam{t}", f"beam{t}_number"), (f"beam{t}_year",) * 2, (f"beam{t}_manufacturer",) * 2)


def test_corrections_equal_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sheets = queries.wide_intake(spark, folder).collect()
    visits = spark.read.parquet(f"{folder}/repair_visits.parquet").collect()
    stored = {}
    for v in visits:
        stored.setdefault((v["carriage_code"], v["repair_date"], whole(v["repair_type"]), whole(v["factory"])), []).append(v)
    pairs = list(names())
    assert len(pairs) == 46
    want = set()
    for s in sheets:
        key = (whole(s["carriage_number"]), s["last_maintenance_date"], whole(s["last_maintenance_type"]), whole(s["last_maintenance_factory"]))
        for v in stored.get(key, []) if None not in key else []:
            for column, parameter in pairs:
                new = s[parameter]
                if new in (None, "0"):
                    continue
                new = str(whole(new)) if re.match("[rl]_(rim|ridge)", column) else new
                old = None if v[column] is None else str(v[column])
                if new != old:
                    want.add((s["source_file"], v["order_number"], column, old, new))
    found = [tuple(r) for r in queries.sheet_corrections(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    print(len(want))
