"""Small visit tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from wheelyard.config import VISIT_COLUMNS

INT_COLUMNS = {c for c in VISIT_COLUMNS if c.startswith(("r_rim", "l_rim", "r_ridge", "l_ridge"))}


def visit_schema() -> T.StructType:
    fields = []
    for c in VISIT_COLUMNS:
        if c in ("order_number", "carriage_code"):
            t = T.LongType()
        elif c == "repair_date_iso":
            t = T.DateType()
        elif c in INT_COLUMNS:
            t = T.IntegerType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    fields.append(T.StructField("loaded_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


def visits_df(spark, rows: list[dict]):
    """Visit rows from dicts; missing columns are NULL, repair_date follows repair_date_iso."""
    schema = visit_schema()
    out = []
    for r in rows:
        r = dict(r)
        d = r.get("repair_date_iso")
        if d is not None and "repair_date" not in r:
            r["repair_date"] = d.strftime("%d.%m.%Y")
        r.setdefault("loaded_at", dt.datetime(2020, 1, 1))
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def axles(a, b, c, d) -> dict:
    return {"axis11": a, "axis12": b, "axis21": c, "axis22": d}
