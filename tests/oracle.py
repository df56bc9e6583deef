"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("repair_visits", "intake_log", "sheet_cells", "carriages", "carriage_edits",
          "factories", "mapping_rules", "code_dictionary")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str, max_show: int = 10) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    cols, want = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    if got != want:
        from collections import Counter
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:max_show]
        missing = list((w - g).elements())[:max_show]
        raise AssertionError(f"rows differ: spark={len(got)} duck={len(want)}\n"
                             f"only in spark: {extra}\nonly in duck: {missing}")
    return len(got)
