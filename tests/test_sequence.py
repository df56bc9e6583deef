"""Skew-tolerant numbering equals a plain row_number, also for a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wheelyard.operators.sequence import date_coarse, global_rank, rank_distinct, sequence_number, undated_split


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 60)  # key 1 is hot
        day = None if rnd.random() < 0.05 else dt.date(2005, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        out.append((i, key, day))
    return out


def test_sequence_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, d date").repartition(5)
    order = [F.col("d").asc_nulls_first(), F.col("id").asc()]
    got = sequence_number(df, ["k"], order, "n", [date_coarse("d")])
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_global_rank(spark):
    codes = random.Random(3).sample(range(10_000_000), 500)
    df = spark.createDataFrame([(c,) for c in codes], "c long")
    got = {r["c"]: r["r"] for r in global_rank(df, "c", "r", buckets=17).collect()}
    assert got == {c: i + 1 for i, c in enumerate(sorted(codes))}


def test_rank_distinct_text(spark):
    names = [f"f{random.Random(i).randint(0, 999):04d}" for i in range(300)] + [None]
    df = spark.createDataFrame([(x,) for x in names], "s string")
    got = {r["s"]: r["r"] for r in rank_distinct(df, "s", "r", partitions=4).collect()}
    want = {s: i + 1 for i, s in enumerate(sorted({x for x in names if x is not None}))}
    assert got == want


def test_sequence_with_undated_split(spark):
    # many undated rows on the hot key, spread over several ranges of ids
    rows = [(i * 997, 1 if i % 3 else 2, None if i % 4 == 0 else r[2]) for i, r in enumerate(_rows(2000, 11))]
    df = spark.createDataFrame(rows, "id long, k long, d date").repartition(4)
    order = [F.col("d").asc_nulls_first(), F.col("id").asc()]
    got = sequence_number(df, ["k"], order, "n", [date_coarse("d"), undated_split("d", "id", bits=10)])
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())
