"""Neighbours of visits are found across the ends of runs, and visits travel once."""

from __future__ import annotations

from pyspark.sql import functions as F

from wheelyard.operators.visits import RUN, attach_neighbours, in_runs


def test_each_visit_meets_its_neighbours(spark):
    count = 2 * RUN + 5
    numbered = spark.range(1, count + 1).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("carriage_code"),
                                                F.col("id").cast("int").alias("visit_no"), (F.col("id") * 10).alias("order_number"))
    found = attach_neighbours(numbered).collect()
    assert len(found) == 2 * count
    for r in found:
        assert r["prev_order_number"] == (None if r["visit_no"] == 1 else r["order_number"] - 10)
        assert r["next_order_number"] == (None if r["visit_no"] == count else r["order_number"] + 10)
    # two carriages with two ends of runs, each with a visit before and after it
    assert in_runs(numbered).count() == 2 * (count + 4)
