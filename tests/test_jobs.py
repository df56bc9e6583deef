"""Batch jobs: incremental analysis equals a full one; a load appends, registers and logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

import oracle
from wheelyard.plans import  load
from wheelyard.session import cut_lineage, temporary_stages
from wheelyard.sources.tables import Tables


def _rows(df):
    return oracle.rows_of_spark(df)


def test_load_appends_and_flags(spark, small):
    t = Tables(spark, small)
    stamp = dt.datetime(2025, 7, 1)
    result = load.load_sheets(t.sheet_cells, t.mapping_rules, t.intake_log, t.repair_visits,
                              t.factories, loaded_at=stamp)
    new = result.new_visits
    n_new = new.count()
    assert result.history.count() == t.repair_visits.count() + n_new
    assert new.where(F.col("loaded_at") != F.lit(stamp)).count() == 0
    # every appended visit is flagged performed in the register
    reg = result.register
    added = result.register_added.select("order_number")
    flagged = reg.join(added, "order_number").join(new.select("order_number"), "order_number")
    assert flagged.where(F.col("performed") != 1).count() == 0
    # numbers are 1..n per carriage after the load
    counts = result.history.groupBy("carriage_code").agg(
        F.count(F.lit(1)).alias("n"), F.max("visit_no").alias("m"), F.countDistinct("visit_no").alias("d"))
    assert counts.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0
    events = {r[0] for r in result.log.select("event").distinct().collect()}
    assert events <= {"rejected", "already_loaded", "duplicate", "loaded", "nothing_to_load"}


def test_second_load_over_its_own_output(spark, small, tmp_path):
    t = Tables(spark, small)
    first = load.load_sheets(t.sheet_cells, t.mapping_rules, t.intake_log, t.repair_visits, t.factories)
    load.write_load(first, str(tmp_path / "one"))
    stored = {n: spark.read.parquet(str(tmp_path / "one" / f"{n}.parquet")) for n in ("repair_visits", "intake_log", "factories")}
    again = load.load_sheets(t.sheet_cells, t.mapping_rules, stored["intake_log"], stored["repair_visits"], stored["factories"])
    assert again.new_visits.count() == 0
    assert again.history.columns.count("visit_no") == 1
    numbers = again.history.groupBy("carriage_code").agg(
        F.count("*").alias("n"), F.countDistinct("visit_no").alias("d"), F.max("visit_no").alias("m"))
    assert numbers.where("n <> d or n <> m").count() == 0


def test_stage_tables_go_when_a_job_ends(spark, tmp_path):
    with temporary_stages(spark):
        inside = cut_lineage(spark.range(3))
        inside.write.parquet(str(tmp_path / "result"))
        folder = os.path.dirname(inside.inputFiles()[0]).removeprefix("file://")
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert cut_lineage(spark.range(2)).count() == 2
