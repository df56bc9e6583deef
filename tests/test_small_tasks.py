"""Work on the tables is dealt into tasks by size, however few shuffle partitions the session has."""

from wheelyard.session import FIRST_PIECES, cut_lineage
from wheelyard.sources.tables import Tables

SETTINGS = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def test_tasks_are_more_than_shuffle_partitions_when_rows_are_many(spark, tmp_path):
    before = {key: spark.conf.get(key, None) for key in (*SETTINGS, FIRST_PIECES)}
    try:
        spark.conf.unset(FIRST_PIECES)
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        spark.range(20_000).selectExpr("id AS order_number").write.parquet(str(tmp_path / "repair_visits.parquet"))
        written = cut_lineage(Tables(spark, str(tmp_path)).repair_visits.groupBy("order_number").count())
        assert len(written.inputFiles()) > 2
        assert written.count() == 20_000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_number_that_the_session_sets_stays(spark, tmp_path):
    before = spark.conf.get(FIRST_PIECES, None)
    try:
        spark.conf.set(FIRST_PIECES, "7")
        Tables(spark, str(tmp_path))
        assert spark.conf.get(FIRST_PIECES) == "7"
    finally:
        spark.conf.unset(FIRST_PIECES) if before is None else spark.conf.set(FIRST_PIECES, before)
