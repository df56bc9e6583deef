"""Streams: change codes over arriving visit files survive a restart and equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from wheelyard.operators.changes import component_changes
from wheelyard.sources.tables import read_table
from wheelyard.streaming import visit_changes


def _split(spark, df, order_col, chunks, folder):
    """Write ``df`` as ``chunks`` files in ``order_col`` order (file times follow the order)."""
    staged = os.path.join(tempfile.mkdtemp(prefix="stage-", dir="/tmp"), "rows")
    df.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy(order_col, "order_number"))) \
        .repartition(chunks, "__chunk").write.partitionBy("__chunk").parquet(staged)
    files = []
    base = time.time() - 10_000
    for i in range(1, chunks + 1):
        part = os.path.join(staged, f"__chunk={i}")
        for j, name in enumerate(sorted(n for n in os.listdir(part) if n.endswith(".parquet"))):
            target = os.path.join(folder, f"c{i:03d}-{j}.parquet")
            files.append((os.path.join(part, name), target, base + i))
    return files


def _deliver(files):
    for src, target, t in files:
        shutil.copy(src, target)
        os.utime(target, (t, t))


def test_visit_stream_restart_equals_batch(spark, small):
    visits = read_table(spark, small, "repair_visits")
    source = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp")
    files = _split(spark, visits, "loaded_at", 5, source)
    _deliver(files[:2])
    visit_changes.start_visit_change_stream(spark, source, visits.schema, state, ckpt).awaitTermination()
    first = visit_changes.current_codes(spark, state).count()
    assert 0 < first < visits.count() * 10
    _deliver(files[2:])
    visit_changes.start_visit_change_stream(spark, source, visits.schema, state, ckpt).awaitTermination()
    got = visit_changes.current_codes(spark, state)
    want = component_changes(visits)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want.select(*got.columns))
