"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on.  AQE re-plans joins at run time (broadcast when a
# side turns out small, split skewed partitions of a hot carriage), and
# timestamps are read without a session time zone shift.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "wheelyard") -> SparkSession:
    """Session for local runs and tests; a cluster brings its own session."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    it is; a private temporary folder is only made for local sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="wheelyard-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(path)
    return path


FIRST_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def ensure_small_tasks(spark: SparkSession) -> None:
    """Let Spark deal shuffled rows into 200 pieces and join small ones, unless the session says how many.

    With few shuffle partitions (``spark.sql.shuffle.partitions``) a task's rows
    grow with the tables, until sorting them takes more memory than the task has
    and they spill to disk.  Pieces that are joined by size keep tasks alike.
    """
    if spark.conf.get(FIRST_PIECES, None) is None:
        spark.conf.set(FIRST_PIECES, str(max(200, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))))


_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stage tables that :func:`cut_lineage` makes inside the block when it ends.

    Results must be written before the end: they may still read those tables.
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(token)
        for folder in made:
            path, fs = _hadoop_path(spark, folder)
            fs.delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder of the shared checkpoint folder.

    Later stages read the written table instead of recomputing ``df``: the
    plan stays short, a lost executor only re-reads files, and the columnar
    files let each reader prune to the columns it needs.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), f"stage-{uuid.uuid4().hex}")
    made = _stages.get()
    if made is not None:
        made.append(folder)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a pattern with ``*``."""
    found, fs = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(found) or []]


def move_files(spark: SparkSession, folder: str, pattern: str, target: str) -> int:
    """Move the files of ``folder`` that match ``pattern`` into ``target``, which must not hold their names yet.

    Only names and places change, on one file system; returns how many moved.
    One file system command moves them all.  It leaves a file whose name is
    taken where it is, moves the others, and then an error is raised.
    """
    source, fs = _hadoop_path(spark, os.path.join(folder, pattern))
    into, _ = _hadoop_path(spark, target)
    fs.mkdirs(into)
    found = len(fs.globStatus(source) or [])
    if found:
        command = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 3)
        command[0], command[1], command[2] = "-mv", source.toString(), into.toString()
        if spark._jvm.org.apache.hadoop.fs.FsShell(spark._jsc.hadoopConfiguration()).run(command):
            raise FileExistsError(f"not all files of {source} could be moved to {target}")
    return found
