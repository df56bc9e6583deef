"""Readers for the history, register and sheet tables (one Parquet dataset each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wheelyard.session import ensure_small_tasks

TABLES = (
    "repair_visits",    # visit history, one wide row per loaded visit
    "intake_log",       # register of sheet files met by earlier loads
    "sheet_cells",      # raw inspection sheets, one row per sheet row
    "carriages",        # carriage register
    "carriage_edits",   # batch of register edits
    "factories",        # repair sites
    "mapping_rules",    # label patterns of the sheet parser
    "code_dictionary",  # code lists (work types, choice lists, card captions)
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``name.parquet`` file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).repair_visits`` reads on first use.

    The tables may be large, so work on them is dealt into tasks by size (:func:`ensure_small_tasks`).
    """

    def __init__(self, spark: SparkSession, base: str):
        ensure_small_tasks(spark)
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
