"""Jobs that write the next version of the carriage register.

Each writes a new folder, so the register it reads stays as it is until the
caller switches to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wheelyard.operators import registers


def write_edited_register(carriages: DataFrame, edits: DataFrame, path: str) -> DataFrame:
    """Write the register with a batch of edits applied; returns it as stored."""
    registers.carriage_edits_apply(carriages, edits).write.parquet(path)
    return carriages.sparkSession.read.parquet(path)


def write_extended_register(visits: DataFrame, carriages: DataFrame, path: str) -> DataFrame:
    """Write the register with all carriages that only visits know; returns it as stored."""
    unknown = registers.new_carriages(visits, carriages).select("carriage_code")
    carriages.unionByName(unknown, allowMissingColumns=True).write.parquet(path)
    return carriages.sparkSession.read.parquet(path)
