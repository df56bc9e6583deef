"""The carriage register written by its jobs holds the edits and the carriages met in visits."""

from __future__ import annotations

import oracle
import pytest
from pyspark.errors import AnalysisException

from wheelyard.operators import registers
from wheelyard.plans.registers import write_edited_register, write_extended_register
from wheelyard.sources.tables import Tables


def test_edited_register(spark, small, tmp_path):
    t = Tables(spark, small)
    stored = write_edited_register(t.carriages, t.carriage_edits, str(tmp_path / "carriages"))
    assert oracle.rows_of_spark(stored) == oracle.rows_of_spark(registers.carriage_edits_apply(t.carriages, t.carriage_edits))
    # the edits change nothing when they are applied again
    again = write_edited_register(stored, t.carriage_edits, str(tmp_path / "again"))
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(stored)
    with pytest.raises(AnalysisException):  # a register that exists is never replaced
        write_edited_register(t.carriages, t.carriage_edits, str(tmp_path / "carriages"))


def test_extended_register(spark, small, tmp_path):
    t = Tables(spark, small)
    new = registers.new_carriages(t.repair_visits, t.carriages)
    stored = write_extended_register(t.repair_visits, t.carriages, str(tmp_path / "carriages"))
    assert new.count() > 0
    assert stored.count() == t.carriages.count() + new.count()
    assert registers.new_carriages(t.repair_visits, stored).count() == 0
