"""Problems of made-up label pattern tables."""

import pytest

from wheelyard.functions import dims
from wheelyard.operators.intake import REQUIRED_KEYS, mapping_check, spark_pattern_check


def test_lists_missing_repeated_and_unusable_patterns(spark):
    rows = [(k, "label") for k in REQUIRED_KEYS[5:]]
    rows += [(REQUIRED_KEYS[0], "a"), (REQUIRED_KEYS[0], "b"), (REQUIRED_KEYS[1], "(open"), (REQUIRED_KEYS[2], ""),
             (REQUIRED_KEYS[3], None)]
    found = mapping_check(spark.createDataFrame(rows, "key string, initial string"), spark_pattern_check(spark)).collect()
    assert {tuple(r) for r in found} == {
        (REQUIRED_KEYS[0], "duplicate"), (REQUIRED_KEYS[1], "bad_pattern"), (REQUIRED_KEYS[2], "bad_pattern"),
        (REQUIRED_KEYS[3], "bad_pattern"), (REQUIRED_KEYS[4], "missing")}


def test_a_table_too_large_is_refused(spark, monkeypatch):
    monkeypatch.setattr(dims, "MOST_PATTERNS", 2)
    rules = spark.createDataFrame([(str(i), "x") for i in range(3)], "key string, initial string")
    with pytest.raises(ValueError):
        dims.mapping_patterns(rules)
