"""Serial near-miss rule: golden pairs and a brute-force comparison."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from wheelyard.functions.exprs import near, serial_digits


def brute_near(x: str, y: str) -> bool:
    """Direct statement of the rule on normalised digit strings."""
    def norm(s):
        d = "".join(ch for ch in s if ch in "0123456789").lstrip("0")
        return d or "0"
    a, b = norm(x), norm(y)
    if a == b:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return True
        return len(diff) == 2 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]
    lg, sh = (a, b) if len(a) > len(b) else (b, a)
    d = len(lg) - len(sh)
    if d > 2:
        return False
    if lg.endswith(sh) or lg.startswith(sh):
        return True
    if d == 2 and lg[1:1 + len(sh)] == sh:
        return True
    if d == 1:
        return any(lg[:i] + lg[i + 1:] == sh for i in range(len(lg)))
    return False


GOLDEN = [
    ("123456", "123465", True), ("123456", "163452", True), ("123456", "123457", True),
    ("123456", "12345", True), ("123456", "3456", True), ("123456", "2345", True),
    ("123456", "12356", True), ("00123", "123", False), ("123456", "654321", False),
    ("123456", "1234", True), ("123456", "1256", False),
]


def _spark_near(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, y string")
    df = df.select("x", "y", serial_digits("x").alias("a"), serial_digits("y").alias("b"))
    return [r["n"] for r in df.select(near("a", "b").alias("n")).collect()]


def test_golden_pairs(spark):
    got = _spark_near(spark, [(x, y) for x, y, _ in GOLDEN])
    assert got == [w for _, _, w in GOLDEN]
    assert [brute_near(x, y) for x, y, _ in GOLDEN] == [w for _, _, w in GOLDEN]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text("0123456789-A", min_size=0, max_size=8),
                          st.text("0123456789-A", min_size=0, max_size=8)), min_size=50, max_size=200))
def test_matches_brute_force(spark, pairs):
    got = _spark_near(spark, pairs)
    assert got == [brute_near(x, y) for x, y in pairs]


def test_symmetric_and_irreflexive(spark):
    pairs = [("10203", "10230"), ("10230", "10203"), ("777", "777"), ("0777", "777"), ("9", "")]
    got = _spark_near(spark, pairs)
    assert got[0] == got[1]
    assert got[2] is False and got[3] is False
