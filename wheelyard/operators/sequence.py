"""Skew-tolerant sequence numbering: ``row_number()`` within a key, without one task per key.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of
a key to one task.  When one carriage (or one component label) holds a large
share of all rows that task becomes the whole job.  Here every key is cut
into pieces by a *coarse* sort key that follows the requested order (for
visits: the visit date), and rows are numbered in three steps:

1. a local ``row_number`` inside each (key, coarse) piece;
2. the row count of every piece (a partial aggregate, combined map-side);
3. per key, the running total of piece counts in coarse order: the number of
   rows of the key in earlier pieces.  This table has one row per piece, so
   a hot key contributes as many rows as it has distinct coarse values (at
   most one per calendar day for visit dates), never its row count.

Everything is deterministic, so the pieces seen by the local numbering and by
the counts always agree, whatever plan Spark picks or recomputes after a
lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL = "__seq_local"
_OFF = "__seq_offset"
_CNT = "__seq_count"
_INT_MIN = -(2 ** 31)


def date_coarse(c: str | Column) -> Column:
    """Non-null coarse key for a date column ordered ascending with NULLs first."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.unix_date(c), F.lit(_INT_MIN))


def undated_split(date_col: str, tie_col: str, bits: int = 20) -> Column:
    """Second coarse key: splits rows without a date by ranges of ``tie_col`` (dated rows get 0).

    Undated rows come first and are ordered by ``tie_col``, null first, so ranges of it
    keep the order while a carriage's undated visits no longer form one piece.
    """
    part = F.coalesce(F.shiftright(F.col(tie_col), bits), F.lit(-(2 ** 63)))
    return F.when(F.col(date_col).isNull(), part).otherwise(F.lit(0).cast("bigint"))


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    out: str, coarse: Sequence[Column], dtype: str = "int") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``keys`` group following ``order``.

    ``coarse`` are non-null columns whose ascending order agrees with
    ``order`` (rows earlier in ``order`` never have a greater coarse tuple),
    e.g. :func:`date_coarse` of the first order column.  ``order`` must make
    the rows of a key totally ordered (end it with a unique column).
    ``keys`` must not be NULL.
    """
    keys = list(keys)
    cnames = [f"__seq_c{i}" for i in range(len(coarse))]
    x = df.select("*", *[c.alias(n) for c, n in zip(coarse, cnames)])
    piece = [*keys, *cnames]

    local = x.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(*piece).orderBy(*order)))

    pieces = x.groupBy(*piece).agg(F.count(F.lit(1)).alias(_CNT))
    before = (Window.partitionBy(*keys).orderBy(*[F.col(n).asc() for n in cnames])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(*piece, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))

    joined = local.join(offsets, piece, "inner")
    return joined.select(
        *df.columns, (F.col(_LOCAL) + F.col(_OFF)).cast(dtype).alias(out))


def global_rank(df: DataFrame, order_col: str, out: str, buckets: int = 100_000) -> DataFrame:
    """Number all rows 1..n by a unique integer column without a single-partition sort.

    The column's range is cut into at most ``buckets`` equal-width buckets
    (one small aggregate finds the range); rows are numbered inside their
    bucket and offset by the sizes of lower buckets.
    """
    lo_hi = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("bigint")).limit(0)
    width = max(1, -(-(int(hi) - int(lo) + 1) // buckets))
    coarse = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")
    return sequence_number(df, [], [F.col(order_col).asc()], out, [coarse], dtype="bigint")


def rank_distinct(df: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Rank 1..n of the distinct non-null values of ``col`` in ascending order.

    For values with no numeric range to bucket (text), the distinct values
    are range partitioned and the partition of every value is written to the
    shared checkpoint folder, so that the local numbering and the partition
    sizes read the same assignment.  Offsets come from at most ``partitions``
    partition sizes and are broadcast.
    """
    from wheelyard.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = values.repartitionByRange(n, F.col(col).asc()).withColumn("__seq_part", F.spark_partition_id())
    fixed = ranged.checkpoint(eager=True)
    local = fixed.withColumn(_LOCAL, F.row_number().over(
        Window.partitionBy("__seq_part").orderBy(F.col(col).asc())))
    sizes = fixed.groupBy("__seq_part").agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy("__seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__seq_part", F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    return local.join(F.broadcast(offsets), "__seq_part").select(
        col, (F.col(_LOCAL) + F.col(_OFF)).cast("bigint").alias(out))
